"""Line validation and parsing against a plain-Python reading of the same lines."""

import json

import pytest

from revlens.schema import FEED_FIELDS
from revlens.sources import feed


def python_reason(body: str):
    """Brute-force classification of one delivered line with the json module."""
    text = body[1:] if body.startswith("\ufeff") else body
    if text.strip() == "":
        return "blank", None
    try:
        value = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "not_json", None
    if not isinstance(value, dict):
        return "not_object", None
    for name, kind in FEED_FIELDS:
        v = value.get(name)
        if v is None:
            continue
        ok = {
            "double": isinstance(v, (int, float)) and not isinstance(v, bool),
            "bigint": isinstance(v, int) and not isinstance(v, bool),
            "boolean": isinstance(v, bool),
            "string": isinstance(v, str),
            "array<string>": isinstance(v, list) and all(x is None or isinstance(x, str) for x in v),
        }[kind]
        if not ok:
            return "type_mismatch", None
    return None, value


# Made-up delivery lines for the test, covering each way a line can fail.
HAND_LINES = [
    '{"rating": 5}]',
    '{"rating": 5}] trailing junk',
    '{"rating": 5}, {"rating": 4}',
    '{"rating": 5}, "x"',
    '{"rating": 5.0, "title": "t", "text": "x", "images": [], "user_id": "A1", "timestamp": 17, '
    '"helpful_vote": 0, "verified_purchase": true}',
    '\ufeff{"rating": 4, "parent_asin": "B0X", "extra": {"deep": [1, 2]}}',
    "", "   ", "\t", "<html><body>503</body></html>", "null", "[1, 2]", '"text"', "5",
    '{"rating": "5"}', '{"rating": "four"}', '{"timestamp": "2023-10-01T00:00:00Z"}',
    '{"timestamp": 1.5}', '{"helpful_vote": "3"}', '{"verified_purchase": "Y"}',
    '{"images": [1]}', '{"images": "a.jpg"}', '{"title": 5}', '{"a": 1} {"b": 2}',
    '{"a": 1}, {"b": 2}', '{"rating": 4.5', '{"rating": null, "text": null}',
    '{"rating": 6, "helpful_vote": -1}', '{"text": "caf\\u00e9 \\ud83d\\ude00"}', "{}",
]


@pytest.fixture(scope="module")
def hand_feed(spark):
    rows = [(i, f"landing/d/b1/Toys.jsonl", i + 1, body) for i, body in enumerate(HAND_LINES)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line_no long, body string")


def test_reasons_match_python_on_hand_lines(hand_feed):
    got = {r["line_id"]: r["reason"] for r in
           feed.check_lines(hand_feed).select("line_id", "reason").collect()}
    for i, body in enumerate(HAND_LINES):
        assert got[i] == python_reason(body)[0], body


def test_loaded_values_match_python_on_hand_lines(hand_feed):
    loaded = {r["line_id"]: r for r in feed.read_review_json(hand_feed).collect()}
    for i, body in enumerate(HAND_LINES):
        reason, value = python_reason(body)
        if reason is not None:
            assert i not in loaded
            continue
        row = loaded[i]
        assert row["category"] == "Toys"
        for name, _ in FEED_FIELDS:
            column = "ts_epoch" if name == "timestamp" else name
            assert row[column] == value.get(name), (body, name)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_feed_table_matches_python(spark, data_root, which):
    table = spark.read.parquet(f"{data_root}/{which}/review_feed.parquet")
    jsonl = [r for r in table.collect() if r["source_file"].endswith(".jsonl")]
    want_q = {r["line_id"]: python_reason(r["body"])[0] for r in jsonl}
    got_q = {r["line_id"]: r["reason"] for r in feed.quarantine_lines(table).collect()}
    assert got_q == {k: v for k, v in want_q.items() if v is not None}
    assert set(got_q.values()) <= set(feed.REASONS)
    loaded = feed.read_review_json(table)
    assert loaded.count() + len(got_q) == len(jsonl)
    by_id = {r["line_id"]: r for r in loaded.collect()}
    for r in jsonl:
        reason, value = python_reason(r["body"])
        if reason is None:
            row = by_id[r["line_id"]]
            assert row["text"] == value.get("text")
            assert row["ts_epoch"] == value.get("timestamp")
            assert row["rating"] == value.get("rating")


def test_read_jsonl_reads_only_finished_files(spark, tmp_path):
    # Made-up delivery files for the test: one finished, one still uploading.
    folder = tmp_path / "landing" / "2023-10-01" / "b1"
    folder.mkdir(parents=True)
    (folder / "Toys.jsonl").write_text('{"rating": 5.0, "user_id": "A1"}\nnot json\n\n',
                                       encoding="utf-8")
    (folder / "Toys.jsonl.part").write_text('{"rating": 1.0}\n', encoding="utf-8")
    rows = feed.read_jsonl(spark, str(tmp_path / "landing")).collect()
    assert [(r["category"], r["rating"], r["user_id"]) for r in rows] == [("Toys", 5.0, "A1")]
