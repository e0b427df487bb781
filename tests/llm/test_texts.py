"""Text jobs on small invented tables with odd rows, against direct computations."""

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from revlens.llm import (
    batches,
    byte_dedup,
    decontamination,
    elias_fano,
    main_text,
    passage_dedup,
    quality_model,
    quality_rules,
    repeats,
    simhash,
    token_counts,
    token_files,
    word_bpe,
)
from revlens.session import new_run_dir

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PROSE = " ".join(f"word{i * i % 97} and line{i % 13}" for i in range(60))
SHARED = " ".join(f"common{i} text" for i in range(40))
# Invented rows: null, empty, blank, repeated, odd characters, special strings, a very long text.
TEXTS = [None, "", "  \n\t ", "one", PROSE, PROSE, PROSE + "!", "start " + SHARED + " end",
         SHARED + " other end", "x  y\n\n z\r\n it's 'll 42 <|endoftext|>end", "日本語 ÀÉİ é́ \x1c \xa0 👍",
         "long " * 30_000, "a" * 3000, "#$% *** | <b>"]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns have the names that results use.
    rows = [(i, text, "mine", 5) for i, text in enumerate(TEXTS)] + [(None, "no id", "mine", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, n_tokens int") \
        .repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_elias_fano_gives_back_every_value():
    rng = np.random.default_rng(1)
    for values in ([], [0], [7, 7, 7], [0, (1 << 64) - 1], sorted(rng.integers(0, 1 << 40, 3000))):
        values = [int(v) for v in values]
        coded = elias_fano.EliasFano(elias_fano.encode(np.array(values, dtype=np.uint64)))
        assert coded.values().tolist() == values
        assert [coded[i] for i in range(len(coded))] == values


@pytest.mark.parametrize("block", [1, 1000, 1 << 20])
def test_token_files_round_trip(spark, docs, block):
    from tokenizers import Tokenizer

    path = new_run_dir(spark, "test-tokens")
    token_files.write_token_table(docs, path, BYTE_FILE, 0, block_tokens=block)
    rows = token_files.read_token_table(spark, path).orderBy("start").collect()
    tokenizer, before = Tokenizer.from_file(BYTE_FILE), 0
    assert [r["doc_id"] for r in rows] == [None, *range(len(TEXTS))]
    for row, text in zip(rows, ["no id", *TEXTS], strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert (row["start"], row["n_tokens"]) == (before, len(ids))
        assert zlib.crc32(row["ids"]) == zlib.crc32(ids.tobytes())
        before += len(ids)


def test_token_counts_and_word_codes(docs):
    from tokenizers import Tokenizer

    counts = by_id(token_counts.count_tokens(docs, BYTE_FILE, frequent=50))
    coded = by_id(word_bpe.encode_decode(docs, WORD_FILE))
    plain, words = Tokenizer.from_file(BYTE_FILE), Tokenizer.from_file(WORD_FILE)
    for i, text in enumerate(TEXTS):
        text = text or ""
        assert counts[i]["n_bytes"] == len(text.encode())
        assert counts[i]["n_tokens"] == len(plain.encode(text, add_special_tokens=False).ids)
        ids = words.encode(text, add_special_tokens=False).ids
        assert coded[i]["ids"] == " ".join(map(str, ids)) and coded[i]["n_tokens"] == len(ids)
        assert coded[i]["decoded"] == words.decode(ids, skip_special_tokens=False)


def test_frequent_units_are_found_with_more_partitions_than_sketches(spark, docs):
    width = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 60)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = token_counts.frequent_units(batches.texts_of(docs, "doc_id", "text"), k=3)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found[0] == "long" and len(found) == 3


def test_close_fingerprints_match_all_pairs():
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 30, 3), dtype=np.uint64)
    codes = np.unique((seeds[:, None] ^ np.bitwise_xor.reduce(flips, axis=2)).ravel())
    want = {(i, j) for i in range(len(codes)) for j in range(i + 1, len(codes))
            if int(codes[i] ^ codes[j]).bit_count() <= 3}
    got = [(int(a), int(b)) for i, j in simhash.close_pairs(codes, 3) for a, b in zip(i, j, strict=True)]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("large", [2, 20_000])
def test_near_duplicate_groups(spark, docs, monkeypatch, large):
    monkeypatch.setattr(simhash, "LARGE_BUCKET", large)
    found = by_id(simhash.near_duplicates(docs))
    codes = [simhash.fingerprint(t or "") for t in TEXTS]
    group = list(range(len(codes)))
    for _ in codes:
        for i, a in enumerate(codes):
            group[i] = min(group[j] for j, b in enumerate(codes) if (a ^ b).bit_count() <= 3)
    assert [found[i]["component_id"] for i in range(len(codes))] == group
    assert group[5] == 4 and group[2] == 0
    assert len(found) == len(TEXTS) + 1


def covered(sequences, length):
    """Places under a window that an earlier sequence has too, found window by window."""
    seen, out = {}, []
    for i, items in enumerate(sequences):
        gone = [False] * len(items)
        for at in range(len(items) - length + 1):
            if seen.setdefault(tuple(items[at:at + length]), i) < i:
                gone[at:at + length] = [True] * length
        out.append(gone)
    return out


def test_repeated_words_and_bytes(docs):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
    found = by_id(passage_dedup.remove_repeated_passages(docs))
    for i, gone in enumerate(covered(words, 50)):
        left = [w for w, out in zip(words[i], gone, strict=True) if not out]
        assert (found[i]["n_removed"], found[i]["kept"]) == (sum(gone), " ".join(left))
    data = [(t or "").encode() for t in TEXTS]
    found = by_id(byte_dedup.remove_repeated_bytes(docs))
    for i, gone in enumerate(covered(data, 50)):
        left = bytes(b for b, out in zip(data[i], gone, strict=True) if not out)
        runs = sum(a and not b for a, b in zip(gone, [False, *gone], strict=False))
        assert (found[i]["n_bytes"], found[i]["n_removed"], found[i]["n_spans"]) == (
            len(data[i]), sum(gone), runs)
        assert hashlib.sha256(found[i]["kept"]).digest() == hashlib.sha256(left).digest()
    assert found[5]["n_removed"] == len(PROSE) and found[None]["n_removed"] == 0
    cut = by_id(byte_dedup.drop_repeated_bytes(docs))
    assert cut[0]["text"] is None and cut[5]["text"] == "" and cut[4]["start"] == "mine"


def test_passages_shared_by_many_documents_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PART_ROWS", 4)
    texts = [" ".join([f"a{i}x{j}" for j in range(30)] + [f"shared{j}" for j in range(-(i % 3), 60 + i % 5)]
                      + [f"b{i}x{j}" for j in range(30)]) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = by_id(passage_dedup.remove_repeated_passages(docs))
    assert [found[i]["n_removed"] for i in range(60)] == [
        sum(gone) for gone in covered([text.split() for text in texts], 50)]
    found = by_id(byte_dedup.remove_repeated_bytes(docs))
    assert [found[i]["n_removed"] for i in range(60)] == [
        sum(gone) for gone in covered([text.encode() for text in texts], 50)]


def test_groups_are_held_in_bounded_parts():
    keys = [1, 1, 2] + [3] * 23 + [4, 5, 5]
    rows = pa.record_batch({"key": keys})
    for size in (1, 4, 7, 50):
        found = list(batches.bounded_groups(
            (rows.slice(i, size) for i in range(0, len(keys), size)), "key", 5))
        assert [k for table, _ in found for k in table["key"].to_pylist()] == keys
        assert [p for _, part in found for p in part.tolist()] == (
            [0] * 3 + [1 + i // 5 for i in range(23)] + [0] * 3)
        assert max(table.num_rows for table, _ in found) <= 5 + size


def test_benchmark_leaks(spark, docs):
    item = "the quick invented fox jumps over nineteen lazy dogs while seven owls watch in silence".split()
    changed = [w if i not in (2, 6, 11) else "other" for i, w in enumerate(item)]
    rows = [(1, "Before it. " + " ".join(item).upper() + "! After."), (2, "so " + " ".join(changed)),
            (3, " ".join(item[:7]) + " and nothing else of it"), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "too short")],
                                      "item_id long, text string")
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(decontamination.find_leaks(texts, benchmark))
    assert {i: (r["item_id"], r["at"]) for i, r in found.items()} == {1: (9, 2), 2: (9, 1)}
    assert found[2]["overlap"] == pytest.approx(12 / 15)
    assert {r["doc_id"] for r in decontamination.drop_leaks(texts, benchmark).collect()} == {3, 4, 5}
    assert decontamination.find_leaks(docs, benchmark).count() == 0


def test_benchmark_excerpts_and_inserted_words(spark):
    long, short = [f"term{i}" for i in range(50)], [f"short{i}" for i in range(16)]
    texts = ["before " + " ".join(long[8:43]) + " after", " ".join(long[:25] + ["new"] + long[25:]),
             " ".join(short[:8] + ["new"] + short[8:]), " ".join(short[:8] + short[9:]),
             "before " + " ".join(long[8:18]) + " after"]
    found = by_id(decontamination.find_leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short))], "item_id long, text string")))
    assert {i: r["item_id"] for i, r in found.items()} == {0: 1, 1: 1, 2: 2, 3: 2}
    assert (found[0]["at"], found[0]["overlap"], found[1]["n_words"]) == (-7, 1.0, 50)


def test_benchmark_items_of_few_words_must_stand_whole(spark):
    items = ["never", "blue moon", "one two three", "a b c d e", "six short words make an item", None, "?!"]
    texts = ["It was never, never a Blue Moon.", "moon blue one two and three", "so one two three " * 500,
             "a b c d x e", "then a b c d e", "here six short words make an item", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["at"], r["overlap"]) for r in found) == [
        (0, 0, 2, 1.0), (0, 1, 5, 1.0), (2, 2, 1, 1.0), (4, 3, 1, 1.0), (5, 4, 1, 1.0)]
    assert {r["doc_id"] for r in decontamination.drop_leaks(docs, benchmark).collect()} == {0, 1, 2, 3, 4, 6}


def test_columns_named_like_inner_ones_stay(spark):
    docs = spark.createDataFrame([(1, SHARED, "x"), (2, "new " + SHARED, "y")],
                                 "doc_id long, text string, repeated_spans string")
    kept = by_id(byte_dedup.drop_repeated_bytes(docs))
    assert kept[1]["text"] == SHARED and kept[2]["text"] == "new " and kept[2]["repeated_spans"] == "y"
    pages = spark.createDataFrame([(1, "<p>Words</p>", "old")], "page_id long, html string, text string")
    page = main_text.extract_main_text(pages, carry=["text"]).first()
    assert (page["source_text"], page["text"]) == ("old", "Words")


@pytest.mark.parametrize("n_words", [6, 7, 10, 12, 13, 15])
def test_benchmark_items_with_any_words_replaced(spark, n_words):
    item = [f"term{i}" for i in range(n_words)]
    texts = [" ".join("other" if i in gone else word for i, word in enumerate(item))
             for gone in itertools.combinations(range(n_words), n_words // 5)]
    found = decontamination.find_leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert len(found) == len(texts) and {row["at"] for row in found} == {0}


def test_quality_rules_and_model(spark):
    rng = np.random.default_rng(5)
    words = ["river", "stone", "walks", "under", "light", "seven", "birds", "over", "quiet", "hills"]
    def prose(): return " ".join(rng.choice(words, 80)) + "."
    def junk(): return " ".join(w.upper() + "$$$" for w in rng.choice(words, 80))
    texts = [prose() if i % 3 else junk() for i in range(240)] + [None, "", "short text", "go on " * 60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)], "doc_id long, quality int")
    ratios = quality_rules.log_ratios(*quality_rules.count_ngrams(docs, labels.filter("quality = 1")))
    verdicts = by_id(quality_rules.judge(docs, ratios))
    assert [verdicts[i]["kept"] for i in range(240)] == [i % 3 > 0 for i in range(240)]
    assert all(verdicts[i]["base_failed"] for i in range(240, 244))
    assert verdicts[243]["n_repeat_words"] == 120 and verdicts[240]["n_words"] == 0
    assert {r["doc_id"] for r in quality_rules.keep_good(docs, ratios).collect()} == {
        i for i in range(240) if i % 3}
    model = quality_model.train(*quality_model.training_sample(docs, labels))
    scores = by_id(quality_model.score(docs, model))
    assert all((scores[i]["score"] >= 0.5) == (i % 3 > 0) for i in range(160, 240))
    assert 0 <= scores[240]["score"] <= 1
    assert quality_rules.measure("a b\na b\n\n\nc | d", ratios)[:5] == (7, 7, 1, 1, 0)


PAGE = """<html><body><nav><ul><li><a href='/'>Home</a></ul></nav><div class='cookie-note'>We use cookies
to count visits.</div><article><h1>A  title</h1><p>First &amp; foremost, a paragraph that is
long enough to read.<p>Second <b>bold</b> part.<aside><p>More stories for you to read today</p></aside>
<section class='comments'><p>Nice one, thank you for writing all of this!</p></section></article>
<script>var p = "<p>no text</p>";</script><footer>Imprint</footer></body></html>"""


def test_main_text_of_pages(spark):
    want = ("A title\nFirst & foremost, a paragraph that is long enough to read.\nSecond bold part.")
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p"), (5, PAGE[:PAGE.index("<aside")])],
                                  "page_id long, html string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text.extract_main_text(pages).collect()}
    assert found[1] == found[5] == (want, len(want))
    assert found[2] == found[3] == ("", 0) and 4 in found


def test_main_text_without_a_body_tag():
    long = "An opening that says in many words what the whole page is about."
    assert main_text.main_text("First part<hr>second part") == "First part\nsecond part"
    assert main_text.main_text("Opening text<p>More</p>") == "Opening text\nMore"
    assert main_text.main_text("plain text") == "plain text"
    for start in ("", "<title>Name</title>", "<!doctype html><html><head></head>"):
        assert main_text.main_text(f"{start}{long}<p>{long}</p>") == f"{long}\n{long}"
        assert main_text.main_text(f"{start}<p>{long}</p>{long}") == f"{long}\n{long}"


def test_empty_tables(spark, none):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    path = new_run_dir(spark, "test-none")
    token_files.write_token_table(none, path, BYTE_FILE, 0)
    ratios = quality_rules.log_ratios(*quality_rules.count_ngrams(none, labels))
    model = quality_model.train(*quality_model.training_sample(none, labels))
    items = none.withColumnRenamed("doc_id", "item_id")
    for found in (token_files.read_token_table(spark, path), token_counts.count_tokens(none, BYTE_FILE),
                  word_bpe.encode_decode(none, WORD_FILE), simhash.near_duplicates(none),
                  passage_dedup.remove_repeated_passages(none), byte_dedup.remove_repeated_bytes(none),
                  decontamination.find_leaks(none, items), quality_rules.judge(none, ratios),
                  quality_model.score(none, model),
                  main_text.extract_main_text(none.toDF("page_id", "html"))):
        assert found.count() == 0
