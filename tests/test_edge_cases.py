"""Hand-built edge cases for cleaning, reports, time, top-k, indices and tokens."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from revlens.operators import cleaning, customers, features, reports
from revlens.operators.ordering import number_within
from revlens.schema import RAW_REVIEW_SCHEMA


def raw(spark, rows):
    """Raw reviews from (review_id, user, product, rating, text, ts, votes, verified) tuples."""
    full = [(rid, "Toys", u, p, p, r, None, t, [], ts, v, vp) for rid, u, p, r, t, ts, v, vp in rows]
    return spark.createDataFrame(full, RAW_REVIEW_SCHEMA)


def grid(users, products):
    return [(i, u, p, 4.0, "fine", 1_600_000_000_000, 0, True)
            for i, (u, p) in enumerate((u, p) for u in users for p in products)]


def test_defaults_and_key_drops(spark):
    rows = [(1, "U", "P", None, None, None, None, None),
            (2, None, "P", 5.0, "x", None, 1, True),
            (3, "", "P", 5.0, "x", None, 1, True),
            (4, "U", "P", float("nan"), "x", None, 1, True)]
    df = cleaning.drop_missing_keys(cleaning.fill_defaults(raw(spark, rows)))
    got = {r["review_id"]: r for r in df.collect()}
    assert set(got) == {1, 3, 4}
    first = got[1]
    assert (first["rating"], first["title"], first["text"], first["helpful_vote"],
            first["verified_purchase"]) == (3.0, "Unknown", "", 0, False)
    assert got[4]["rating"] == 3.0


def test_text_ratings_cast_or_drop(spark):
    df = spark.createDataFrame([("4",), ("x",), (None,)], "rating string")
    out = sorted(r["rating"] for r in cleaning.cast_rating(cleaning.fill_defaults(df)).collect())
    assert out == [3.0, 4.0]


def test_full_grid_is_kept(spark):
    df = raw(spark, grid("ABCDE", "VWXYZ"))
    assert cleaning.clean_reviews(df).count() == 25


def test_counts_are_taken_once(spark):
    rows = [r for r in grid("ABCDE", "VWXYZ") if not (r[1] == "A" and r[2] == "V")]
    out = cleaning.clean_reviews(raw(spark, rows)).collect()
    assert len(out) == 16
    assert {(r["user_review_count"], r["product_review_count"]) for r in out} == {(5, 5)}


def test_repeated_rows_stay(spark):
    rows = [(7, "U", "P", 5.0, "same", 1, 0, True)] * 5
    assert cleaning.clean_reviews(raw(spark, rows)).count() == 5


def test_power_users_strictly_more_than_fifty(spark):
    rows = [(i, "U50", "P", 4.0, "", 1, 0, True) for i in range(50)]
    rows += [(100 + i, "U51", "P", 4.0, "", 1, 0, True) for i in range(51)]
    out = reports.power_users(raw(spark, rows)).collect()
    assert [(r["user_id"], r["reviews"], r["users"]) for r in out] == [("U51", 51, 1)]


def test_median_and_share(spark):
    rows = [(i, "U", "P", r, "", 1, 0, True) for i, r in enumerate([1.0, 2.0, 4.0, 5.0])]
    kpi = reports.dataset_kpis(raw(spark, rows)).first()
    assert kpi["median_rating"] == 3.0 and kpi["positive_share"] == 0.5


def test_volume_starts_in_2005(spark):
    before = int(dt.datetime(2004, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc).timestamp() * 1000)
    after = int(dt.datetime(2005, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    df = raw(spark, [(1, "U", "P", 4.0, "", before, 0, True), (2, "U", "P", 4.0, "", after, 0, True)])
    for grain, label in (("year", "2005"), ("quarter", "2005Q1"), ("month", "2005-01")):
        out = reports.review_volume(df, grain).collect()
        assert [(r["period"], r["reviews"]) for r in out] == [(label, 1)]


def test_vote_buckets(spark):
    votes = [-1, 0, 1, 2, 4, 5, 9, 10, 49, 50]
    df = raw(spark, [(i, "U", "P", 4.0, "", 1, v, True) for i, v in enumerate(votes)])
    out = reports.helpful_vote_buckets(df).orderBy("bucket_order").collect()
    assert [r["reviews"] for r in out] == [1, 1, 2, 2, 2, 1]
    zeros = raw(spark, [(1, "U", "P", 4.0, "", 1, 0, True)])
    out = reports.helpful_vote_buckets(zeros).orderBy("bucket_order").collect()
    assert [r["reviews"] for r in out] == [1, 0, 0, 0, 0, 0]
    assert out[2]["bucket"] == "2–4 votes"


def test_length_histogram_bins(spark):
    texts = ["", "a" * 99, "a" * 100, "a" * 3000, "a" * 3001]
    df = raw(spark, [(i, "U", "P", 4.0, t, 1, 0, True) for i, t in enumerate(texts)])
    out = {r["bin_start"]: r["reviews"] for r in reports.length_histogram(df).collect()}
    assert out == {0: 2, 100: 1, 2900: 1}
    assert reports.histogram_width(3000, 40) == 100


def test_length_counts_code_points(spark):
    df = raw(spark, [(1, "U", "P", 4.0, "é😀\t\n", 1, 0, True)])
    assert reports.length_by_rating(df).first()["avg_length"] == 4.0


def test_epoch_unit_from_column_maximum(spark):
    alone = raw(spark, [(1, "U", "P", 4.0, "", 1_600_000_000, 0, True)])
    assert reports.with_review_time(alone).first()["review_time"].date() == dt.date(2020, 9, 13)
    both = raw(spark, [(1, "U", "P", 4.0, "", 1_600_000_000, 0, True),
                       (2, "U", "P", 4.0, "", 1_600_000_000_000, 0, True)])
    times = {r["review_id"]: r["review_time"] for r in reports.with_review_time(both).collect()}
    assert times[1].date() == dt.date(1970, 1, 19)
    assert times[2].date() == dt.date(2020, 9, 13)


def test_best_rating_per_product(spark):
    rows = [(1, "U", "B", 2.0, "", 1, 0, True), (2, "U", "B", 5.0, "", 1, 0, True),
            (3, "U", "A", 5.0, "", 1, 0, True), (4, "U", "C", 4.0, "", 1, 0, True)]
    out = customers.user_top_products(raw(spark, rows), k=2).orderBy("rank").collect()
    assert [(r["parent_asin"], r["rating"]) for r in out] == [("A", 5.0), ("B", 5.0)]


def test_requests_trim_and_checks(spark):
    clean = raw(spark, [(1, "U1", "P", 4.0, "", 1, 0, True)])
    requests = spark.createDataFrame(
        [(1, " U1\t\n", None), (2, "u1", 5), (3, "   ", 5), (4, None, 5), (5, "U1", 0),
         (6, "U1", 101), (7, "U1", 100)],
        "request_id long, user_ref string, top_k int")
    answered = {r["request_id"] for r in
                customers.top_products_for_requests(clean, requests).collect()}
    assert answered == {1, 7}
    outcome = {r["request_id"]: r["outcome"] for r in
               customers.request_outcomes(clean, requests).collect()}
    assert outcome == {1: "answered", 2: "not_found", 3: "rejected", 4: "rejected",
                       5: "rejected", 6: "rejected", 7: "answered"}


def test_id_index_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "user_id string")
    out = {r["id"]: r["idx"] for r in features.id_index(df, "user_id").collect()}
    assert out == {"c": 0, "a": 1, "b": 2}


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([(1, "A  b, C! "), (2, ""), (3, " x"), (4, " \t")],
                               "review_id long, text string")
    out = {r["review_id"]: r["tokens"] for r in features.tokenize(df).collect()}
    assert out == {1: ["a", "", "b,", "c!"], 2: [""], 3: ["", "x"], 4: []}


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_numbering_spreads_a_hot_group(spark, parts):
    from pyspark.sql import Window

    # One user holds most rows; ties in the order keys are broken by id.
    rows = [("hot", i % 97, i) for i in range(3000)] + [(f"u{i % 7}", i, i) for i in range(200)]
    df = spark.createDataFrame(rows, "user_id string, t long, id long").repartition(parts)
    got = number_within(df, ["user_id"], [F.col("t"), F.col("id")], num_partitions=parts)
    want = df.withColumn("seq", F.row_number().over(
        Window.partitionBy("user_id").orderBy("t", "id")))
    assert sorted(got.select("user_id", "id", "seq").collect()) == \
        sorted(want.select("user_id", "id", "seq").collect())


@pytest.mark.parametrize("values", [[1.0, 2.0, 4.0, 5.0], [3.0], [5.0, 1.0, 1.0],
                                    [float(i % 97) / 7 for i in range(1001)]])
def test_exact_median_matches_sorting(spark, values):
    import statistics

    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "rating double")
    got = df.select(reports.exact_median(df, "rating").alias("m")).first()["m"]
    assert got == pytest.approx(statistics.median(values))


def test_fixed_epoch_unit(spark):
    df = raw(spark, [(1, "U", "P", 4.0, "", 1_600_000_000, 0, True)])
    ms = reports.with_review_time(df, unit="ms").first()["review_time"]
    s = reports.with_review_time(df, unit="s").first()["review_time"]
    assert ms.date() == dt.date(1970, 1, 19) and s.date() == dt.date(2020, 9, 13)


def test_preview_keeps_most_recent(spark):
    rows = [(i, "U1", f"P{i}", 4.0, "", 1_600_000_000_000 + i, 0, True) for i in range(60)]
    requests = spark.createDataFrame([(1, "U1", 10)], "request_id long, user_ref string, top_k int")
    out = customers.user_reviews(raw(spark, rows), requests, limit=50).collect()
    assert len(out) == 50 and min(r["ts_epoch"] for r in out) == 1_600_000_000_000 + 10


def test_schema_table(spark):
    df = raw(spark, [(1, "U", "P", 4.0, "", 1, 0, True)])
    out = reports.table_schema(df).orderBy("position").collect()
    assert [(r["column"], r["type"]) for r in out][:3] == [
        ("review_id", "bigint"), ("category", "string"), ("user_id", "string")]


def test_per_user_unit_keeps_null_users(spark):
    df = raw(spark, [(1, None, "P", 4.0, "", 1_600_000_000, 0, True),
                     (2, "U", "P", 4.0, "", 1_600_000_000_000, 0, True)])
    out = {r["review_id"]: r["review_time"] for r in
           reports.with_review_time(df, by="user_id").collect()}
    assert out[1].date() == dt.date(2020, 9, 13) and out[2].date() == dt.date(2020, 9, 13)


@pytest.mark.parametrize("parts", [1, 4, 16])
def test_running_total_matches_prefix_sums(spark, parts):
    from itertools import accumulate

    from revlens.operators.ordering import running_total

    weights = [(i, (i * 37) % 11) for i in range(500)]
    df = spark.createDataFrame(weights, "v long, n long").repartition(7)
    got = {r["v"]: r["upto"] for r in
           running_total(df, [F.col("v")], "n", "upto", num_partitions=parts).collect()}
    want = dict(zip([v for v, _ in weights], accumulate(n for _, n in weights)))
    assert got == want


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_numbering_keeps_rows_with_other_columns(spark, reuse):
    n = 400_000
    df = spark.range(n).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("o"),
                               F.sha2(F.col("id").cast("string"), 256).alias("note"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = number_within(df, ["g"], [F.col("o")])
        right = F.row_number().over(Window.partitionBy("g").orderBy("o"))
        assert got.count() == n
        assert got.withColumn("right", right).filter("seq <> right").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_headline_figures_of_an_empty_table(spark):
    row = reports.dataset_kpis(raw(spark, [])).first()
    assert row["reviews"] == 0 and row["positive_share"] is None
