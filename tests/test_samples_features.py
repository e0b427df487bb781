"""Samples and splits (bounds, determinism), term counts and TF-IDF against MLlib."""

import math

import pytest
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import functions as F

from revlens.operators import cleaning, features, sampling
from revlens.plans import features as jobs
from revlens.plans.inputs import clean_rows
from revlens.sources.tables import read_reviews


@pytest.fixture(scope="module")
def clean(spark, sf_dir):
    return clean_rows(spark, sf_dir, row_identity=True).cache()


def within(count, n, p):
    return abs(count - n * p) <= 4 * math.sqrt(n * p * (1 - p))


def test_fraction_bounds_and_repartition(spark, clean):
    n = clean.count()
    kept = sampling.sample_fraction(clean, 0.12, 42)
    ids = sorted(r["row_index"] for r in kept.select("row_index").collect())
    assert within(len(ids), n, 0.12)
    again = sampling.sample_fraction(clean.repartition(5), 0.12, 42)
    assert sorted(r["row_index"] for r in again.select("row_index").collect()) == ids
    per_rating = clean.groupBy("rating").count().collect()
    kept_rating = {r["rating"]: r["count"] for r in kept.groupBy("rating").count().collect()}
    for r in per_rating:
        assert within(kept_rating.get(r["rating"], 0), r["count"], 0.12)


def test_copies_are_drawn_independently(spark):
    # One row delivered 2,000 times: each copy is its own draw.
    df = spark.createDataFrame([(i, 7) for i in range(2000)], "row_index long, review_id long") \
        .withColumn("row_file", F.lit("f"))
    kept = sampling.sample_fraction(df, 0.12, 42).count()
    assert within(kept, 2000, 0.12)


def test_exact_size_sample(spark, clean):
    drawn = sampling.sample_rows(clean, 1000, 42)
    rows = drawn.select("row_index").collect()
    assert len(rows) == 1000 and len({r[0] for r in rows}) == 1000
    again = sampling.sample_rows(clean.repartition(3), 1000, 42).select("row_index").collect()
    assert sorted(rows) == sorted(again)
    small = clean.limit(10)
    assert sampling.sample_rows(small, 500, 42).count() == 10


def test_split_is_disjoint_complete_and_sized(spark, clean):
    n = clean.count()
    labelled = sampling.with_split(clean, (0.8, 0.2), 42)
    counts = {r["split"]: r["count"] for r in labelled.groupBy("split").count().collect()}
    assert counts["train"] + counts["test"] == n
    assert abs(counts["test"] - 0.2 * n) <= 4 * math.sqrt(n * 0.16)
    other = sampling.with_split(clean, (0.8, 0.2), 43)
    joined = labelled.select("row_index", F.col("split").alias("a")).join(
        other.select("row_index", F.col("split").alias("b")), "row_index")
    assert joined.filter("a <> b").count() > 0


def test_term_counts_sum_to_token_counts(spark, clean):
    tokens = features.tokenize(clean.select("review_id", "text", "row_index"))
    counts = features.hashed_term_counts(tokens.select(F.col("row_index").alias("review_id"),
                                                       "tokens"))
    sums = {r["review_id"]: r["s"] for r in counts.groupBy("review_id")
            .agg(F.sum("tf").alias("s")).collect()}
    for r in tokens.select("row_index", F.size("tokens").alias("n")).collect():
        assert sums.get(r["row_index"], 0) == r["n"]


def test_slots_are_mllib_slots(spark):
    df = spark.createDataFrame([(1, ["good", "good", "", "b,"])], "review_id long, tokens array<string>")
    out = {r["slot"]: r["tf"] for r in features.hashed_term_counts(df).collect()}
    tf = HashingTF(numFeatures=10000)
    assert out == {tf.indexOf("good"): 2.0, tf.indexOf(""): 1.0, tf.indexOf("b,"): 1.0}


def test_tfidf_matches_mllib_idf(spark, clean):
    docs = clean.select(F.col("row_index").alias("review_id"), "text")
    tokens = features.tokenize(docs)
    ours = features.tfidf_weights(features.hashed_term_counts(tokens), docs.count())
    hashed = features.hashing("tokens", "tf").transform(tokens)
    model = IDF(inputCol="tf", outputCol="w", minDocFreq=5).fit(hashed)
    theirs = features.sparse_entries(model.transform(hashed).select("review_id", "w"), "w")
    want = {(r["review_id"], r["slot"]): r["value"] for r in theirs.filter("value > 0").collect()}
    got = {(r["review_id"], r["slot"]): r["weight"] for r in ours.collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in got)


def test_assembled_tail_is_the_index(spark, sf_dir):
    out = jobs.assemble_features(spark, sf_dir)
    tail = out.filter("position >= 10000")
    index = {(r["kind"], r["id"]): r["idx"] for r in jobs.index_ids(spark, sf_dir).collect()}
    clean = clean_rows(spark, sf_dir).select("review_id", "user_id", "parent_asin").collect()
    want = set()
    for r in clean:
        u, p = index[("user", r["user_id"])], index[("product", r["parent_asin"])]
        if u:
            want.add((r["review_id"], 10000, float(u)))
        if p:
            want.add((r["review_id"], 10001, float(p)))
    assert {(r["review_id"], r["position"], r["value"]) for r in tail.collect()} == want
    assert out.filter("position < 0 OR position > 10001 OR value = 0").count() == 0


def test_feature_table_is_ten_thousand_and_two_wide(spark, sf_dir):
    table = jobs.build_review_features(spark, sf_dir)
    assert table.columns == ["user_id", "parent_asin", "rating", "user_id_index",
                             "product_id_index", "tfidf_features", "features"]
    row = table.first()
    assert row["features"].size == 10002 and row["tfidf_features"].size == 10000
    assert row["features"][10000] == row["user_id_index"]
    assert row["features"][10001] == row["product_id_index"]


def test_sample_of_numbered_rows_moves_no_text(spark, tmp_path):
    # Made-up reviews; every third one was delivered three times.
    rows = [(i, f"u{i % 7}", f"p{i % 5}", 5.0, f"words {i}") for i in range(300) for _ in range(1 + 2 * (i % 3 == 0))]
    spark.createDataFrame(rows, "review_id long, user_id string, parent_asin string, rating double, text string") \
        .repartition(3).write.parquet(str(tmp_path / "reviews"))
    raw = read_reviews(spark, str(tmp_path / "reviews"), row_identity=True)
    plain, numbered = cleaning.clean_reviews(raw), cleaning.clean_reviews(raw, number_copies=True)
    numbered.write.parquet(str(tmp_path / "numbered"))
    numbered = spark.read.parquet(str(tmp_path / "numbered"))
    wanted = sampling.sample_fraction(plain, 0.3, 42)
    found = sampling.sample_fraction(numbered, 0.3, 42)
    place = ["review_id", "row_file", "row_index"]
    assert sorted(found.select(place).collect()) == sorted(wanted.select(place).collect())
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_text_features_are_fitted_without_joining_texts(spark, monkeypatch):
    rows = [(i, f"u{i % 3}", f"p{i % 2}", 5.0, f"good word{i % 4}") for i in range(40)]
    rows += [(90, None, "p1", 5.0, "unknown writer"), (91, "u1", None, 5.0, "unknown product")]
    df = spark.createDataFrame(rows, "review_id long, user_id string, parent_asin string, rating double, text string")

    def joined(*args, **kwargs):
        raise AssertionError("the texts were joined with the index tables")

    monkeypatch.setattr(features, "attach_indices", joined)
    idf = features.ReviewFeaturizer.fit(df, num_features=64).text_model.stages[3]
    assert idf.numDocs == 40
