"""Product-page reports on small built tables, against direct counts."""

import random

from revlens.operators import products, sentiment


def related_by_counting(rows, k):
    reviewers = {}
    for user, product in rows:
        reviewers.setdefault(product, set()).add(user)
    found = []
    for a, users in reviewers.items():
        others = [(-len(users & more) / len(users | more), -len(users & more), b)
                  for b, more in reviewers.items() if a != b and users & more]
        found += [(a, rank, b, -common, -overlap)
                  for rank, (overlap, common, b) in enumerate(sorted(others)[:k], 1)]
    return sorted(found)


def test_related_products_equal_a_count_with_users_who_reviewed_nearly_everything(spark):
    rng = random.Random(4)
    codes = [f"P{i:02}" for i in range(60)]
    rows = [("", code) for code in codes]
    rows += [(f"wide{i}", code) for i in range(11) for code in rng.sample(codes, 20 + 3 * i)]
    rows += [(f"user{i}", code) for i in range(80) for code in rng.sample(codes, rng.randint(1, 4))]
    rows += rows[:30]
    table = spark.createDataFrame(rows, "user_id string, parent_asin string").repartition(4)
    for k in (3, 10):
        assert sorted(map(tuple, products.also_reviewed(table, k).collect())) == related_by_counting(rows, k)


def test_products_without_shared_reviewers_have_no_related_ones(spark):
    table = spark.createDataFrame([("a", "P1"), ("b", "P2"), ("b", "P2")], "user_id string, parent_asin string")
    assert products.also_reviewed(table).count() == 0
    assert products.also_reviewed(table.limit(0)).count() == 0


def test_featured_reviews_break_ties_by_time_then_id(spark):
    schema = "review_id long, parent_asin string, rating float, helpful_vote long, ts_epoch long, title string, text string"
    rows = [(1, "P", 5.0, 9, 10, "t", " \xa0\n"), (2, "P", 4.0, 3, None, "t", "late"), (3, "P", 5.0, 3, 5, "t", "good"),
            (4, "P", 4.5, 3, 5, "t", "same"), (5, "P", 3.0, 0, None, "t", "bad"), (5, "P", 3.0, 0, None, "t", "bad"),
            (6, "Q", 1.0, 1, 1, "t", None)]
    table = spark.createDataFrame(rows, schema)
    found = products.featured_reviews(products.with_told(table), table).collect()
    assert sorted((r["parent_asin"], r["side"], r["review_id"]) for r in found) == [
        ("P", "critical", 5), ("P", "positive", 3)]


def test_contractions_negate_only_when_asked(spark):
    # Made-up sentences with the label without and with the rule.
    cases = {"I don't love it": ("Positive", "Negative"), "It ISN'T good": ("Positive", "Negative"),
             "don t love": ("Positive", "Positive"), "n't love": ("Positive", "Positive"),
             "can't'love": ("Positive", "Negative"), "don'table love": ("Positive", "Positive"),
             "I wouldn't say it is that good": ("Positive", "Positive"), "wasn't bad.": ("Negative", "Positive"),
             "": ("Neutral", "Neutral")}
    table = spark.createDataFrame([(text,) for text in cases], "text string")
    found = sentiment.with_both_labels(table).collect()
    assert {r["text"]: (r["label"], r["label_contractions"]) for r in found} == cases
