"""Sentence-level cases of the lexicon rule, built in the test."""

import pytest

from revlens.operators.sentiment import score_sentiment

# Sentences made up for the test: (text, positive hits, negative hits, sentiment, confidence).
CASES = [
    ("We love this lamp: perfect light, excellent switch.", 3, 0, "Positive", 0.99),
    ("Terrible smell, broken lid and a bad hinge; the worst kettle so far.", 0, 4, "Negative", 0.90),
    ("It has two drawers and a shelf.", 0, 0, "Neutral", 0.48),
    ("Nice colour but poor fit.", 1, 1, "Neutral", 0.52),
    ("Not bad at all.", 1, 0, "Positive", 0.82),
    ("Not very good. Disappointing finish.", 0, 2, "Negative", 0.76),
    ("No! Excellent, thanks.", 2, 0, "Positive", 0.905),
    ("not a b good", 0, 1, "Negative", 0.62),
    ("not a b c good", 1, 0, "Positive", 0.82),
    ("not not good", 0, 1, "Negative", 0.62),
    ("not, 1 2 3 4 good", 0, 1, "Negative", 0.62),
    ("not 4.5 good", 1, 0, "Positive", 0.82),
    ("goodbye badge", 1, 1, "Neutral", 0.52),
    ("unsatisfied", 0, 0, "Neutral", 0.48),
    ("I don't love it", 1, 0, "Positive", 0.82),
    ("NOT BAD AT ALL", 1, 0, "Positive", 0.82),
    ("great great great great bad", 4, 1, "Positive", 0.99),
    ("", 0, 0, "Neutral", 0.48),
    ("   \t\n", 0, 0, "Neutral", 0.48),
    (None, 0, 0, "Neutral", 0.48),
]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(i, text) for i, (text, *_rest) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "id int, text string")
    return {r["id"]: r for r in score_sentiment(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_lexicon_case(scored, i):
    _, pos, neg, label, conf = CASES[i]
    row = scored[i]
    assert (row["pos_hits"], row["neg_hits"]) == (pos, neg)
    assert row["sentiment"] == label
    assert row["confidence"] == pytest.approx(conf)
