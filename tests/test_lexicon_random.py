"""The lexicon fold against a sentence-by-sentence count on random texts."""

import random
import re

from revlens.functions.lexicon import NEGATION_CUES, NEGATIVE_WORDS, POSITIVE_WORDS
from revlens.operators.sentiment import score_sentiment


def expected_hits(text):
    """Positive and negative hits; a word counts for the other side up to three words behind a cue."""
    hits = [0, 0]
    for sentence in re.split(r"[.!?]", (text or "").lower()):
        words = re.findall("[a-z]+", sentence)
        cues = {i for i, word in enumerate(words) if word in NEGATION_CUES}
        for i in set(range(len(words))) - cues:
            turned = not cues.isdisjoint(range(i - 3, i))
            for side, stems in enumerate((POSITIVE_WORDS, NEGATIVE_WORDS)):
                hits[side != turned] += words[i].startswith(tuple(stems))
    return tuple(hits)


PIECES = (list(POSITIVE_WORDS) + list(NEGATIVE_WORDS) + list(NEGATION_CUES) +
          ["goodness", "badly", "unsatisfied", "don't", "isn't", "NOT", "Great", "4.5", "12",
           "the", "box", "it", "café", "日本", "😀", ".", "!", "?", ",", "...", "\n", "\t",
           "nice!", "no.", "never,", "BAD?"])


def random_text(rng):
    words = [rng.choice(PIECES) for _ in range(rng.randint(0, 25))]
    glue = [rng.choice([" ", " ", " ", "", " "]) for _ in words]
    return "".join(w + g for w, g in zip(words, glue))


def test_fold_matches_rules_on_random_texts(spark):
    rng = random.Random(7)
    texts = [random_text(rng) for _ in range(600)] + [None, "", "   "]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r["id"]: (r["pos_hits"], r["neg_hits"], r["sentiment"]) for r in
           score_sentiment(df).collect()}
    for i, text in enumerate(texts):
        pos, neg = expected_hits(text)
        label = "Positive" if pos > neg else "Negative" if neg > pos else "Neutral"
        assert got[i] == (pos, neg, label), text
