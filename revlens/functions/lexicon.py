"""Keyword-lexicon sentiment as column expressions.

A text is lower-cased and cut into tokens: runs of ASCII letters, and the
sentence marks ``.``, ``!`` and ``?``.  Everything else only separates, so
"don't" gives ``don`` and ``t``.  The tokens are folded left to right inside
the JVM with ``aggregate``; no Python runs per row and no shuffle is needed.

Fold rules:

* a sentence mark closes any negation window;
* a negation cue opens a window of three places (a second cue resets it);
* every other token uses one place of an open window;
* a token is a positive hit when it starts with a positive entry and a
  negative hit when it starts with a negative entry (both may apply);
* inside a window each hit counts for the opposite side.

As an option, contractions with "n't" ("don't", "isn't") count as cues too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Positive lexicon entries, matched as word prefixes.
POSITIVE_WORDS = ("amazing", "awesome", "best", "excellent", "good", "great", "love",
                  "nice", "perfect", "recommend", "satisfied", "thanks", "wonderful")

# Negative lexicon entries, matched as word prefixes.
NEGATIVE_WORDS = ("awful", "bad", "broken", "disappoint", "garbage", "hate", "horrible",
                  "junk", "mediocre", "pathetic", "poor", "refund", "rubbish", "terrible",
                  "trash", "useless", "waste", "worst")

# Words that negate the next three words; matched exactly.
NEGATION_CUES = ("not", "no", "never", "none", "hardly", "barely", "scarcely")

SENTENCE_MARKS = (".", "!", "?")

TOKEN_PATTERN = "[a-z]+|[.!?]"

NEGATION_WIDTH = 3

_POSITIVE_RE = "^(?:" + "|".join(POSITIVE_WORDS) + ")"
_NEGATIVE_RE = "^(?:" + "|".join(NEGATIVE_WORDS) + ")"


# Letters that end in n, a straight apostrophe and a lone t.
CONTRACTION_PATTERN = "[a-z]+n't(?![a-z])"


def lexicon_tokens(text: Column, contractions: bool = False) -> Column:
    """Tokens of a text in order, as the lexicon rule sees them.

    With ``contractions`` each "n't" form becomes one cue instead of two words.
    """
    lower = F.lower(text)
    if contractions:
        lower = F.regexp_replace(lower, CONTRACTION_PATTERN, NEGATION_CUES[0])
    return F.regexp_extract_all(lower, F.lit(TOKEN_PATTERN), 0)


# The fold state is one long: positive hits times 2^32, plus negative hits
# times 16, plus the open window (0..3).  Packing keeps the per-token step
# to integer arithmetic instead of building a struct for every token.
_POS_UNIT = 1 << 32
_NEG_UNIT = 16
_NEG_MASK = (1 << 28) - 1


def polarity_packed(text: Column, contractions: bool = False) -> Column:
    """Positive and negative hits with negation, packed in one long; null text gives 0.

    Decode with ``packed_positive`` and ``packed_negative`` in a later
    projection, so the fold itself runs once per row.
    """
    def step(acc: Column, tok: Column) -> Column:
        window = F.pmod(acc, F.lit(_NEG_UNIT))
        pos_hit = F.when(tok.rlike(_POSITIVE_RE), 1).otherwise(0)
        neg_hit = F.when(tok.rlike(_NEGATIVE_RE), 1).otherwise(0)
        plain = pos_hit * _POS_UNIT + neg_hit * _NEG_UNIT
        flipped = neg_hit * _POS_UNIT + pos_hit * _NEG_UNIT - 1
        return (F.when(tok.isin(*SENTENCE_MARKS), acc - window)
                .when(tok.isin(*NEGATION_CUES), acc - window + NEGATION_WIDTH)
                .otherwise(acc + F.when(window > 0, flipped).otherwise(plain)))

    tokens = lexicon_tokens(F.coalesce(text, F.lit("")), contractions)
    return F.aggregate(tokens, F.lit(0).cast("long"), step)


def packed_positive(packed: Column) -> Column:
    return F.shiftright(packed, 32).cast("int")


def packed_negative(packed: Column) -> Column:
    return F.shiftright(packed, 4).bitwiseAND(F.lit(_NEG_MASK)).cast("int")


def sentiment_label(pos: Column, neg: Column) -> Column:
    """Positive, Negative or Neutral from the hit balance."""
    net = pos - neg
    return F.when(net > 0, "Positive").when(net < 0, "Negative").otherwise("Neutral")


def sentiment_confidence(pos: Column, neg: Column) -> Column:
    """Confidence of the label: grows with the size of the balance, capped at three."""
    net = pos - neg
    return (F.when(net >= 3, 0.99).when(net == 2, 0.905).when(net == 1, 0.82)
            .when(net <= -3, 0.90).when(net == -2, 0.76).when(net == -1, 0.62)
            .when(pos + neg == 0, 0.48).otherwise(0.52))


def positive_lean(pos: Column, neg: Column) -> Column:
    """Probability-like lean towards positive, 0.5 when the hits balance."""
    net = pos - neg
    return (F.when(net >= 3, 0.99).when(net == 2, 0.905).when(net == 1, 0.82)
            .when(net == 0, 0.5).when(net == -1, 0.38).when(net == -2, 0.24)
            .otherwise(0.10))
