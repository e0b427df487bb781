"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

from revlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranked_by_scoring_all(docs, items, k):
    counts = [(i, Counter(words)) for i, text in docs if (words := words_of(text))]
    n_docs, total = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            part = 100 - 90 + 90 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * part)) for t in set(words_of(text)) if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)] + ["ÉTÉ", "Été", "日本", "X9", "don't"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 40])))) for i in range(300)]
    # Copies tie; the others have no terms, no id or very many terms.
    docs += [(i, docs[7][1]) for i in range(300, 340)]
    docs += [(400, None), (401, ""), (402, "?! ..."), (None, "w1 w2 w3"), (403, "w1 w2 " * 20_000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=6))) for i in range(25)]
    items += [(50, docs[7][1]), (51, None), (52, "unheard-of words"), (53, "")]
    # Extra columns with the names of results.
    table = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int")
    asked = spark.createDataFrame(items, "item_id long, text string")
    want = ranked_by_scoring_all(docs, items, 10)
    assert len(want) > 200
    for batch in (500, 7):
        got = ranked_search.search(table.repartition(4), asked, batch_queries=batch)
        assert sorted(map(tuple, got.collect())) == want


def test_empty_tables_find_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "word")], none.schema)
    assert ranked_search.search(none, some).count() == 0
    assert ranked_search.search(some, none).count() == 0
    # A word that every document has still weighs a little.
    assert ranked_search.search(some, some).count() == 1
