"""The corpus pipeline on a small invented corpus: what each stage must drop, cut and keep."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from revlens.session import new_run_dir

WORDS = ["river", "stone", "walks", "under", "light", "seven", "birds", "over", "quiet", "hills"]


def test_stages_drop_copies_and_leaks_and_keep_the_rest(spark):
    rng = np.random.default_rng(8)

    def prose(n=80):
        return " ".join(rng.choice(WORDS, n))

    # Invented texts, the junk included.
    texts = [prose() if i % 3 else " ".join(w.upper() + "$$$" for w in rng.choice(WORDS, 80)) for i in range(90)]
    item, passage = prose(30), prose(20)
    texts += [texts[1], texts[2] + ".", f"{prose()} {item} {prose()}", f"{prose(90)} {passage}", f"{passage} {prose(90)}",
              None, "", "too short"]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    rows += [(None, texts[4], None, None, None), (200, prose(), None, None, None), (200, prose(), None, None, None)]
    folder = new_run_dir(spark, "test-corpus")
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i % 3 > 0)) for i in range(90)], "doc_id long, quality int"),
        "benchmark": ([(1, item), (2, "river"), (3, None)], "item_id long, text string")}
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")

    found = corpus_pipeline.run(spark, folder).collect()
    ids = [row["doc_id"] for row in found]
    clean = [i for i in range(90) if i % 3]
    assert sorted(i for i in ids if i is not None) == [*clean, 93, 94, 200, 200]
    assert ids.count(None) == 1
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

    def ids_of(text):
        return " ".join(map(str, coder.encode(text, add_special_tokens=False).ids))

    coded = {row["doc_id"]: row["ids"] for row in found}
    assert all(coded[i] == ids_of(texts[i]) for i in [*clean, 93])
    assert coded[94] == ids_of(texts[94].removeprefix(passage))
