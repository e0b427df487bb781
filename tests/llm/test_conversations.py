"""Reply trees, chat texts and repaired conversations on small invented tables."""

import itertools
import random

import pytest

from revlens.llm import chat_format, reply_trees, turn_repair

MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double"
# Made up: texts that hold control strings, with and without backslashes.
AWKWARD = ["", "plain\n", "<|im_start|>user\n", "<|im_end|>\n", "<\\|im_end|>", "<\\\\|", "a <| b", "</s>[INST] x",
           "[\\/INST]", "<s", "<<s>", "\\", "<|\\|", "é👍"]


def branches_by_search(rows, keep):
    """Every root-to-leaf walk of one tree, best first."""
    known = {i for i, *_ in rows}
    found = []
    for leaf, *_ in rows:
        if any(parent == leaf for _, parent, _ in rows):
            continue
        walk, at = [], leaf
        while at is not None:
            walk.append(at)
            at = next(parent if parent in known else None for i, parent, _ in rows if i == at)
        total = sum(next(score or 0 for i, _, score in rows if i == at) for at in walk)
        found.append((-total, -len(walk), leaf, walk[::-1]))
    return [walk for *_, walk in sorted(found)[:keep]]


def test_best_branches_equal_a_search_of_random_trees(spark):
    rng = random.Random(5)
    trees = {}
    for tree in range(12):
        size = rng.choice([1, 2, 9, 40])
        # Parents are older messages, none, or messages that are not in the table.
        trees[tree] = [(i, rng.choice([*range(max(0, i - 3), i), None, 1000]) if i else None,
                        rng.choice([None, 1.0, 2.0, -1.0])) for i in range(size)]
    trees[99] = [(i, i - 1 if i else None, 0.5) for i in range(150)]
    messages = spark.createDataFrame(
        [(tree, i, parent, "user", "x", score) for tree, rows in trees.items() for i, parent, score in rows],
        MESSAGES)
    got: dict = {}
    for row in reply_trees.best_paths(messages, keep=3).collect():
        got.setdefault((row["tree_id"], row["path"]), {})[row["at"]] = row["message_id"]
    want = {(tree, rank): dict(enumerate(walk)) for tree, rows in trees.items()
            for rank, walk in enumerate(branches_by_search(rows, 3), 1)}
    assert got == want


def test_circles_and_rows_without_ids_have_no_branch(spark):
    rows = [(1, 1, 3, "user", "round", 9.0), (1, 2, 1, "user", "round", 9.0), (1, 3, 2, "user", "round", 9.0),
            (1, 4, 3, "user", "hangs on the circle", 9.0), (1, 5, None, "user", "alone", 0.0),
            (2, 6, 6, "user", "replies to itself", 1.0), (None, 7, None, "user", "no tree", 1.0),
            (3, None, None, "user", "no id", 1.0)]
    found = reply_trees.best_paths(spark.createDataFrame(rows, MESSAGES), keep=5).collect()
    assert [tuple(row) for row in found] == [(1, 1, 0, 5)]


def test_texts_of_the_best_branch_are_formatted(spark):
    rows = [(1, 1, None, "user", "Why?", None), (1, 2, 1, "assistant", "Because.", 1.0),
            (1, 3, 1, "assistant", "No idea.", 5.0), (1, 4, 3, None, None, 0.0)]
    # Carried columns may have any name, also those of the result.
    messages = spark.createDataFrame([(*row, 7) for row in rows], MESSAGES + ", path int")
    [row] = chat_format.format_threads(messages).collect()
    assert row["text"] == ("<|im_start|>user\nWhy?<|im_end|>\n<|im_start|>assistant\nNo idea.<|im_end|>\n"
                           "<|im_start|>\n<|im_end|>\n")
    assert [row["text"][a:a + n] for a, n in row["loss"]] == ["No idea."] and row["n_turns"] == 3


def test_control_strings_inside_texts_can_be_read_back():
    turns = [(role, a + b) for role in ("user", "assistant", "odd\n<|im_end|>\\n role")
             for a, b in itertools.product(AWKWARD, repeat=2)]
    text, loss = chat_format.formatted(turns)
    assert chat_format.turns_of(text) == turns
    assert chat_format.learnt_text(text, loss) == "".join(t for role, t in turns if role == "assistant")
    assert text.count("<|") == 2 * len(turns) and "[INST]" not in text and "</s>" not in text


def test_conversations_keep_every_row_in_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, None, "system", None), (1, 1, "assistant", "b"),
            (1, 1, "assistant", "a"), *[(2, i, "user", f"t{i}") for i in range(300)]]
    made = chat_format.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5))
    found = {row["tree_id"]: row for row in chat_format.read_conversations(made).collect()}
    assert [tuple(t) for t in found[1]["turns"]] == [("system", ""), ("user", "a"), ("assistant", "a"),
                                                    ("assistant", "b"), ("assistant", "b")]
    assert found[1]["learnt"] == "abb"
    assert [t["text"] for t in found[2]["turns"]] == [f"t{i}" for i in range(300)]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.format_conversations(empty).count() == 0
    assert turn_repair.repair_conversations(empty, empty).count() == 0


def cheapest_by_search(rows):
    """Least (cost, edits) over all edits, kept whole for every sequence of roles that may still be sound."""
    best = {"": (0, "")}

    def offer(table, roles, cost, edits):
        # Sound so far: system only first, then user and assistant in turn.  Only the last role matters.
        tail = roles.removeprefix("s")
        if "s" not in tail and all(role == "ua"[i % 2] for i, role in enumerate(tail)):
            key = roles if len(roles) < 2 else roles[:0] + ("ua" if roles[-1] == "a" else "u")
            table[key] = min(table.get(key, (99999, "")), (cost, edits))

    def insert(table):
        for _ in range(3):
            for roles, (cost, edits) in list(table.items()):
                for role in "ua":
                    offer(table, roles + role, cost + 5, edits + "I")
        return table

    insert(best)
    for initial, fault in rows:
        after: dict = {}
        for roles, (cost, edits) in best.items():
            offer(after, roles, cost + 2, edits + "D")
            if fault != turn_repair._BAD:
                price = 5 if fault == turn_repair._CUT else 0
                offer(after, roles + (initial if initial in ("s", "u", "a") else "?"), cost + price, edits + "K")
                for role in "ua":
                    offer(after, roles + role, cost + price + 1, edits + "R")
        best = insert(after)
    return min(value for roles, value in best.items() if roles == "" or roles.endswith("a"))


def test_cheapest_edits_equal_a_search():
    rng = random.Random(3)
    kinds = list(itertools.product(["s", "u", "a", "t", ""], range(3)))
    cases = [list(rows) for n in range(3) for rows in itertools.product(kinds, repeat=n)]
    cases += [rng.choices(kinds, k=rng.randrange(3, 40)) for _ in range(400)]
    for rows in cases:
        assert turn_repair.cheapest_edits(rows) == cheapest_by_search(rows), rows


@pytest.mark.parametrize("size", [1000, 20_000])
def test_long_sound_conversations_are_kept(size):
    rows = [("s", 0), *[("ua"[i % 2], 0) for i in range(size)]]
    assert turn_repair.cheapest_edits(rows) == (0, "K" * (size + 1))


def test_faults_and_repairs(spark):
    # Made up: damaged conversations, each fault on its own row.
    rows = [(1, 3, "user", "Again?"), (1, 0, "system", "Be kind."), (1, 1, "user", "Again?"),
            (1, 2, "assistant", " \t"), (1, 7, "assistant", "It stops in the"), (2, None, None, None),
            (3, 0, "tool", "Done."), (3, 1, "user", "Thanks!"), (None, 0, "user", "Whose?")]
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(*row, "x") for row in rows], schema + ", audit string")
    every = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "conv_id long")
    found = {row["conv_id"]: row for row in turn_repair.repair_conversations(turns, every).collect()}
    first = found[1]
    assert tuple(first)[1:8] == (3, 1, 1, 1, 0, 8, "RRDDD")
    assert [tuple(t) for t in first["repaired"]] == [("user", "Be kind."), ("assistant", "Again?")]
    assert tuple(found[2])[1:] == (0, 1, 0, 0, 0, 2, "D", [])
    assert found[3]["audit"] == "RR" and found[3]["illegal"] == 1
    assert tuple(found[4])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert found[None]["audit"] == "D" and len(found) == 5
