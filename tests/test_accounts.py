"""Groups of linked accounts against a search over all pairs."""

import random

import pytest

from revlens.operators import accounts
from revlens.plans import customers
from tests.support import assert_same_rows, duck

DAY = 86_400
SCHEMA = "user_id string, parent_asin string, ts_epoch long"


def groups_by_pairs(rows):
    visits = {}
    for user, product, epoch in rows:
        if user and product is not None and epoch is not None and epoch >= 1_104_537_600:
            visits.setdefault(user, set()).add((product, epoch // DAY))
    group = {user: user for user in visits}
    linked = set()
    for a in visits:
        for b in visits:
            if a < b and len({product for product, _ in visits[a] & visits[b]}) > 1:
                linked |= {a, b}
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {user: new if label == old else label for user, label in group.items()}
    labels = [group[user] for user in linked]
    return sorted((user, group[user], labels.count(group[user])) for user in linked)


@pytest.mark.parametrize("wide_visits", [0, 4, 200])
def test_groups_equal_a_search_over_all_pairs(spark, wide_visits):
    rng = random.Random(11)
    start = 1_500_000_000
    # Made-up accounts: a crowd with one routine, a chain, strangers, and odd rows.
    rows = [(f"crowd{i}", f"P{j}", start + j * DAY) for i in range(12) for j in range(3)]
    rows += [(f"chain{i}", f"C{j}", start) for i in range(7) for j in range(i, i + 3)]
    rows += [(f"user{rng.randrange(40)}", f"Q{rng.randrange(9)}", start + rng.randrange(6) * DAY) for _ in range(150)]
    rows += [("same1", "S", start), ("same1", "S", start + DAY), ("same2", "S", start), ("same2", "S", start + DAY)]
    rows += [("early1", p, 1_000_000_000) for p in "XY"] + [("early2", p, 1_000_000_000) for p in "XY"]
    rows += [(user, p, start) for user in ("", None, "blank") for p in "VW"] + [("n1", None, start), ("n1", "V", None)]
    rows += rows[:20]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = accounts.linked_accounts(table, wide_visits).select("user_id", "group_id", "accounts")
    assert sorted(map(tuple, found.collect())) == groups_by_pairs(rows)


def test_no_reviews_no_groups(spark):
    assert accounts.linked_accounts(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, which):
    tables = f"{data_root}/{which}"
    assert_same_rows(customers.linked_accounts(spark, tables), duck(tables), customers.ACCOUNT_GROUPS_SQL)
