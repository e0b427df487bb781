"""Best products and factors of new users against direct computations."""

import numpy as np
import pytest

from revlens.operators.best_products import best_products
from revlens.operators.recommender import fold_in


def table_of(spark, name, factors):
    return spark.createDataFrame([(f"{name}{i:04}", [float(f) for f in row]) for i, row in enumerate(factors)],
                                 f"{'user_id' if name == 'u' else 'parent_asin'} string, factors array<float>")


@pytest.mark.parametrize("block", [500_000, 900])
def test_best_products_equal_scoring_every_pair(spark, block):
    rng = np.random.default_rng(2)
    # Whole numbers give many equal scores; one user likes everything equally, and lengths differ widely.
    users = rng.integers(-2, 3, (150, 4))
    users[0] = 0
    products = rng.integers(-2, 3, (3000, 4)) * rng.integers(1, 9, (3000, 1))
    found = best_products(table_of(spark, "u", users), table_of(spark, "p", products), 7, block).collect()
    got = {(r["user_id"], r["rank"]): (r["parent_asin"], r["score"]) for r in found}
    scores = users @ products.T
    for i, row in enumerate(scores):
        order = sorted(range(len(row)), key=lambda j: (-row[j], j))[:7]
        assert [got[f"u{i:04}", rank + 1] for rank in range(7)] == [(f"p{j:04}", row[j]) for j in order]
    assert len(got) == 7 * len(users)


def test_fewer_products_than_asked_for(spark):
    one = np.array([[1.0, 2.0]])
    assert [tuple(r) for r in best_products(table_of(spark, "u", one), table_of(spark, "p", one), 3).collect()] == [
        ("u0000", 1, "p0000", 5.0)]
    assert best_products(table_of(spark, "u", one), table_of(spark, "p", one).limit(0), 3).count() == 0


def test_factors_of_new_users_solve_their_normal_equations(spark):
    rng = np.random.default_rng(6)
    products = rng.normal(size=(40, 3)).astype("float32")
    ratings = [(f"new{u}", f"p{p:04}", float(rng.integers(1, 6))) for u in range(9) for p in rng.integers(0, 40, u + 1)]
    ratings.append(("stranger", "unknown product", 5.0))
    table = spark.createDataFrame(ratings, "user_id string, parent_asin string, rating float")
    found = {r["user_id"]: np.array(r["factors"]) for r in fold_in(table, table_of(spark, "p", products), 3).collect()}
    assert set(found) == {f"new{u}" for u in range(9)}
    for user, x in found.items():
        mine = [(products[int(p[1:])].astype(float), r) for u, p, r in ratings if u == user]
        slope = sum((x @ p - r) * p for p, r in mine) + 0.1 * len(mine) * x
        assert np.abs(slope).max() < 1e-9
