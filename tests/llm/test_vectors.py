"""Vector codes and near-duplicate vectors against brute force on small made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from ledgerline.llm import vector_codes, vector_groups
from ledgerline.llm.lookups import look_up

SCHEMA = "vec_id long, embedding array<float>, label int, id string, error string"
ODD = [None, [], [None] * 8, [float("nan")] + [1.0] * 7, [1.0] * 7 + [float("inf")], [0.5] * 3]


def _table(spark, vectors, more=ODD):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], None if i % 3 == 0 else i % 3, "x", "y")
            for i, v in enumerate([*vectors, *more])]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize("size", [3, 2**20, 2**31])
def test_products_are_exact(size):
    draw = np.random.default_rng(size)
    a, b = draw.integers(-size, size, (30, 5)), draw.integers(-size, size, (20, 5))
    exact = [[sum(int(x) * int(y) for x, y in zip(r, c)) for c in b] for r in a]
    if size < 2**31:
        assert vector_codes.exact_products(a, b).tolist() == exact
    else:  # sums beyond 64 bits wrap around, as whole numbers of that size do
        wrapped = [[(v + 2**63) % 2**64 - 2**63 for v in row] for row in exact]
        assert vector_codes.exact_products(a, b).tolist() == wrapped


def test_codes_match_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(150, 8)).astype(np.float32)
    vectors[60:70] = vectors[:10]  # repeated vectors, so entries tie
    table = _table(spark, vectors)
    whole = [[int(np.floor(1024 * float(x))) for x in v] for v in vectors]
    books = [[row[2 * p : 2 * p + 2] for row in whole[:20]] for p in range(4)]

    def assign(row, p):
        part = row[2 * p : 2 * p + 2]
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), e) for e, entry in enumerate(books[p]))

    for _ in range(3):
        moved = [[list(entry) for entry in book] for book in books]
        for p in range(4):
            for e in range(20):
                own = [row[2 * p : 2 * p + 2] for row in whole if assign(row, p)[1] == e]
                if own:
                    moved[p][e] = [sum(column) // len(own) for column in zip(*own)]
        books = moved
    fitted = vector_codes.fit_codebooks(table, entries=20, rounds=3)
    assert fitted.entries.tolist() == books
    assert fitted.sha256() == hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    coded = vector_codes.encode_vectors(table, fitted, keep=("label",))
    found = {r.vec_id: (r.code, r.error) for r in coded.collect()}
    assert coded.columns == ["vec_id", "label", "code", "error"]
    expected = [[assign(row, p) for p in range(4)] for row in whole]
    assert found == {i: ("".join(f"{e:02x}" for _, e in parts), sum(d for d, _ in parts)) for i, parts in enumerate(expected)}


def test_codes_of_extreme_and_missing_vectors(spark):
    # Made-up extremes: far more than any embedding holds.
    table = _table(spark, [[3e38] * 7, [-3e38] * 7, [0.0] * 7])
    books = vector_codes.fit_codebooks(table)
    coded = {r.vec_id: r.error for r in vector_codes.encode_vectors(table, books).collect()}
    assert coded == {0: 0, 1: 0, 2: 0} and books.entries.shape == (4, 3, 2)
    nothing = vector_codes.fit_codebooks(table.limit(0))
    assert vector_codes.encode_vectors(table, nothing).count() == 0


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "BLOCK_ROWS", 40)
    draw = np.random.default_rng(7)
    x = draw.normal(size=(900, 8))
    x[100:300] = x[0] + draw.normal(size=(200, 8)) * 0.2  # a group with links missing inside it
    x[300:600] = x[1] * draw.uniform(0.5, 9, (300, 1))  # copies of one direction
    x[600:700] = x[500:600] + draw.normal(size=(100, 8)) * 0.02
    x = x.astype(np.float32)
    table = _table(spark, x, [*ODD, [0.0] * 8])
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    smallest = np.arange(len(x))
    while True:
        nearest = np.minimum(smallest, np.where(near, smallest, len(x)).min(axis=1))
        if (nearest == smallest).all():
            break
        smallest = nearest
    found = {r.vec_id: r for r in vector_groups.near_vectors(table).collect()}
    assert len(found) == len(x) + len(ODD) + 1
    for i in range(len(x)):
        assert tuple(found[i])[1:] == (near[i].sum(), smallest[i], smallest[i] == i)
    assert all(tuple(found[i])[1:] == (0, i, True) for i in range(len(x), len(found)))
    assert vector_groups.near_vectors(table.limit(0)).count() == 0


def test_pairs_at_the_threshold_are_found(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(6000, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    side = draw.normal(size=(500, 32))
    side -= (side * x[:500]).sum(axis=1)[:, None] * x[:500]
    side /= np.linalg.norm(side, axis=1)[:, None]
    table = _table(spark, np.vstack([x, 0.905 * x[:500] + np.sqrt(1 - 0.905**2) * side]), [])
    found = [r.n_links > 0 for r in vector_groups.near_vectors(table, window=16).orderBy("vec_id").collect()]
    assert np.mean(found[6000:]) > 0.95


def test_look_up_serves_frequent_and_missing_keys(spark):
    rows = spark.createDataFrame([(None if i % 2 else i,) for i in range(3000)], "k int")
    table = spark.createDataFrame([(None, "n"), (0, "z"), (10, "t")], "k int, v string")
    found = look_up(rows, table, "k").groupBy("k", "v").count().collect()
    assert {tuple(r) for r in found} == {(None, "n", 1500), (0, "z", 1), (10, "t", 1)}
