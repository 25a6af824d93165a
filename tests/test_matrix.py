"""Matrix parsing and products on small matrices."""

import numpy as np
import pytest

from weft.operators import matrix as mx


def test_parse_and_multiply(spark):
    left = spark.createDataFrame([(0, "1 2 "), (1, " 3  4\r"), (2, "5\t6"), (3, "7"), (4, "8 x")],
                                 "row_id bigint, cells string")
    parsed = mx.parse_rows(left, 2)
    bad = {r.row_id: (r.n_cells, r.n_bad) for r in parsed.where("not valid").collect()}
    assert bad == {3: (1, 0), 4: (2, 1)}
    right = spark.createDataFrame([(0, "7 8 "), (1, "9 10\r")], "row_id bigint, cells string")
    b = mx.load_right_factor(right, 2)
    prod = {r.row_id: list(r.values) for r in mx.multiply_rows(parsed.where("valid"), b).collect()}
    assert prod == {0: [25.0, 28.0], 1: [57.0, 64.0], 2: [89.0, 100.0]}


def test_identity_returns_rows(spark):
    rows = [(i, " ".join(str((i * 7 + j) % 11 - 5) for j in range(4))) for i in range(9)]
    left = mx.parse_rows(spark.createDataFrame(rows, "row_id bigint, cells string"), 4)
    out = {r.row_id: list(r.values) for r in mx.multiply_rows(left, np.eye(4)).collect()}
    assert out == {r.row_id: list(r["values"]) for r in left.collect()}


def test_malformed_right_factor_fails(spark):
    ragged = spark.createDataFrame([(0, "1 2"), (1, "3")], "row_id bigint, cells string")
    with pytest.raises(ValueError):
        mx.load_right_factor(ragged, 2)
    short = spark.createDataFrame([(0, "1 2")], "row_id bigint, cells string")
    with pytest.raises(ValueError):
        mx.load_right_factor(short, 2)


@pytest.mark.parametrize("side", [3, 256])
def test_blocked_product_matches_numpy(spark, side):
    rng = np.random.default_rng(4)
    a, b = rng.integers(-9, 9, (17, 11)).astype(float), rng.integers(-9, 9, (11, 8)).astype(float)
    schema = "row_id bigint, values array<double>"
    left = spark.createDataFrame([(5 * i, r.tolist()) for i, r in enumerate(a)], schema)
    right = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(b)], schema)
    found = {r.row_id: list(r["values"]) for r in mx.blocked_product(left, right, side).collect()}
    assert found == {5 * i: r.tolist() for i, r in enumerate(a @ b)}
    assert mx.blocked_product(left.limit(0), right, side).count() == 0
    for wrong in (right.limit(0), right.where("row_id != 4"), right.where("row_id < 10"), right.union(right.limit(1))):
        with pytest.raises(ValueError):
            mx.blocked_product(left, wrong, side)


def test_large_right_factor_stays_on_the_executors(spark):
    """Both factors are made by Spark: (i + k) mod 7 times (k * j) mod 5."""
    n = 1500
    row = lambda f: f"select id as row_id, transform(sequence(0, {n - 1}), x -> cast({f} as double)) as values from range("
    left, right = spark.sql(row("(id + x) % 7") + "40)"), spark.sql(row("(id * x) % 5") + f"{n})")
    k = np.arange(n)
    want = ((np.arange(40)[:, None] + k) % 7) @ (np.outer(k, k) % 5)
    for r in mx.blocked_product(left, right).collect():
        assert r["values"] == want[r.row_id].tolist()
