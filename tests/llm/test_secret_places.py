"""Secrets of known shapes against a plain Python version; all credentials are made up for the test."""

import hashlib
import re
import time

import pyarrow.parquet as pq
import pytest

from weft.llm import secrets

PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def known_shapes(text):
    spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, fits)) in
             enumerate(PATTERNS.items()) for m in re.finditer(pattern, text or "") if fits(m)]
    return [s[2] for s in sorted(spans)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_places_in_whole_tables(spark, data_root, folder):
    table = pq.read_table(f"{data_root}/{folder}/documents.parquet", columns=["doc_id", "text"]).to_pydict()
    found = {r.doc_id: r for r in secrets.document_secrets(spark, f"{data_root}/{folder}").collect()}
    assert len(found) == len(table["doc_id"])
    for doc_id, text in zip(table["doc_id"], table["text"]):
        want, row = known_shapes(text), found[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) <= set(row.spans.split(",")) | {""}
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(w.startswith(k) for w in want) for k in PATTERNS]


def test_many_matches_and_long_strings_take_seconds(spark):
    n = 20_000
    many = " ".join(f"é token={i:08d} AKIA{i:012d}" for i in range(n))
    rows = [(1, many), (2, "Zq7x" * 100_000), (3, "no Zx9Kq2Lw8Vb4Tn6R here")]
    ratios = [1.0] * len(secrets.ALPHABET) ** 2
    begin = time.time()
    found = secrets.secret_spans(spark.createDataFrame(rows, "doc_id int, text string"), ratios)
    found = {r.doc_id: [f"{secrets.KINDS[s.kind]}:{s.start}:{s.end}" for s in r.spans] for r in found.collect()}
    assert found == {1: known_shapes(many), 2: ["random:0:400000"], 3: ["random:3:19"]}
    assert time.time() - begin < 60
