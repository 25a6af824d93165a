"""Ranked search against scoring every document, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from weft.llm import ranked_search
from weft.llm.ranked_search import best_documents

DOCS = "doc_id bigint, text string, score int, query string, item_id string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scored(docs, queries, best):
    held = [(d[0], Counter(terms(d[1]))) for d in docs]
    sizes = [sum(c.values()) for _, c in held]
    n_docs, length = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in set(queries):
        scores = []
        for (doc_id, counts), n in zip(held, sizes):
            m = 75 + 25 * n * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        rows += [(item, rank + 1, s[2], -s[0]) for rank, s in enumerate(scores[:best])]
    return sorted(rows, key=str)


def corpus(seed, n=600):
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["É", "ß1", "日本", "the", "THE", "of"] * 10
    text = lambda low, high: " -\n".join(pick.choices(words, k=pick.randrange(low, high)))
    docs = [(i, text(0, 200 if i % 7 else 2000), 1, "x", "y") for i in range(n)]
    docs += [(n + i, docs[3][1], 1, "x", "y") for i in range(30)]  # ties
    docs += [(None, docs[3][1], 1, "x", "y"), (5, docs[5][1], 1, "x", "y"), (-1, None, 1, "x", "y"),
             (-2, "", 1, "x", "y"), (-3, "-- !", 1, "x", "y"), (-4, "the " * 300_000, 1, "x", "y")]
    queries = [(i, text(1, 40)) for i in range(25)] + [(90, None), (91, "!"), (92, "absent"), (93, "the the the of"),
                                                       (93, "the the the of")]
    return docs, queries


@pytest.mark.parametrize("block", [1000, 10])
def test_best_documents_equal_scoring_all(spark, block):
    docs, queries = corpus(4)
    found = best_documents(spark.createDataFrame(docs, DOCS).repartition(5),
                           spark.createDataFrame(queries, "item_id bigint, text string"), block=block)
    assert sorted(map(tuple, found.collect()), key=str) == scored(docs, queries, 20)


def test_pruning_keeps_the_best():
    """Many small buckets, so that most are passed over or searched in part."""
    docs, queries = corpus(6)
    texts = [(t or "").encode() for _, t in queries]
    held = ranked_search.Queries(texts)
    vectors = [Counter(term for term in terms(t) if term.encode() in held.number) for _, t, *_ in docs]
    weights = np.arange(1, len(held.number) + 1)
    state = ranked_search.Search(held, len(held.number), 5, [0] * len(texts))
    rows = []
    for i, counts in enumerate(vectors):
        ids = np.array([held.number[t.encode()] for t in counts], "<u4").tobytes()
        rows.append((i, ids, np.array(list(counts.values()), "<u4").tobytes()))
    make = lambda part: ranked_search.Impacts(np.full(len(part), 50), [r[1] for r in part], [r[2] for r in part],
                                              weights, 100, 5000)
    norms = make(rows).norms()
    order = np.argsort(-norms)
    for at in range(0, len(order), 10):
        part = [rows[i] for i in order[at:at + 10]]
        state.add(np.array([(0, r[0]) for r in part]), make(part), norms[order[at]])
    every = make(rows)
    for q, (ids, counts) in enumerate(zip(held.terms, held.counts)):
        dense = np.zeros(len(held.number), np.int64)
        dense[ids] = counts
        scores = np.bincount(every.row, dense[every.terms] * every.values.astype(float), len(rows)).astype(int)
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if s)[:5]
        assert [(-s, i) for s, _, i in state.found[q].tolist()] == best


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id bigint, text string")
    asked = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert best_documents(docs, asked).count() == 0
    assert best_documents(spark.createDataFrame([(1, "a", 1, "x", "y")], DOCS), queries).count() == 0
