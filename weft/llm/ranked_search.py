"""Ranked lexical search: the best documents for every query, by norm buckets.

A document is a vector of impacts, one for each term, and its score for a query
is their dot product. Vectors are sorted by length and searched in buckets, the
longest first, while each query remembers its k-th best score so far:

- a bucket is passed over by every query whose length times the bucket's
  greatest cannot reach that score (Cauchy-Schwarz);
- within a bucket a query walks only the posting lists that matter: what the
  other terms can add is bounded by their greatest impact in the bucket and by
  the lengths;
- the documents that can still reach the score are rescored in whole numbers.

Terms that no query holds are counted, but not kept, so the vectors are small.
Texts are read once for each block of queries. The longest vectors are searched
first and give every task a score to beat; each task returns k rows a query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.llm.batches import keyed_text, record_batches, slices, stored
from weft.operators.ordering import number_rows
from weft.sources.tables import read_table

BEST = 20
#: Queries that are searched together; their terms are sent to the executors.
QUERY_BLOCK = 1000
#: A bucket is full at so many documents or impacts.
BUCKET_ROWS = 4096
BUCKET_IMPACTS = 1 << 20
#: About so many of the longest vectors are searched before all others.
FIRST_ROWS = 4 * BUCKET_ROWS
SLICE = 1 << 20

# ASCII letters and digits and every byte of other characters belong to terms; A-Z count as a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))

VECTORS = pa.schema([("doc_id", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.binary()), ("counts", pa.binary())])
VECTORS_DDL = "doc_id bigint, n_terms bigint, terms binary, counts binary"
HITS = pa.schema([("query", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])
HITS_DDL = "query bigint, doc_id bigint, score bigint"


def terms_of(content: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, some at a time."""
    content, start = content.translate(_TERM_BYTES), 0
    while start < len(content):
        end = content.find(b" ", start + SLICE)
        end = len(content) if end < 0 else end
        yield content[start:end].split()
        start = end


class Queries:
    """A block of queries over the terms that they hold."""

    def __init__(self, texts: list[bytes]) -> None:
        held = [Counter(term for part in terms_of(text) for term in part) for text in texts]
        self.number = {term: i for i, term in enumerate(sorted(set().union(*held)))}
        self.terms = [np.array([self.number[t] for t in counts], np.int64) for counts in held]
        self.counts = [np.array(list(counts.values()), np.int64) for counts in held]


def _count_terms(number: dict[bytes, int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for doc_id, content in zip(batch["doc_id"].to_pylist(), batch["content"]):
                n, counts = 0, Counter()
                for part in terms_of(content.as_py()):
                    n += len(part)
                    counts.update(map(number.get, part))
                counts.pop(None, None)
                yield (doc_id, n, np.fromiter(counts.keys(), "<u4", len(counts)).tobytes(),
                       np.fromiter(counts.values(), "<u4", len(counts)).tobytes())

    yield from record_batches(rows(), VECTORS)


def term_weights(vectors: DataFrame, n_terms: int) -> tuple[np.ndarray, int, int]:
    """``floor(1000 * ln((2N + 2) / (2df + 1)))`` of every term, N, and the number of all terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(n_terms, np.int64)
        for batch in batches:
            for terms in batch["terms"]:
                seen[np.frombuffer(terms.as_py(), "<u4")] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["term", "n"])

    n_docs, length = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    counts = vectors.select("terms").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
    weights = np.full(n_terms, math.floor(1000 * math.log(2 * n_docs + 2)), np.int64)
    for term, df in counts.collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    return weights, n_docs, length


class Impacts:
    """The impact of each term in each document of a batch; ``row`` says whose it is."""

    def __init__(self, n_terms: np.ndarray, terms: list[bytes], counts: list[bytes], weights: np.ndarray,
                 n_docs: int, length: int) -> None:
        self.sizes = np.array([len(t) // 4 for t in terms], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.row = np.repeat(np.arange(len(terms)), self.sizes)
        self.terms = np.frombuffer(b"".join(terms), "<u4").astype(np.int64)
        tf = np.frombuffer(b"".join(counts), "<u4").astype(np.int64)
        m = 75 + 25 * n_terms * n_docs // max(length, 1)
        self.values = weights[self.terms] * (1_000_000_000 * tf // (1000 * tf + 12 * m[self.row]))

    def norms(self) -> np.ndarray:
        return np.sqrt(np.bincount(self.row, self.values.astype(float) ** 2, len(self.sizes)))


class Search:
    """Keeps the best documents of every query over buckets of falling vector length."""

    def __init__(self, queries: Queries, n_terms: int, best: int, least: list[int]) -> None:
        self.queries, self.n_terms, self.best = queries, n_terms, best
        self.least = list(least)
        self.found = [np.empty((0, 3), np.int64) for _ in least]  # score, whether unnamed, doc_id
        self.norms = [math.sqrt(float((c.astype(float) ** 2).sum())) for c in queries.counts]

    def add(self, ids: np.ndarray, impacts: Impacts, longest: float) -> None:
        """Search one bucket; ``ids`` has ``unnamed, doc_id`` rows, ``longest`` is its greatest vector length."""
        order = np.argsort(impacts.terms, kind="stable")
        rows, values = impacts.row[order], impacts.values[order]
        begin = np.concatenate(([0], np.cumsum(np.bincount(impacts.terms, minlength=self.n_terms))))
        greatest = np.zeros(self.n_terms, np.int64)
        held = np.flatnonzero(np.diff(begin))
        if len(held):
            greatest[held] = np.maximum.reduceat(values, begin[held])
        for q, (terms, counts) in enumerate(zip(self.queries.terms, self.queries.counts)):
            least = self.least[q]
            if self.norms[q] * longest * (1 + 1e-9) < least:
                continue
            bounds = counts * greatest[terms]
            at = np.argsort(-bounds, kind="stable")
            at = at[bounds[at] > 0]
            # What the terms after each one can still add, by coordinates and by length.
            rest = bounds[at][::-1].cumsum()[::-1] - bounds[at]
            length = np.sqrt(np.maximum((counts[at][::-1].astype(float) ** 2).cumsum()[::-1]
                                        - counts[at].astype(float) ** 2, 0)) * longest * (1 + 1e-9) + 1
            rest = np.minimum(rest, length)
            walked = min(len(at), 1 + int((rest >= least).sum()))
            score = np.zeros(len(ids), np.int64)
            for i in at[:walked]:
                span = slice(begin[terms[i]], begin[terms[i] + 1])
                score[rows[span]] += counts[i] * values[span]
            more = rest[walked - 1] if walked else 0
            left = np.flatnonzero((score > 0) & (score + more >= max(least, 1)))
            if walked < len(at):
                weight = np.zeros(self.n_terms, np.int64)
                weight[terms] = counts
                for x in left.tolist():
                    span = slice(impacts.ends[x] - impacts.sizes[x], impacts.ends[x])
                    score[x] = weight[impacts.terms[span]] @ impacts.values[span]
            self._keep(q, ids[left], score[left])

    def _keep(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        both = np.concatenate((self.found[q], np.column_stack((scores, ids))))
        self.found[q] = both[np.lexsort((both[:, 2], both[:, 1], -both[:, 0]))[:self.best]]
        if len(self.found[q]) == self.best:
            self.least[q] = max(self.least[q], int(self.found[q][-1, 0]))


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows in groups of at most ``BUCKET_ROWS``, closed early at ``BUCKET_IMPACTS``."""
    held, size = [], 0
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("doc_id", "n_terms", "terms", "counts", "norm"))):
            held.append(row)
            size += len(row[2]) // 4
            if len(held) == BUCKET_ROWS or size >= BUCKET_IMPACTS:
                yield held
                held, size = [], 0
    if held:
        yield held


def _search_block(content: DataFrame, queries: Queries, best: int) -> DataFrame:
    """``query`` (place in the block), ``doc_id, score``: each task's best documents of its part."""
    context, n_terms = content.sparkSession.sparkContext, len(queries.number)
    shared = context.broadcast(queries)
    vectors = stored(content.mapInArrow(lambda b: _count_terms(shared.value.number, b), VECTORS_DDL),
                     "search/vectors")
    statistics = context.broadcast(term_weights(vectors, n_terms))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 512):
            impacts = Impacts(batch["n_terms"].to_numpy(), batch["terms"].to_pylist(), batch["counts"].to_pylist(),
                              *statistics.value)
            yield batch.append_column("norm", pa.array(impacts.norms()))

    def search(rows: DataFrame, least: list[int]) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            state = Search(shared.value, n_terms, best, least)
            for rows in _buckets(batches):
                doc_ids, sizes, terms, counts, norms = zip(*rows)
                ids = np.array([(i is None, i or 0) for i in doc_ids], np.int64)
                state.add(ids, Impacts(np.array(sizes), terms, counts, *statistics.value), max(norms))
            yield from record_batches(((q, None if unnamed else doc_id, score) for q, hits in enumerate(state.found)
                                       for score, unnamed, doc_id in hits.tolist()), HITS)
        return rows.mapInArrow(found, HITS_DDL)

    ranges = stored(vectors.where("octet_length(terms) > 0").mapInArrow(measure, VECTORS_DDL + ", norm double")
                    .repartitionByRange(F.desc("norm"), "doc_id").sortWithinPartitions(F.desc("norm"))
                    .withColumn("part", F.spark_partition_id()), "search/ranges")
    first = ranges.where("part = 0").select("norm").orderBy(F.desc("norm")).limit(FIRST_ROWS)
    cut = first.agg(F.min("norm")).first()[0] or 0.0
    longest = stored(search(ranges.where(F.col("norm") >= cut), [0] * len(queries.terms)), "search/longest")
    least = [0] * len(queries.terms)
    scores = F.sort_array(F.collect_list("score"), asc=False)
    for query, score in longest.groupBy("query").agg(F.get(scores, F.lit(best - 1))).collect():
        least[query] = score or 0
    return longest.unionByName(search(ranges.where(F.col("norm") < cut), least))


def best_documents(docs: DataFrame, queries: DataFrame, best: int = BEST, id_col: str = "doc_id",
                   text_col: str = "text", query_id: str = "item_id", query_text: str = "text",
                   block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``best`` documents of each query with a score above 0.

    Terms are runs of ASCII letters, digits and any non-ASCII characters, A-Z as
    a-z. With N documents that have terms, L terms in all, n in a document, tf
    times the term in it and df documents that hold it, the score sums, over the
    query's terms with repeats, ``w * (10**9 * tf div (1000 * tf + 12 * m))``,
    where ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and
    ``m = 75 + 25 * n * N div L``. Equal scores rank by rising ``doc_id``, null
    last. Null texts have no terms and are never found. Equal rows of
    ``queries`` are one query. Rows of ``docs`` are ranked one by one.
    """
    content = keyed_text(docs, id_col, text_col)
    asked = stored(queries.select(F.col(query_id).alias(query_id), F.col(query_text).alias("_text")).distinct(),
                   "search/queries")
    n_blocks = 1 + asked.count() // block
    asked = number_rows(asked, [query_id, "_text"], "query", n_blocks)
    found = None
    for i in range(n_blocks):
        texts = asked.where(F.col("query").between(i * block + 1, (i + 1) * block)).orderBy("query")
        rows = [(r[0] or "").encode() for r in texts.select("_text").collect()]
        hits = _search_block(content, Queries(rows), best).withColumn("query", F.col("query") + i * block + 1)
        found = hits if found is None else found.unionByName(hits)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(asked.select("query", query_id), "query").select(query_id, "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best documents of the whole ``documents`` table for every ``benchmark`` item."""
    return best_documents(read_table(spark, base_dir, "documents", ["doc_id", "text"]),
                          read_table(spark, base_dir, "benchmark", ["item_id", "text"]))
