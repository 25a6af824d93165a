"""Document fingerprints from a text's most improbable byte windows.

Every window of 24 bytes is ranked by its self-information: how many bits its
byte pairs take under the byte-pair statistics of the whole corpus. A window
that ranks highest in some run of 64 neighbours is a feature. Features go, in order,
into a chain of Bloom filters, the next one starting when one is full, so a
fingerprint grows with its text. Two fingerprints are compared by the bits
their filters have in common, normalised by what chance and a full match give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.batches import keyed_text, slices
from weft.llm.hashing import U, mix

WINDOW = 24
#: Length of a run of neighbouring windows, a power of two.
RUN = 64
#: Windows that are ranked at a time, whole runs.
SLICE = 1 << 20
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
_WEIGHTS = np.random.default_rng(11).integers(1, 2**64 - 1, WINDOW, np.uint64) | U(1)


def byte_pair_bits(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Self-information in 1/256 bits of every byte after every other, over all texts.

    At most 65,536 sums reach the driver, however large the corpus is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(65536, np.int64)
        for batch in batches:
            for content in batch["content"]:
                total += np.bincount(_pairs(np.frombuffer(content.as_py(), np.uint8)), minlength=65536)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    counts = np.ones(65536)
    text = docs.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("content"))
    for pair, n in (text.mapInArrow(count, "pair bigint, n bigint")
                    .groupBy("pair").agg(F.sum("n")).collect()):
        counts[pair] += n
    after = counts.reshape(256, 256)
    return np.round(-256 * np.log2(after / after.sum(1, keepdims=True))).astype(np.int32).ravel()


def _pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]


def improbable_windows(data: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Starts of the windows that rank highest within some run of ``RUN`` windows.

    Of equal ranks that at the smallest multiple of a power of two wins, so that
    neighbouring runs of repetitive text agree on one.
    """
    sums = np.concatenate(([0], np.cumsum(bits[_pairs(data)], dtype=np.int64)))
    rank = sums[WINDOW - 1:] - sums[:len(sums) - WINDOW + 1]
    at = np.arange(len(rank))
    best = (rank * RUN + RUN - 1 - at % RUN) << 32 | at
    step = 1
    while step < RUN and len(best) > step:
        best = np.maximum(best[:-step], best[step:])
        step *= 2
    at = best & 0xFFFFFFFF
    return at[np.concatenate(([True], at[1:] != at[:-1]))]


def features(data: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Codes of the improbable windows of a text, each once, in order of appearance."""
    codes = []
    for start in range(0, max(1, len(data) - WINDOW - RUN + 2), SLICE):
        part = data[start:start + SLICE + WINDOW + RUN - 2]
        windows = np.lib.stride_tricks.sliding_window_view(part, WINDOW)[improbable_windows(part, bits)]
        codes.append(mix((windows.astype(U) * _WEIGHTS).sum(1, dtype=U)))
    found, first = np.unique(np.concatenate(codes), return_index=True)
    return found[np.argsort(first)]


def fingerprint(content: bytes, bits: np.ndarray) -> bytes:
    """The chained filters of a text, one after another; empty for an empty text."""
    if not content:
        return b""
    codes = features(np.frombuffer(content.ljust(WINDOW, b"\0"), np.uint8), bits)
    chain = np.zeros((-(-len(codes) // FILTER_FEATURES), FILTER_BITS), bool)
    row = np.arange(len(codes)) // FILTER_FEATURES
    for k in range(HASHES):
        chain[row, (codes >> U(11 * k) & U(FILTER_BITS - 1)).astype(np.int64)] = True
    return np.packbits(chain).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """0 (no more in common than by chance) to 1 (the same features).

    Each filter of the shorter chain counts with its best match in the other,
    weighted by its number of bits. Two empty fingerprints are alike.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x, y = (np.frombuffer(v, U).reshape(-1, FILTER_BITS // 64) for v in sorted((a, b), key=len))
    ones_x, ones_y = (np.bitwise_count(v).sum(1, dtype=np.int64) for v in (x, y))
    common = np.stack([np.bitwise_count(row & y).sum(1, dtype=np.int64) for row in x])
    chance = ones_x[:, None] * ones_y / FILTER_BITS
    most = np.minimum(ones_x[:, None], ones_y)
    match = np.clip((common - chance) / np.maximum(most - chance, 1), 0, 1).max(1)
    return float(min(1.0, (match * ones_x).sum() / ones_x.sum()))


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; equal texts have equal fingerprints.

    A null or empty text has an empty fingerprint. Other columns are not read.
    """
    bits = docs.sparkSession.sparkContext.broadcast(byte_pair_bits(docs, text_col))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), bits.value) for x in batch["content"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())],
                                             ["doc_id", "fingerprint"])

    return keyed_text(docs, id_col, text_col).mapInArrow(digest, "doc_id bigint, fingerprint binary")


def compared_texts(rows: DataFrame, text_col: str, other_cols: list[str], bits: np.ndarray) -> DataFrame:
    """``rows`` with fingerprints in place of the texts, and how near the other texts are to the first.

    ``bits`` are the ``byte_pair_bits`` of the corpus. Each text column holds its
    fingerprint afterwards, and ``near_c`` the likeness of column ``c`` to
    ``text_col``, 0 to 1. Null texts count as empty; other columns stay.
    """
    shared = rows.sparkSession.sparkContext.broadcast(bits)
    texts = [text_col, *other_cols]
    kept = [c for c in rows.columns if c not in texts]
    near = [f"near_{c}" for c in other_cols]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = [[fingerprint(x.as_py(), shared.value) for x in batch[c]] for c in texts]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), *(pa.array(p, pa.binary()) for p in prints),
                 *(pa.array([likeness(a, b) for a, b in zip(prints[0], p)], pa.float64()) for p in prints[1:])],
                [*kept, *texts, *near])

    content = [F.coalesce(F.col(c), F.lit("")).cast("binary").alias(c) for c in texts]
    ddl = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*kept).schema] if kept else []
    return rows.select(*kept, *content).mapInArrow(
        compare, ", ".join([*ddl, *(f"`{c}` binary" for c in texts), *(f"`{c}` double" for c in near)]))
