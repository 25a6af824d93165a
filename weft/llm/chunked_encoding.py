"""BPE encoding that reuses the chunks documents share, and decoding.

A rolling hash cuts texts at places that depend on their content alone, so a
passage that stands in many documents falls into the same chunks in each of
them. A worker process keeps the ids of the chunks it met last, over all of its
tasks, and takes them from there. Bytes next to a cut may merge
differently in the whole text. So a chunk keeps the ids of its core, between
its first and its last *agreed* place: a space before a word, where the chunk
alone and the whole text must both begin a new token. What lies between the
cores of two chunks is encoded again, joined, until it reaches such a place on
both sides; the result is then exactly that of the undivided text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.batches import keyed_text, record_batches, slices
from weft.llm.byte_bpe import ByteBpe, loaded, shared_definition
from weft.llm.hashing import U, prefix_sums, window_hashes
from weft.llm.packing import tokenizer_file
from weft.sources.tables import read_table

WINDOW = 32
#: A cut falls after about every 2**CUT_BITS-th byte.
CUT_BITS = 10
#: Bytes of chunk text whose ids a worker process keeps; the chunk unused for longest goes first.
REUSED_BYTES = 8 << 20
#: Bytes of a text that are hashed at a time.
SLICE = 1 << 20
# A space before a word; any ASCII character but white space may follow, or a letter of two bytes
# (from U+00C0 on, where no white space is).
_AGREED = re.compile(rb" (?=[!-~\xc3-\xdf])")

ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])
DECODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("text", pa.string())])


def _cuts(data: np.ndarray) -> Iterator[int]:
    for at in range(0, len(data), SLICE):
        hashes = window_hashes(prefix_sums(data[at:at + SLICE + WINDOW - 1]), WINDOW)
        yield from (np.flatnonzero(hashes >> U(64 - CUT_BITS) == 0) + at + WINDOW).tolist()


def chunks(content: bytes) -> Iterator[bytes]:
    """Content-defined chunks; a cut never falls inside a character."""
    start = 0
    for cut in _cuts(np.frombuffer(content, np.uint8)):
        while cut < len(content) and content[cut] & 0xC0 == 0x80:
            cut += 1
        if cut > start:
            yield content[start:cut]
            start = cut
    if start < len(content):
        yield content[start:]


class ChunkEncoder:
    def __init__(self, coder: ByteBpe) -> None:
        self.coder = coder
        self.known: dict[bytes, tuple[int, int, bytes]] = {}
        self.held = self.reused = 0  # bytes of chunk text

    def core(self, chunk: bytes) -> tuple[int, int, bytes]:
        """First and last agreed place of a chunk, and the ids between; (-1, -1) without one."""
        found = self.known.pop(chunk, None)
        if found is not None:
            self.known[chunk] = found
            self.reused += len(chunk)
        else:
            first = _AGREED.search(chunk)
            if first is None:
                return -1, -1, b""
            last = chunk.rfind(b" ")
            while not _AGREED.match(chunk, last):
                last = chunk.rfind(b" ", 0, last)
            found = first.start(), last, self.coder.encode(chunk[first.start():last])
            self.known[chunk] = found
            self.held += len(chunk)
            while self.held > REUSED_BYTES:
                oldest = next(iter(self.known))
                del self.known[oldest]
                self.held -= len(oldest)
        return found

    def encode(self, content: bytes) -> np.ndarray:
        ids, join = [], []
        for chunk in chunks(content):
            first, last, core = self.core(chunk)
            if first < 0:
                join.append(chunk)
                continue
            join.append(chunk[:first])
            ids += [self.coder.encode(b"".join(join)), core]
            join = [chunk[last:]]
        ids.append(self.coder.encode(b"".join(join)))
        return np.frombuffer(b"".join(ids), "<u4").astype(np.int32)


@lru_cache(maxsize=2)
def shared_encoder(definition: str) -> ChunkEncoder:
    """One encoder per worker process and tokenizer, so that chunks are reused over its tasks."""
    return ChunkEncoder(loaded(definition))


def encoded_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)`` of every row: the ids of its whole text; none for a null or empty text.

    The strings of special tokens are read as those tokens; none are added.
    """
    definition = shared_definition(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)
        yield from record_batches(
            ((doc_id, encoder.encode(content.as_py())) for batch in batches
             for doc_id, content in zip(batch["doc_id"].to_pylist(), batch["content"])), ENCODED,
            max_bytes=4 << 20)

    return keyed_text(docs, id_col, text_col).mapInArrow(encode, "doc_id bigint, ids array<int>")


def decoded_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, ids, text)`` of rows ``(doc_id, ids)``; invalid UTF-8 becomes U+FFFD."""
    definition = shared_definition(encoded.sparkSession, tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = loaded(definition.value)
        for batch in slices(batches):
            ids = batch["ids"]
            texts = [coder.decode(x.values.to_numpy().tolist()).decode("utf-8", "replace") for x in ids]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, pa.array(texts, pa.string())],
                                             schema=DECODED)

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id bigint, ids array<int>, text string")


def round_trip_digests(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Digests of the ids and of the decoded text of every row of ``documents``."""
    path = tokenizer_file(tokenizer_path)
    both = decoded_documents(encoded_documents(read_table(spark, base_dir, "documents"), path), path)
    return both.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2(F.col("text"), 256).alias("decoded_sha256"))
