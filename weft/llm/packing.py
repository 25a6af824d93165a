"""Training sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two: full
sequences first, then the binary digits of what remains, largest first. Each
piece is a sequence of its own. A task gathers its sequences in one bucket for
each length and hands on runs of equal length, which make training batches of
one shape. So no sequence crosses documents and none needs padding.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.batches import keyed_text, record_batches
from weft.llm.byte_bpe import loaded, shared_definition
from weft.sources.tables import read_table

SEQUENCE = 1024
END_ID = 0
#: Sequences of one length that follow each other, but for a task's last ones.
RUN = 1024

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("doc_tokens", pa.int64())])
PIECES_DDL = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"


def binary_lengths(total: int, longest: int = SEQUENCE) -> Iterator[int]:
    """``total`` as full sequences and then its lower binary digits, largest first."""
    yield from [longest] * (total // longest)
    size = longest // 2
    while size:
        if total & size:
            yield size
        size //= 2


def packed_sequences(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                     text_col: str = "text", longest: int = SEQUENCE,
                     end_id: int = END_ID) -> DataFrame:
    """One row per sequence: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    A document is its tokens followed by ``end_id``; a null or empty text is
    ``end_id`` alone. ``ids`` holds the piece as little-endian unsigned 32-bit
    numbers, ``start`` its place in the document. ``length`` is the bucket: a
    power of two up to ``longest``, itself a power of two. ``offset`` is 0, as
    a sequence holds one piece. Sequences of one length follow each other, and
    so do their ids, in runs of ``RUN``. Repeated rows and ids are packed row by row.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    definition = shared_definition(docs.sparkSession, tokenizer_path)
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, buckets = loaded(definition.value), defaultdict(list)
        for batch in batches:
            for doc_id, content in zip(batch["doc_id"].to_pylist(), batch["content"]):
                ids, start = coder.encode(content.as_py()) + end, 0
                total = len(ids) // 4
                for size in binary_lengths(total, longest):
                    buckets[size].append((doc_id, start, size, ids[4 * start:4 * (start + size)], total))
                    start += size
                    if len(buckets[size]) == RUN:
                        yield from record_batches(buckets.pop(size), PIECES)
        for size in sorted(buckets, reverse=True):
            yield from record_batches(buckets[size], PIECES)

    return (keyed_text(docs, id_col, text_col).mapInArrow(pack, PIECES_DDL)
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("bigint")))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as one folder per length, ready for batches of equal shape."""
    sequences.write.partitionBy("length").parquet(path)


def tokenizer_file(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of the whole ``documents`` table, with a checksum in place of its ids."""
    pieces = packed_sequences(read_table(spark, base_dir, "documents"), tokenizer_file(tokenizer_path))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
