"""Exact duplicates by Grace hash partitioning over complete contents.

Spark's shuffle is the first partitioning level. Inside a task, records go
into an open-addressing table that compares whole contents; once the table has
its share of memory, contents it does not hold are partitioned by a fresh hash
into spill files, and each file is resolved the same way, as deep as needed.

Every input partition first groups its own copies, so of a text that makes up
a third of the corpus only one record per partition is shuffled. The copies
themselves are joined back by the 8-byte key of their partition's group.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.batches import keyed_text, record_batches, stored
from weft.sources.tables import read_table

#: Bytes of distinct content that one table holds before it spills.
TABLE_BYTES = 64 << 20
FAN_OUT = 16


class ContentTable:
    """Open-addressing hash table (linear probing) from complete contents to groups.

    A group is ``[content, members, size, best]``; ``best`` is the largest
    ``(doc_id, row key)`` seen.
    """

    def __init__(self) -> None:
        self.slots: list[int] = [-1] * 1024
        self.groups: list[list] = []
        self.hashes: list[int] = []
        self.bytes = 0

    def _slot(self, content: bytes, code: int) -> int:
        mask = len(self.slots) - 1
        at = code & mask
        while (held := self.slots[at]) >= 0 and not (
                self.hashes[held] == code and self.groups[held][0] == content):
            at = (at + 1) & mask
        return at

    def add(self, record: tuple, code: int, room: bool) -> bool:
        """Merge a record into its group; False if it would need a new group without room."""
        content, members, size, best = record
        at = self._slot(content, code)
        if self.slots[at] >= 0:
            group = self.groups[self.slots[at]]
            group[1].extend(members)
            group[2] += size
            group[3] = max(group[3], best)
            return True
        if not room:
            return False
        self.slots[at] = len(self.groups)
        self.groups.append([content, list(members), size, best])
        self.hashes.append(code)
        self.bytes += len(content) + 64
        if 2 * len(self.groups) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for number, group in enumerate(self.groups):
                self.slots[self._slot(group[0], self.hashes[number])] = number
        return True


def content_groups(records: Iterable[tuple], table_bytes: int = TABLE_BYTES,
                   level: int = 0) -> Iterator[list]:
    """Groups ``[content, members, size, best]`` of equal contents.

    A record is ``(content, members, size, best)``. Spill files belong to the
    running task alone and are gone when it ends; a retried task makes its own.
    """
    table = ContentTable()
    with tempfile.TemporaryDirectory(prefix="grace-") as folder:
        files: dict = {}
        for record in records:
            code = xxhash.xxh3_64_intdigest(record[0], seed=level)
            if not table.add(record, code, table.bytes < table_bytes):
                part = (code >> 40) % FAN_OUT
                if part not in files:
                    files[part] = open(f"{folder}/{part}", "w+b")
                pickle.dump(record, files[part], pickle.HIGHEST_PROTOCOL)
        yield from table.groups
        del table
        for file in files.values():
            with file:
                file.seek(0)
                yield from content_groups(_spilled(file), table_bytes, level + 1)


def _spilled(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


# A missing id sorts below every number: the first part of ``best`` tells whether there is one.
LOCAL = pa.schema([("head", pa.int64()), ("content", pa.binary()), ("size", pa.int64()),
                   ("best_id", pa.int64()), ("best_row", pa.int64()),
                   ("rows", pa.list_(pa.int64())), ("ids", pa.list_(pa.int64()))])
LOCAL_DDL = ("head bigint, content binary, size bigint, best_id bigint, best_row bigint, "
             "rows array<bigint>, ids array<bigint>")
MERGED = pa.schema([("head", pa.int64()), ("keep_id", pa.int64()), ("keep_row", pa.int64()),
                    ("group_size", pa.int64()), ("text_sha256", pa.string())])
MERGED_DDL = "head bigint, keep_id bigint, keep_row bigint, group_size bigint, text_sha256 string"


def _group_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 33

    def records():
        nonlocal row
        for batch in batches:
            for doc_id, content in zip(batch["doc_id"].to_pylist(), batch["content"]):
                yield (content.as_py().lower(), [(row, doc_id)], 1,
                       (doc_id is not None, doc_id or 0, row))
                row += 1

    def rows():
        for content, members, size, best in content_groups(records()):
            yield (members[0][0], content, size, best[1] if best[0] else None, best[2],
                   [m[0] for m in members], [m[1] for m in members])

    yield from record_batches(rows(), LOCAL)


def _merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def records():
        for batch in batches:
            for i in range(batch.num_rows):
                head, content, size, best_id, best_row = (batch[k][i].as_py() for k in range(5))
                yield content, [head], size, (best_id is not None, best_id or 0, best_row)

    def rows():
        for content, heads, size, best in content_groups(records()):
            digest = hashlib.sha256(content).hexdigest()
            for head in heads:
                yield head, best[1] if best[0] else None, best[2], size, digest

    yield from record_batches(rows(), MERGED)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z only; a null
    text counts as empty, and all empty texts are copies of each other. Of
    equal texts the row with the largest id stays; a null id is below all
    others, and among repeated ids exactly one row stays. Other columns of
    ``docs`` are not read. An empty table gives an empty result.
    """
    local = stored(keyed_text(docs, id_col, text_col).mapInArrow(_group_partition, LOCAL_DDL),
                   "exact_duplicates")
    merged = (local.select("head", "content", "size", "best_id", "best_row")
              .repartition(F.xxhash64("content")).mapInArrow(_merge_groups, MERGED_DDL))
    members = local.select("head", F.explode(F.arrays_zip("rows", "ids")).alias("m"))
    return (members.join(merged, "head")
            .select(F.col("m.ids").alias("doc_id"), "keep_id", "group_size",
                    (F.col("m.rows") == F.col("keep_row")).alias("kept"), "text_sha256"))


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicate groups of the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))
