"""Prefix trie of conversations, by collapsing whole sequences.

Training on many conversations repeats the turns that they share from the
start. The trie shows where they part and how much one pass over each shared
prefix would save. Conversations with the same turns are first collapsed into
one weighted sequence, so a popular one costs no more than a rare one. A
sequence that is no proper prefix of another is a leaf. Nodes then follow from
one aggregation over the prefixes of the weighted sequences, keyed by a
128-bit hash of the turns so far.

Sums over subtrees need no walk of the tree: each node belongs to the sequence
of its smallest member, so the nodes that a sequence owns lie at the end of its
path. A subtree is what all sequences through its top own, less what the top's
owner owns above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.batches import record_batches, stored
from weft.llm.hashing import BASE
from weft.llm.running import running

SECOND_BASE = 0xD6E8FEB86659FD93
NODE = ["h1", "h2"]
PARENT = ["h1_before", "h2_before"]


class Trie(NamedTuple):
    nodes: DataFrame
    ends: DataFrame


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (``conv_id, turn, role, text``), as two tables.

    ``nodes``: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_bytes``. A node is a
    distinct sequence of first turns; turn number ``depth`` of conversation
    ``conv_id`` is its last. ``saved_bytes`` sums, over the node and all below,
    the bytes of its last text times the members after the first.
    ``ends``: ``conv_id, depth`` of a node and ``member``, a conversation that
    ends there.

    Turns are ordered by ``turn``, nulls first; turns of one number keep a fixed
    order that depends on their content. A null role or text counts as empty.
    ``conversations`` may name further ``conv_id`` without turns, members of the
    root alone. Rows without ``conv_id`` belong to no conversation. No
    conversation, no node. Other columns are not read.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.xxhash64(role, text).alias("h1"),
        F.xxhash64(F.lit(1), text, role).alias("h2"), F.octet_length(text).cast("bigint").alias("bytes"))
    paths = running(hashed, "conv_id", ["turn", *NODE], {"h1": BASE, "h2": SECOND_BASE}).drop("turn")

    root = [F.lit(0).cast("bigint").alias(c) for c in ("place", *NODE)]
    ids = paths.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint")))
    last = F.max(F.struct("place", *NODE)).alias("last")
    finals = stored(paths.select("conv_id", "place", *NODE).unionByName(ids.select("conv_id", *root))
                    .groupBy("conv_id").agg(last).select("conv_id", "last.*"), "trie/finals")

    sequences = finals.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"))
    inner = paths.select(*[F.col(b).alias(a) for a, b in zip(NODE, PARENT)]).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weighted = stored(sequences.select("conv_id", "n").join(leaves, "conv_id", "left"), "trie/sequences")

    none = [F.lit(None).cast("bigint").alias(c) for c in PARENT]
    prefixes = stored(paths.join(weighted, "conv_id").unionByName(
        weighted.select("*", *root, *none, F.lit(0).cast("bigint").alias("bytes"))), "trie/prefixes")
    nodes = stored(prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.max("place").alias("depth"), F.sum("n").alias("n_convs"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        *[F.max(c).alias(c) for c in PARENT],
        ((F.sum("n") - 1) * F.max("bytes")).alias("saved")), "trie/nodes")

    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("owned")).where("owned > 0")
    through = (prefixes.select("conv_id", *NODE).join(owned, "conv_id")
               .groupBy(*NODE).agg(F.sum("owned").alias("through")))
    above = running(nodes, "conv_id", ["depth"], {"saved": 1}).drop("place", "saved")
    children = (nodes.where("depth > 0").groupBy(*PARENT).agg(F.count(F.lit(1)).alias("n_children"))
                .toDF(*NODE, "n_children"))
    tops = nodes.select(*[F.col(a).alias(b) for a, b in zip(NODE, PARENT)], F.col("conv_id").alias("parent_conv_id"))
    found = (above.join(through, NODE, "left").join(children, NODE, "left").join(tops, PARENT, "left")
             .select("conv_id", "depth", "parent_conv_id", "n_convs",
                     F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
                     F.col("n_leaves").cast("bigint").alias("n_leaves"),
                     (F.coalesce("through", F.lit(0)) - F.col("saved_before")).alias("saved_bytes")))
    ends = (finals.select(F.col("conv_id").alias("member"), *NODE)
            .join(nodes.select("conv_id", "depth", *NODE), NODE).select("conv_id", "depth", "member"))
    return Trie(found, ends)


LISTS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("first", pa.int64()), ("members", pa.string())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])


def end_list_digests(ends: DataFrame, run: int = 65536) -> DataFrame:
    """``conv_id, depth, ends_sha256``: SHA-256 of each node's ending members, rising, joined by commas.

    Lists of any length: they are written in sorted runs of up to ``run``
    numbers, over many tasks, and a node's runs are then hashed one by one.
    """
    def rows_of(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
        return (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in names)))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs():
            for node, rows in groupby(rows_of(batches, "conv_id", "depth", "member"), lambda r: r[:2]):
                held = []
                for row in rows:
                    held.append(row[2])
                    if len(held) == run:
                        yield *node, held[0], ",".join(map(str, held))
                        held = []
                if held:
                    yield *node, held[0], ",".join(map(str, held))
        yield from record_batches(runs(), LISTS)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests():
            for node, rows in groupby(rows_of(batches, "conv_id", "depth", "members"), lambda r: r[:2]):
                state, comma = hashlib.sha256(), ""
                for row in rows:
                    state.update((comma + row[2]).encode())
                    comma = ","
                yield *node, state.hexdigest()
        yield from record_batches(digests(), DIGESTS)

    node = ["conv_id", "depth"]
    return (ends.repartitionByRange(*node, "member").sortWithinPartitions(*node, "member")
            .mapInArrow(join, "conv_id bigint, depth bigint, first bigint, members string")
            .repartition(*node).sortWithinPartitions(*node, "first")
            .mapInArrow(digest, "conv_id bigint, depth bigint, ends_sha256 string"))
