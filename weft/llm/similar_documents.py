"""Near-duplicate documents: an exact Jaccard join of word n-grams by signature trees.

A signature tree groups shingle sets of similar size. Each node holds the
OR-combined token bitmap of its sets and their range of sizes, from which the
largest overlap that any set below it can have with a set below another node
follows. Two trees (or a tree and itself) are traversed together, and a pair
of nodes is dropped as soon as that overlap is too small for the similarity
asked for. Pairs that survive down to single sets are compared exactly.

How the trees are distributed: two sets that reach the similarity almost
surely have a run of three neighbouring shingles in common among their
smallest shingle hashes. Sets that share such a run belong to one *family*
(a component of a graph of 8-byte ids), and each family gets a tree. A family
too large for one task is dealt over several trees, in three passes: twice at
random, which joins what hangs together, then everything outside the family's
largest class against the whole family. Links found are a spanning forest of
every tree, so a group of n copies yields n - 1 links and not n * n / 2.

For two sets exactly at the similarity of 0.8 the chance of having no such run
among the ``MARKS`` smallest hashes is about 3e-8, and it falls quickly above;
sets of up to ``MARKS`` shingles that reach it always have one. Asked to be
certain, families are found by single shingles, a fifth of each set: no link is
missed, at the price of more marks and larger families.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.batches import record_batches, row_keyed, stored
from weft.llm.hashing import BASE, U, mix, prefix_sums, span_hashes
from weft.operators.components import connected_components
from weft.sources.tables import read_table

WORDS = 5
MARKS = 48
#: Shingles that one tree holds: 8 bytes each, and up to as much again for the bitmaps.
TREE_SHINGLES = 4_000_000
#: Bits of all bitmaps of a tree: with many sets, each has fewer.
BITMAP_BITS = 1 << 29
LEAF = 16
FAN_OUT = 4

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def shingle_set(content: bytes, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a UTF-8 text.

    A-Z count as a-z; words are runs of anything but ASCII white space. A text
    with fewer words is one shingle, one without words has none.
    """
    data = np.frombuffer(content.lower(), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[data], [True]))))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, U)
    word = span_hashes(prefix_sums(data), starts, ends)
    n = min(words, len(word))
    total = np.full(len(word) - n + 1, n, U)
    for k in range(n):
        total = total * U(BASE) + word[k:len(word) - n + 1 + k]
    return np.unique(mix(total))


def family_marks(shingles: np.ndarray, marks: int = MARKS, certain: int | None = None) -> np.ndarray:
    """Hashes of the runs of three neighbours among the smallest shingles.

    A set that is taken whole is read as a ring, so small similar sets always
    share a run. With ``certain``, a similarity in percent, the marks are the
    smallest shingles themselves, so many that sets as similar as that share one.
    """
    if certain:
        return shingles[:len(shingles) - -(-certain * len(shingles) // 100) + 1].view(np.int64)
    low = shingles[:marks]
    if len(low) < 4:  # so small a set has no similar set but its equals
        return np.empty(0, np.int64)
    if len(shingles) <= marks:
        low = np.concatenate((low, low[:2]))
    return np.unique(mix((low[:-2] * U(3) + low[1:-1]) * U(BASE) + low[2:])).view(np.int64)


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


MARKED = pa.schema([("row_key", pa.int64()), ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                    ("marks", pa.list_(pa.int64()))])
MARKED_DDL = "row_key bigint, doc_id bigint, n_shingles bigint, digest binary, marks array<bigint>"
SETS = pa.schema([("family", pa.int64()), ("digest", pa.binary()), ("shingles", pa.binary())])
SETS_DDL = "family bigint, digest binary, shingles binary"
LINKS = pa.schema([("a", pa.binary()), ("b", pa.binary())])
LINKS_DDL = "a binary, b binary"


def _mark(words: int, certain: int | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for key, doc_id, content in zip(batch["row_key"].to_pylist(), batch["doc_id"].to_pylist(),
                                            batch["content"]):
                found = shingle_set(content.as_py(), words)
                yield key, doc_id, len(found), _digest(found), family_marks(found, certain=certain).tolist()

    yield from record_batches(rows(), MARKED)


def _sets(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for family, wanted, content in zip(batch["family"].to_pylist(),
                                               batch["digest"].to_pylist(), batch["content"]):
                found = shingle_set(content.as_py(), words)
                if _digest(found) == wanted:
                    yield family, wanted, found.tobytes()

    yield from record_batches(rows(), SETS)


class SignatureTree:
    """Sets in order of size, in leaves of ``LEAF``; upper nodes combine ``FAN_OUT`` nodes.

    ``bits`` are OR-combined bitmaps of ``width`` bits. ``spare`` is the
    largest number of tokens of one set that fell on bits already taken: two
    sets share at most as many tokens as common bits, plus the spare of either.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        self.width = 1 << max(8, int(8 * self.sizes.max()).bit_length())
        self.width = max(64, min(self.width, 1 << 18, 1 << (BITMAP_BITS // len(sets)).bit_length() - 1))
        bits = np.zeros((len(sets), self.width // 64), U)
        for row, found in zip(bits, sets):
            at = found & U(self.width - 1)
            np.bitwise_or.at(row, (at >> U(6)).astype(np.int64), U(1) << (at & U(63)))
        spare = self.sizes - np.bitwise_count(bits).sum(1, dtype=np.int64)
        self.levels = [(bits, self.sizes, self.sizes, spare)]
        fan = LEAF
        while len(self.levels[-1][0]) > 1:
            bits, low, high, spare = self.levels[-1]
            at = np.arange(0, len(bits), fan)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at)))
            fan = FAN_OUT

    def possible(self, level: int, i: slice, j: slice, percent: int) -> np.ndarray:
        """For nodes ``i`` x ``j`` of a level: can sets below them reach the similarity?"""
        bits, low, high, spare = self.levels[level]
        common = np.bitwise_count(bits[i, None] & bits[None, j]).sum(2, dtype=np.int64)
        most = common + np.minimum(spare[i, None], spare[None, j])
        most = np.minimum(most, np.minimum(high[i, None], high[None, j]))
        least = low[i, None] + low[None, j]
        # overlap / (a + b - overlap) >= p  <=>  overlap * (1 + p) >= p * (a + b)
        return most * (100 + percent) >= percent * least

    def pairs(self, percent: int, done) -> Iterator[tuple[int, int]]:
        """Pairs of sets that may be similar; ``done(i, j)`` tells of ranges that need no look."""
        spans = [1, LEAF]
        while len(spans) < len(self.levels):
            spans.append(spans[-1] * FAN_OUT)
        n = len(self.sizes)
        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, a, b = stack.pop()
            if level == 0:
                yield a, b
                continue
            span, fan = spans[level], LEAF if level == 1 else FAN_OUT
            if done(range(a * span, min(n, (a + 1) * span)), range(b * span, min(n, (b + 1) * span))):
                continue
            i = slice(a * fan, min((a + 1) * fan, len(self.levels[level - 1][0])))
            j = slice(b * fan, min((b + 1) * fan, len(self.levels[level - 1][0])))
            for x, y in zip(*np.nonzero(self.possible(level - 1, i, j, percent))):
                x, y = int(x) + i.start, int(y) + j.start
                if x < y or x == y and level > 1:
                    stack.append((level - 1, x, y))


def linked_sets(digests: list[bytes], sets: list[np.ndarray], percent: int,
                labels: list | None = None) -> Iterator[tuple[bytes, bytes]]:
    """A spanning forest of the links between sets; sets of one label count as linked already."""
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), digests[i]))
    sets = [sets[i] for i in order]
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    if labels:
        first: dict = {}
        for i, at in enumerate(order):
            if labels[at] is not None:
                parent[i] = first.setdefault(labels[at], i)

    def done(i: range, j: range) -> bool:
        top = root(i[0])
        return all(root(x) == top for x in i) and all(root(x) == top for x in j)

    for i, j in SignatureTree(sets).pairs(percent, done):
        if root(i) != root(j):
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                parent[root(j)] = root(i)
                yield digests[order[i]], digests[order[j]]


def _link_blocks(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by block; one tree is built for each."""
    def blocks():
        block, held = None, {}
        for batch in batches:
            for at, digest, shingles, label in zip(*(batch[k].to_pylist() for k in (
                    "block", "digest", "shingles", "label"))):
                if at != block:
                    yield held
                    block, held = at, {}
                held[digest] = (np.frombuffer(shingles, U), label)
        yield held

    def rows():
        for held in blocks():
            if len(held) > 1:
                sets, labels = zip(*held.values())
                yield from linked_sets(list(held), list(sets), percent, list(labels))

    yield from record_batches(rows(), LINKS)


def _link(rows: DataFrame, percent: int) -> DataFrame:
    """Links within blocks; ``rows`` has ``block, digest, shingles, label``."""
    return (rows.repartition("block").sortWithinPartitions("block")
            .mapInArrow(lambda batches: _link_blocks(percent, batches), LINKS_DDL))


def _families(marked: DataFrame) -> DataFrame:
    """``(node, family)``: 8-byte ids of sets that share a mark, directly or through others."""
    marks = marked.select(F.explode("marks").alias("mark"), F.xxhash64("digest").alias("node"))
    hubs = (marks.groupBy("mark").agg(F.min("node").alias("hub"), F.max("node").alias("top"))
            .where(F.col("hub") != F.col("top")).select("mark", "hub"))
    edges = marks.join(hubs, "mark").select("hub", "node")
    return connected_components(edges).select("node", F.col("component").alias("family"))


def _links(sets: DataFrame, percent: int, tree_shingles: int) -> DataFrame:
    """All links that matter for the components, of families of any size."""
    sizes = (sets.groupBy("family").agg(F.sum(F.length("shingles") / 8).alias("total"))
             .select("family", F.ceil(F.col("total") / tree_shingles).cast("int").alias("parts")))
    dealt = sets.join(sizes, "family").withColumn("label", F.lit(None).cast("binary"))

    def at_random(rows: DataFrame, salt: int) -> DataFrame:
        part = F.pmod(F.xxhash64("digest", F.lit(salt)), F.col("parts"))
        return _link(rows.select(F.struct("family", part.cast("int").alias("i"), F.lit(0).alias("j"))
                                 .alias("block"), "digest", "shingles", "label"), percent)

    links = stored(at_random(dealt, 0), "links")
    large = dealt.where("parts > 1").drop("label")
    if large.isEmpty():
        return links
    links = links.unionByName(stored(at_random(_labelled(large, links), 1), "links"))
    return links.unionByName(stored(_link(_leftovers(_labelled(large, links), tree_shingles), percent),
                                    "links"))


def _labelled(sets: DataFrame, links: DataFrame) -> DataFrame:
    labels = connected_components(links).select(F.col("node").alias("digest"),
                                                F.col("component").alias("label"))
    return sets.join(labels, "digest", "left")


def _leftovers(sets: DataFrame, tree_shingles: int) -> DataFrame:
    """Blocks in which every set outside its family's largest class meets the whole family."""
    label = F.coalesce("label", "digest")
    classes = (sets.groupBy("family", label.alias("class"))
               .agg(F.sum(F.length("shingles") / 8).alias("n")))
    main = classes.groupBy("family").agg(
        F.max_by("class", F.struct("n", "class")).alias("main"),
        F.ceil((F.sum("n") - F.max("n")) / tree_shingles).cast("int").alias("rest_parts"))
    rows = sets.join(main, "family").where("rest_parts > 0")
    mine = F.pmod(F.xxhash64("digest"), F.col("rest_parts")).cast("int")
    whole = F.pmod(F.xxhash64("digest", F.lit(1)), F.col("parts")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("rest_parts") - 1),
                        lambda i: F.struct(i.alias("i"), whole.alias("j")))
    asks = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                       lambda j: F.struct(mine.alias("i"), j.alias("j")))
    cells = F.when(label == F.col("main"), meets).otherwise(F.array_union(meets, asks))
    return (rows.withColumn("cell", F.explode(cells))
            .select(F.struct("family", "cell.i", "cell.j").alias("block"), "digest", "shingles", "label"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = WORDS, percent: int = 80,
                      tree_shingles: int = TREE_SHINGLES, certain: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id``.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100 (80 or more).
    ``component_id`` is the smallest id reachable by links. A null or empty
    text, or one of white space only, has no shingles and is linked with
    nothing: its component is its own id. Rows with a null id take part and
    never name a component that holds another id. Other columns are not read.
    ``certain`` rules out the tiny chance of missing a link.
    """
    rows = row_keyed(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")))
    content = rows.select("row_key", "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("content"))
    marked = stored(content.mapInArrow(lambda b: _mark(words, percent if certain else None, b), MARKED_DDL),
                    "similar_documents")
    full = marked.where("n_shingles > 0")
    families = _families(full)
    digests = full.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"))
    wanted = (digests.withColumn("node", F.xxhash64("digest")).join(families, "node")
              .select("row_key", "digest", "family"))
    sets = stored(
        content.join(wanted, "row_key").select("family", "digest", "content").mapInArrow(lambda b: _sets(words, b), SETS_DDL),
        "shingle_sets")
    classes = connected_components(_links(sets, percent, tree_shingles))
    named = digests.join(classes.withColumnRenamed("node", "digest"), "digest", "left").select(
        "digest", "first_id", F.coalesce("component", "digest").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("digest", "component_id")
    return (marked.join(named, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return similar_documents(read_table(spark, base_dir, "documents"))
