"""Structured Streaming jobs over the message feed.

Every job reads the feed with ``readStream`` and does its work in
``foreachBatch``, writing each micro-batch's output to its own
``batch_id=N`` folder once (``write_once``). A batch replayed after a
failure finds its completed folder and keeps it, and together with the
query checkpoint (source offsets) this makes every sink exactly-once. Reads of earlier
output always filter ``batch_id < N``, so a replay never sees its own
earlier attempt. Finished batches are merged into larger folders as they add up,
so a batch opens a bounded number of files however long the query has run.

"The delivery with the smallest seq" per message id is kept in the state
store by an update-mode aggregation (``first_by_key``): each batch
touches only its own keys. Jobs on arrival windows also keep the windows of a
message's deliveries, and count the windows that a batch touches anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weft.functions.text import mentions_keyword, strip_non_ascii, tags, topic_tag
from weft.operators import messages as ms

FEED_SCHEMA = "seq bigint, received_at timestamp, payload string"


# ----------------------------------------------------------------- sources


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_feed_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None,
                     fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The feed as a stream of ``(seq, received_at, payload)``.

    ``fmt="kafka"`` subscribes to a topic (``options`` carry the servers and
    topic); the record value is the payload, the partition and offset give
    ``seq`` and the record time ``received_at``. Across partitions that ``seq``
    does not follow the order of arrival: to find first deliveries on a topic of
    several partitions, use ``first_across_partitions``. Otherwise ``path`` is a
    Parquet folder, or a single Parquet file streamed from its folder.
    """
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**(options or {})).load()
        return raw.select(
            (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("seq"),
            F.col("timestamp").alias("received_at"),
            F.col("value").cast("string").alias("payload"))
    reader = spark.readStream.schema(FEED_SCHEMA).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_dir(spark, path):
        path, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path).selectExpr("*", FILE)


# A number for the file that a row comes from.
FILE = "xxhash64(_metadata.file_path) AS file"


class UnreadFiles:
    """The smallest seq of every feed file, and which files a stream has yet to read.

    Files come in any order of seq, so a stream that wants the smallest may stop
    only when no unread file can hold a smaller one. Only the ``seq`` column is
    scanned, and one row per file reaches Spark's driver. A file counts as read
    once it gave a message's first delivery.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        lows = spark.read.schema(FEED_SCHEMA).parquet(path).selectExpr("seq", FILE).groupBy("file").agg(F.min("seq"))
        self.lows = dict(tuple(r) for r in lows.collect())

    def read(self, firsts: DataFrame) -> None:
        for (file,) in firsts.select("file").distinct().collect():
            self.lows.pop(file, None)

    def may_hold_before(self, seq: int) -> bool:
        return any(low < seq for low in self.lows.values())


# ------------------------------------------------------------ batch output


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` unless a complete earlier attempt is there.

    A micro-batch replayed after a failure reads the same offsets and the
    same earlier outputs, so a completed folder (``_SUCCESS`` present)
    already holds its rows and is kept. A folder that an interrupted attempt
    left unfinished may hold some of them: it is set aside under a name that
    readers skip, and all rows are written anew. Nothing is ever deleted.
    """
    spark = df.sparkSession
    if path_exists(spark, f"{path}/_SUCCESS"):
        return
    if path_exists(spark, path):
        set_aside(spark, path)
    df.write.mode("errorifexists").parquet(path)


def set_aside(spark: SparkSession, path: str) -> None:
    """Rename an unfinished output folder to ``_unfinished-...`` beside it."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    aside = path_of(f"{parent}/_unfinished-{name.replace('=', '-')}-{uuid.uuid4().hex}")
    fs = aside.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(path_of(path), aside):
        raise OSError(f"cannot set aside the unfinished folder {path}")


#: So many finished batches, or merged groups of them, are merged into one folder.
MERGE = 16


def write_batch(df: DataFrame, root: str, batch_id: int, sort_by: str | None = None) -> None:
    """Write one micro-batch's rows to ``root/batch_id=N`` exactly once.

    ``sort_by`` sorts each file, for readers that skip by that column.
    """
    write_once(df.sortWithinPartitions(sort_by) if sort_by else df, f"{root}/batch_id={batch_id}")
    merge_batches(df.sparkSession, root, batch_id, sort_by)


def merge_batches(spark: SparkSession, root: str, batch_id: int, sort_by: str | None = None) -> None:
    """Write the last ``MERGE`` batches once more as one folder, and so on with ``MERGE`` such folders.

    Batches ``a`` to ``b - 1`` go to ``root-merged/a-b``, in files of a good size.
    A reader then opens fewer than ``MERGE`` folders of each size, however many
    batches there were. A batch replayed after a failure makes up for a merge
    that was missed or left unfinished; the batches' own folders stay.
    """
    end, size = batch_id + 1, MERGE
    while end % size == 0:
        found = _read_folders(spark, root, end - size, end)
        if found is not None:
            found = found.hint("rebalance")
            write_once(found.sortWithinPartitions(sort_by) if sort_by else found, f"{root}-merged/{end - size}-{end}")
        size *= MERGE


def _folders(spark: SparkSession, root: str, start: int, end: int) -> tuple[list[str], list[str]]:
    """The largest merged folders and the single ones that hold batches ``start`` to ``end - 1``."""
    merged, single = [], []
    while start < end:
        size = 1
        while start % (size * MERGE) == 0 and start + size * MERGE <= end:
            size *= MERGE
        while size > 1 and not path_exists(spark, f"{root}-merged/{start}-{start + size}/_SUCCESS"):
            size //= MERGE
        path = f"{root}/batch_id={start}"
        if size > 1:
            merged.append(f"{root}-merged/{start}-{start + size}")
        elif path_exists(spark, path):
            single.append(path)
        start += size
    return merged, single


def _read_folders(spark: SparkSession, root: str, start: int, end: int, schema: str | None = None) -> DataFrame | None:
    """The rows of some batches with their ``batch_id``; None without any."""
    merged, single = _folders(spark, root, start, end)
    reader = lambda: spark.read.schema(schema + ", batch_id bigint") if schema else spark.read
    parts = [reader().parquet(*merged)] if merged else []
    if single:
        parts.append(reader().option("basePath", root).parquet(*single).withColumn(
            "batch_id", F.col("batch_id").cast("bigint")))
    return reduce(DataFrame.unionByName, parts) if parts else None


def _batches_written(spark: SparkSession, root: str) -> int:
    """One more than the last batch with a folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = (f.getPath().getName() for f in found)
    return 1 + max((int(n.partition("=")[2]) for n in names if n.startswith("batch_id=")), default=-1)


def read_log(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows written by earlier batches (``batch_id < before``) with their ``batch_id``, or none yet."""
    rows = None
    if path_exists(spark, root):
        rows = _read_folders(spark, root, 0, _batches_written(spark, root) if before is None else before, schema)
    return spark.createDataFrame([], schema + ", batch_id bigint") if rows is None else rows


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """``read_log`` without the batches' numbers."""
    return read_log(spark, root, schema, before).drop("batch_id")


def run_query(query: StreamingQuery, done: Callable[[], bool] | None = None,
              timeout_s: float | None = None) -> None:
    """Wait for a query; stop it as soon as ``done()`` says so."""
    import time

    start = time.time()
    while query.isActive:
        query.awaitTermination(0.5)
        if done is not None and done():
            query.stop()
            break
        if timeout_s is not None and time.time() - start > timeout_s:
            query.stop()
            break
    if query.exception() is not None:
        raise query.exception()


def start(stream: DataFrame, body: Callable[[DataFrame, int], None], checkpoint: str,
          trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``body`` per micro-batch and a checkpoint folder.

    ``trigger`` defaults to ``availableNow`` (process what is there, then end);
    pass ``{"processingTime": "20 seconds"}`` for a standing query.
    """
    w = stream.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


# ------------------------------------------------------- per-batch helpers

MSG_SCHEMA = ("msg_id bigint, seq bigint, received_at timestamp, created_at timestamp, "
              "author_id string, text string")


def first_by_key(rows: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Streaming: per ``key``, the ``fields`` of the row with the smallest
    ``seq`` seen so far, kept in the state store by an update-mode
    aggregation. Each micro-batch emits only the keys that are new or got a
    smaller seq, so a batch costs its own rows, never the history.
    """
    agg = rows.groupBy(key).agg(F.min(F.struct("seq", *fields)).alias("_m"))
    return agg.select(key, *[F.col(f"_m.{c}").alias(c) for c in ["seq", *fields]])


def start_updates(stream: DataFrame, body: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """``start`` for the output of ``first_by_key`` (update output mode)."""
    w = (stream.writeStream.outputMode("update").foreachBatch(body)
         .option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {"availableNow": True})).start()


# -------------------------------------------------------------------- jobs


def message_table(stream: DataFrame, out: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Merge the feed into the messages table at ``out/log`` and append
    records without a usable message to ``out/quarantine``.

    The state store keeps, per msg_id, the smallest-seq delivery; each batch
    writes only ids that are new or got a smaller seq, so it inserts new ids
    and replaces an id only with a smaller seq. Unusable records are keyed by
    their seq, so a replayed record is quarantined once.
    """
    parsed = ms.parse_deliveries(stream).withColumn(
        "_key", F.when(F.col("reason").isNull(), F.col("msg_id")).otherwise(-F.col("seq") - 1))
    firsts = first_by_key(parsed, "_key", ["msg_id", "reason", "received_at", "created_at",
                                           "author_id", "text"])

    def body(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        write_batch(rows.where(F.col("reason").isNotNull()).select("seq", "received_at", "reason"),
                    out + "/quarantine", batch_id)
        write_batch(rows.where(F.col("reason").isNull()).select("msg_id", *ms.MESSAGE_FIELDS),
                    out + "/log", batch_id)
        rows.unpersist()

    return start_updates(firsts, body, checkpoint, trigger, "message_table")


def read_message_table(spark: SparkSession, out: str) -> DataFrame:
    """The merged messages table: per id, the row of the smallest seq over all batches."""
    log = read_batches(spark, out + "/log", MSG_SCHEMA)
    best = log.groupBy("msg_id").agg(F.min(F.struct(*ms.MESSAGE_FIELDS)).alias("m"))
    return best.select("msg_id", *[F.col(f"m.{c}").alias(c) for c in ms.MESSAGE_FIELDS])


def ingest(stream: DataFrame, keywords: list[str], out: str, checkpoint: str,
           trigger: dict | None = None,
           topic_format: str | None = None, topic_options: dict | None = None) -> StreamingQuery:
    """Publish the UTF-8 text of keyword-matching messages, once per seq.

    The state store remembers every published seq, so a replay is dropped and
    a first delivery is published however late it comes; a long-lived query
    needs a state store on disk (RocksDB). Each batch goes to the topic
    (``topic_format``, e.g. ``kafka``, with ``topic_options``) without a key,
    and to ``out/topic/batch_id=N`` as the record of what was published; a
    replayed batch whose folder is complete is not published again.
    """
    parsed = ms.parse_deliveries(stream).where(F.col("reason").isNull())
    matched = (ms.keyword_filter(parsed, keywords)
               .dropDuplicates(["seq"])
               .select("seq", "msg_id", "received_at",
                       F.encode(F.col("text"), "UTF-8").alias("value")))

    def body(batch: DataFrame, batch_id: int) -> None:
        target = f"{out}/topic/batch_id={batch_id}"
        if path_exists(batch.sparkSession, target + "/_SUCCESS"):
            return merge_batches(batch.sparkSession, out + "/topic", batch_id)
        rows = batch.persist()
        if topic_format:
            # Published before the folder is completed: a crash in between can
            # repeat this batch's records on the topic, but never lose them.
            (rows.select("value").write.format(topic_format)
             .options(**(topic_options or {})).save())
        write_batch(rows, out + "/topic", batch_id)
        rows.unpersist()

    return start(matched, body, checkpoint, trigger, "ingest_messages")


def tagged_stream(stream: DataFrame, lexicon: DataFrame, out: str, checkpoint: str,
                  trigger: dict | None = None, index_format: str | None = None,
                  index_options: dict | None = None) -> StreamingQuery:
    """Sentiment and topic tags of every message, indexed by msg_id.

    Default trigger: 20-second micro-batches. ``tweet`` is the text without
    non-ASCII characters; sentiment and tag are computed on it. The state
    store passes each msg_id on once (again only if a smaller seq arrives).
    Each batch is written to ``out/index/batch_id=N`` and, with
    ``index_format`` (e.g. the Elasticsearch connector with
    ``es.mapping.id=msg_id``), upserted into the search index under its
    msg_id, so a replay rewrites the same documents.
    """
    spark = stream.sparkSession
    usable = ms.parse_deliveries(stream).where(F.col("reason").isNull()).select(
        "msg_id", "seq", strip_non_ascii(F.col("text")).alias("tweet"))
    firsts = first_by_key(usable, "msg_id", ["tweet"])

    def body(batch: DataFrame, batch_id: int) -> None:
        tagged = ms.sentiment(batch.select("msg_id", "seq", F.col("tweet").alias("text")), lexicon)
        rows = tagged.select("msg_id", "seq", F.col("text").alias("tweet"), "sentiment",
                             topic_tag(F.col("text")).alias("hash_tag"))
        target = f"{out}/index/batch_id={batch_id}"
        if path_exists(spark, target + "/_SUCCESS"):
            return merge_batches(spark, out + "/index", batch_id)
        rows = rows.persist()
        if index_format:
            # Upserts keyed by msg_id, so a repeat after a crash rewrites the same documents.
            (rows.drop("seq").write.format(index_format).options(**(index_options or {}))
             .mode("append").save())
        write_batch(rows, out + "/index", batch_id)
        rows.unpersist()

    return start_updates(firsts, body, checkpoint, trigger or {"processingTime": "20 seconds"},
                         "sentiment_stream")


INDEX_SCHEMA = "msg_id bigint, seq bigint, tweet string, sentiment string, hash_tag string"


def read_index(spark: SparkSession, out: str) -> DataFrame:
    """The indexed documents: per msg_id, the row of the smallest seq written."""
    rows = read_batches(spark, out + "/index", INDEX_SCHEMA)
    best = rows.groupBy("msg_id").agg(F.min(F.struct("seq", "tweet", "sentiment", "hash_tag")).alias("d"))
    return best.select("msg_id", "d.tweet", "d.sentiment", "d.hash_tag")


def first_in_windows(rows: DataFrame, every: str, fields: list[str]) -> DataFrame:
    """Streaming: ``first_by_key`` per msg_id, with the arrival windows of all its deliveries.

    ``rows`` has ``msg_id, seq, received_at`` and ``fields``. The windows tell
    which counts change when a smaller seq turns up in another window.
    """
    start = F.window("received_at", every)["start"]
    agg = rows.withColumn("start", start).groupBy("msg_id").agg(
        F.min(F.struct("seq", "start", *fields)).alias("first"), F.collect_set("start").alias("starts"))
    return agg.select("msg_id", "first", "starts")


def write_windows(batch: DataFrame, batch_id: int, out: str, every: str, fields: str,
                  summarise: Callable[[DataFrame], DataFrame]) -> None:
    """Log a batch of ``first_in_windows`` and write anew the results of the windows it touches.

    The log has a row for every window of a changed message; the one with the
    smallest seq tells whether the message counts there. ``summarise`` turns
    the counting messages (``window_start`` and ``fields``) into result rows.
    The log is sorted by window, so Parquet skips the rows of windows that the
    batch does not touch. A touched window without results gets one row of
    nulls, which stands for its earlier results.
    """
    spark = batch.sparkSession
    names = [f.split()[0] for f in fields.split(", ")]
    logged = batch.select("msg_id", "first", F.explode("starts").alias("window_start")).select(
        "window_start", "msg_id", "first.seq", (F.col("first.start") == F.col("window_start")).alias("counts"),
        *[F.col(f"first.{n}").alias(n) for n in names])
    write_batch(logged, out + "/log", batch_id, sort_by="window_start")
    own = spark.read.parquet(f"{out}/log/batch_id={batch_id}").select("window_start")
    low, high = own.agg(F.min("window_start"), F.max("window_start")).first()
    if low is None:
        return
    log = read_batches(spark, out + "/log", f"window_start timestamp, msg_id bigint, seq bigint, counts boolean, {fields}",
                       before=batch_id + 1).where(F.col("window_start").between(low, high))
    touched = own.distinct()
    latest = (log.join(touched, "window_start", "left_semi").groupBy("window_start", "msg_id")
              .agg(F.min(F.struct("seq", "counts", *names)).alias("m")).where("m.counts"))
    results = summarise(latest.select("window_start", *[F.col(f"m.{n}").alias(n) for n in names]))
    write_batch(touched.join(results, "window_start", "left")
                .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {every}")),
                out + "/results", batch_id)


def read_windows(spark: SparkSession, out: str, fields: str) -> DataFrame:
    """``window_start, window_end`` and ``fields`` of each window, as its latest batch wrote them."""
    names = [f.split()[0] for f in fields.split(", ")]
    schema = f"window_start timestamp, window_end timestamp, {fields}"
    rows = read_log(spark, out + "/results", schema)
    latest = rows.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    return (rows.join(latest, ["window_start", "batch_id"], "left_semi").where(F.col(names[-1]).isNotNull())
            .select("window_start", "window_end", *names))


WINDOW_COUNTS = "sentiment string, n_messages bigint"


def window_counts(stream: DataFrame, lexicon: DataFrame, out: str, checkpoint: str,
                  trigger: dict | None = None, every: str = "20 seconds") -> StreamingQuery:
    """Messages per sentiment in ``every``-long arrival windows.

    The state store keeps each message's delivery with the smallest seq; each
    batch scores the messages that changed and counts the windows they touch
    anew. Nothing is dropped as late.
    """
    usable = ms.parse_deliveries(stream).where(F.col("reason").isNull())

    def body(batch: DataFrame, batch_id: int) -> None:
        scored = ms.sentiment(batch.select("msg_id", "first.text", "first", "starts"), lexicon)
        first = F.struct("first.seq", "first.start", "sentiment").alias("first")
        write_windows(scored.select("msg_id", first, "starts"), batch_id, out, every, "sentiment string",
                      lambda rows: rows.groupBy("window_start", "sentiment")
                      .agg(F.count(F.lit(1)).alias("n_messages")))

    return start_updates(first_in_windows(usable, every, ["text"]), body, checkpoint, trigger,
                         "sentiment_window_counts")


def read_window_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_windows(spark, out, WINDOW_COUNTS)


TRENDS = "position int, tag string, n_messages bigint"


def trending_tags(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                  every: str = "5 minutes", k: int = 10) -> StreamingQuery:
    """The ``k`` hashtags and mentions that most messages of an arrival window use; ties by tag."""
    usable = ms.parse_deliveries(stream).where(F.col("reason").isNull()).withColumn("tags", tags(F.col("text")))
    order = Window.partitionBy("window_start").orderBy(F.desc("n_messages"), "tag")

    def top(rows: DataFrame) -> DataFrame:
        counts = (rows.select("window_start", F.explode("tags").alias("tag")).groupBy("window_start", "tag")
                  .agg(F.count(F.lit(1)).alias("n_messages")))
        return counts.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)

    def body(batch: DataFrame, batch_id: int) -> None:
        write_windows(batch, batch_id, out, every, "tags array<string>", top)

    return start_updates(first_in_windows(usable, every, ["tags"]), body, checkpoint, trigger, "trending_tags")


def read_trends(spark: SparkSession, out: str) -> DataFrame:
    return read_windows(spark, out, TRENDS)


TOPIC_SCHEMA = "partition int, record_offset bigint, record_time timestamp, value string"


def read_topic_stream(spark: SparkSession, path: str | None = None, options: dict | None = None) -> DataFrame:
    """Topic records as ``(partition, record_offset, record_time, value)``.

    From a Parquet folder at ``path``, or without one from Kafka (``options``
    carry the servers and topic).
    """
    if path:
        return spark.readStream.schema(TOPIC_SCHEMA).options(**(options or {})).parquet(path)
    raw = spark.readStream.format("kafka").options(**(options or {})).load()
    return raw.select("partition", F.col("offset").alias("record_offset"),
                      F.col("timestamp").alias("record_time"), F.col("value").cast("string").alias("value"))


TOPIC_FIELDS = ["record_time", "partition", "record_offset", "text"]


def first_across_partitions(topic: DataFrame, out: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Each message's first delivery over all partitions of a topic.

    Offsets order the records of one partition only, so the earliest record
    time decides, then the smaller partition and offset. The state store holds
    the first delivery per message; the order of reading does not matter.
    """
    feed = topic.select("partition", "record_offset", F.col("record_time").alias("received_at"),
                        F.col("value").alias("payload"), F.col("record_offset").alias("seq"))
    usable = ms.parse_deliveries(feed, ["partition", "record_offset"]).where(F.col("reason").isNull())
    firsts = usable.withColumnRenamed("received_at", "record_time").groupBy("msg_id").agg(
        F.min(F.struct(*TOPIC_FIELDS)).alias("first")).select("msg_id", "first.*")
    return start_updates(firsts, lambda batch, batch_id: write_batch(batch, out + "/firsts", batch_id),
                         checkpoint, trigger, "first_across_partitions")


def read_topic_firsts(spark: SparkSession, out: str) -> DataFrame:
    log = read_batches(spark, out + "/firsts", "msg_id bigint, partition int, record_offset bigint, "
                                               "record_time timestamp, text string")
    best = log.groupBy("msg_id").agg(F.min(F.struct(*TOPIC_FIELDS)).alias("m"))
    return best.select("msg_id", "m.partition", "m.record_offset", "m.record_time", "m.text")


AUTHOR_LOG = "author_id string, msg_id bigint, record_time timestamp, partition int, record_offset bigint, counts boolean"
SESSIONS = "author_id string, session_start timestamp, session_end timestamp, n_messages bigint"


def author_sessions(topic: DataFrame, out: str, checkpoint: str, gap: str = "5 minutes",
                    trigger: dict | None = None) -> StreamingQuery:
    """Activity sessions of each author on a topic: a pause of ``gap`` or more ends a session.

    A message counts at its earliest delivery over all partitions, for the author
    named there; without one it counts for nobody. The state store keeps that
    delivery and all authors that a message was ever delivered for. Each batch works out
    the sessions of the authors it touches anew from the log of deliveries, so a late
    message joins the sessions it connects, and one that turns out to be
    earlier or someone else's leaves its old session.
    """
    records = topic.select("partition", "record_offset", F.col("record_time").alias("received_at"),
                           F.col("value").alias("payload"), F.col("record_offset").alias("seq"))
    usable = ms.parse_deliveries(records, ["partition", "record_offset"]).where(F.col("reason").isNull())
    firsts = usable.withColumnRenamed("received_at", "record_time").groupBy("msg_id").agg(
        F.min(F.struct("record_time", "partition", "record_offset", "author_id")).alias("first"),
        F.collect_set("author_id").alias("authors"))

    def body(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("msg_id", "first", F.explode("authors").alias("author_id")).persist()
        counts = F.col("author_id").eqNullSafe(F.col("first.author_id")).alias("counts")
        write_batch(rows.select("author_id", "msg_id", "first.record_time", "first.partition", "first.record_offset",
                                counts), out + "/log", batch_id, sort_by="author_id")
        touched = rows.select("author_id").distinct()
        log = read_batches(batch.sparkSession, out + "/log", AUTHOR_LOG, before=batch_id + 1)
        found = _sessions(log.join(touched, "author_id", "left_semi"), gap)
        # An author whose last message moved away keeps a row without a session.
        write_batch(touched.join(found, "author_id", "left"), out + "/sessions", batch_id)
        rows.unpersist()

    return start_updates(firsts, body, checkpoint, trigger, "author_sessions")


def _sessions(log: DataFrame, gap: str) -> DataFrame:
    """``(author_id, session_start, session_end, n_messages)`` by each message's earliest logged delivery."""
    first = F.min(F.struct("record_time", "partition", "record_offset", "counts")).alias("first")
    posts = (log.groupBy("author_id", "msg_id").agg(first).where("first.counts")
             .select("author_id", "msg_id", "first.record_time"))
    order = Window.partitionBy("author_id").orderBy("record_time", "msg_id")
    goes_on = F.col("record_time") < F.lag("record_time").over(order) + F.expr(f"INTERVAL {gap}")
    opens = F.when(goes_on, 0).otherwise(1)
    return (posts.withColumn("opens", opens).withColumn("session", F.sum("opens").over(order))
            .groupBy("author_id", "session")
            .agg(F.min("record_time").alias("session_start"), F.max("record_time").alias("session_end"),
                 F.count(F.lit(1)).alias("n_messages")).drop("session"))


def read_author_sessions(spark: SparkSession, out: str) -> DataFrame:
    """Every author's sessions as of the last batch that touched them."""
    log = read_log(spark, out + "/sessions", SESSIONS)
    last = log.groupBy("author_id").agg(F.max("batch_id").alias("batch_id"))
    return (log.join(last, ["author_id", "batch_id"], "left_semi").where(F.col("session_start").isNotNull())
            .drop("batch_id"))


FIRSTS_SCHEMA = "msg_id bigint, seq bigint, received_at timestamp, text string, matches boolean, file bigint"
FIRSTS = ["msg_id", "seq", "received_at", "text", "matches", "file"]


def first_matches(stream: DataFrame, keywords: list[str]) -> DataFrame:
    """Streaming: every message's delivery with the smallest seq, and whether it matches.

    Messages that do not match are remembered too, without their text: a later
    delivery of one with other words is no new message. So the outcome is the
    same however the feed is cut into batches.
    """
    matches = mentions_keyword(F.col("text"), keywords)
    if "file" not in stream.columns:
        stream = stream.withColumn("file", F.lit(None).cast("bigint"))
    usable = ms.parse_deliveries(stream, ["file"]).where(F.col("reason").isNull()).select(
        "msg_id", "seq", "received_at", F.when(matches, F.col("text")).alias("text"),
        F.coalesce(matches, F.lit(False)).alias("matches"), "file")
    return first_by_key(usable, "msg_id", ["received_at", "text", "matches", "file"])


def read_matches(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """``(msg_id, seq, received_at, text)`` of the matching messages written so far."""
    log = read_batches(spark, out + "/firsts", FIRSTS_SCHEMA, before)
    best = log.groupBy("msg_id").agg(F.min(F.struct("seq", "received_at", "text", "matches")).alias("m"))
    return best.where("m.matches").select("msg_id", "m.seq", "m.received_at", "m.text")


def capture_first(stream: DataFrame, keywords: list[str], n: int, out: str, checkpoint: str,
                  trigger: dict | None = None, unread: UnreadFiles | None = None) -> tuple[StreamingQuery, Callable]:
    """Capture the first ``n`` keyword-matching messages, in seq order.

    Returns the query and a ``done()`` check for ``run_query``, which stops
    the stream once ``n`` messages are held and no ``unread`` file can hold an
    earlier one. Without ``unread``, as for a topic of one partition, records
    must arrive in seq order.
    """
    spark = stream.sparkSession
    state = {"most": None, "done": False}

    def body(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*FIRSTS), out + "/firsts", batch_id)
        own = spark.read.schema(FIRSTS_SCHEMA).parquet(f"{out}/firsts/batch_id={batch_id}")
        if state["most"] is None:
            state["most"] = read_matches(spark, out, before=batch_id).count()
            if unread:
                unread.read(read_batches(spark, out + "/firsts", FIRSTS_SCHEMA, before=batch_id))
        if unread:
            unread.read(own)
        state["most"] += own.where("matches").count()
        if state["most"] >= n:  # an upper bound: a message may have been written twice
            state["most"], last = (read_matches(spark, out, before=batch_id + 1).orderBy("seq").limit(n)
                                   .agg(F.count(F.lit(1)), F.max("seq")).first())
            state["done"] = state["most"] >= n and not (unread and last is not None and unread.may_hold_before(last))

    q = start_updates(first_matches(stream, keywords), body, checkpoint, trigger, "first_messages")
    return q, lambda: state["done"]


def read_captured(spark: SparkSession, out: str, n: int) -> DataFrame:
    """The captured messages: the ``n`` smallest seq (a top-n report)."""
    return read_matches(spark, out).orderBy("seq").limit(n)


def _boundaries(t0: Column, every_s: int, rounds: int) -> list[Column]:
    return [t0 + F.make_interval(secs=F.lit(every_s * r)) for r in range(1, rounds + 1)]


def _closing_seqs(history: DataFrame, every_s: int, rounds: int) -> DataFrame:
    """One row ``_c1`` to ``_cN``: the smallest seq arriving at or after each boundary; ``history`` has ``_t0``."""
    return history.agg(*[F.min(F.when(F.col("received_at") >= b, F.col("seq"))).alias(f"_c{r}")
                         for r, b in enumerate(_boundaries(F.col("_t0"), every_s, rounds), start=1)])


def _with_start(history: DataFrame) -> DataFrame:
    return history.withColumn("_t0", history.agg(F.min_by("received_at", "seq")).scalar())


def assign_rounds(history: DataFrame, every_s: int, rounds: int) -> DataFrame:
    """``(round, msg_id)`` rows of every snapshot 1..rounds of ``history``.

    t0 is the arrival time of the smallest seq; boundary b_r = t0 + r*every;
    round r closes at c_r, the smallest seq arriving at or after b_r. A
    message joins the first round with ``received_at < b_r`` and
    ``seq < c_r`` (or c_r not yet seen), and is in every snapshot from that
    round on. ``rounds`` is a small parameter, so the per-round minima are a
    single aggregate with one expression per round.
    """
    ts, bounds = F.col("received_at"), _boundaries(F.col("_t0"), every_s, rounds)
    h = _with_start(history)
    c = _closing_seqs(h, every_s, rounds)
    h = h.select("msg_id", "seq", ts, "_t0", *[c.select(f"_c{r}").scalar().alias(f"_c{r}")
                                               for r in range(1, rounds + 1)])
    rnd = F.lit(None).cast("int")
    for r in range(rounds, 0, -1):
        ok = (ts < bounds[r - 1]) & (F.col(f"_c{r}").isNull() | (F.col("seq") < F.col(f"_c{r}")))
        rnd = F.when(ok, F.lit(r)).otherwise(rnd)
    joined = h.select("msg_id", rnd.alias("_r")).where(F.col("_r").isNotNull())
    return joined.select(F.explode(F.sequence("_r", F.lit(rounds))).alias("round"), "msg_id")


def arrival_span(rows: DataFrame) -> tuple:
    """Smallest seq with its arrival, and the latest arrival, or nulls."""
    row = rows.agg(F.min(F.struct("seq", "received_at")).alias("first"), F.max("received_at").alias("last")).first()
    return (tuple(row["first"]) if row["first"] else None), row["last"]


def snapshots(stream: DataFrame, keywords: list[str], out: str, checkpoint: str,
              every_s: int = 30, rounds: int = 3, trigger: dict | None = None,
              on_round: Callable[[DataFrame, int], DataFrame] | None = None, unread: UnreadFiles | None = None
              ) -> tuple[StreamingQuery, Callable]:
    """Keep the keyword-matching messages and emit each round when it closes.

    ``on_round(snapshot_rows, r)`` turns round r's ``(msg_id, seq,
    received_at, text)`` rows into the rows written to ``out/rounds/round=r``;
    by default the ``(round, msg_id)`` pairs themselves. A batch reads its own
    rows; earlier ones are read again only when a round closes. Rounds are
    exact if the feed's files arrive in seq order.
    """
    spark = stream.sparkSession
    state = {"closed": 0, "first": None, "last": None, "read": False}

    def body(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*FIRSTS), out + "/firsts", batch_id)
        own = spark.read.schema(FIRSTS_SCHEMA).parquet(f"{out}/firsts/batch_id={batch_id}")
        spans = [arrival_span(own.where("matches"))]
        if unread:
            unread.read(own)
        if not state["read"]:
            spans.append(arrival_span(read_matches(spark, out, before=batch_id)))
            if unread:
                unread.read(read_batches(spark, out + "/firsts", FIRSTS_SCHEMA, before=batch_id))
            state["read"] = True
        for first, last in spans:
            if first:
                state["first"] = min(state["first"] or first, first)
                state["last"] = max(state["last"] or last, last)
        if not state["first"]:
            return
        passed = (state["last"] - state["first"][1]).total_seconds()
        closed = max(0, min(rounds, int(passed // every_s)))
        if closed > state["closed"] and unread:
            ends = _closing_seqs(_with_start(read_matches(spark, out, before=batch_id + 1)), every_s, closed).first()
            closed = sum(end is not None and not unread.may_hold_before(end) for end in ends)
        if closed > state["closed"]:
            emit_rounds(spark, out, range(state["closed"] + 1, closed + 1), every_s, rounds, on_round,
                        before=batch_id + 1)
            state["closed"] = closed

    q = start_updates(first_matches(stream, keywords), body, checkpoint, trigger, "snapshots")
    return q, lambda: state["closed"] >= rounds


def emit_rounds(spark: SparkSession, out: str, which, every_s: int, rounds: int,
                on_round: Callable | None, before: int | None = None) -> None:
    """Write the given rounds from the matching messages of all batches so far."""
    hist = read_matches(spark, out, before).persist()
    assigned = assign_rounds(hist, every_s, rounds).persist()
    for r in which:
        emit_round(hist, assigned, r, out, on_round)
    assigned.unpersist()
    hist.unpersist()


def emit_round(hist: DataFrame, assigned: DataFrame, r: int, out: str,
               on_round: Callable | None) -> None:
    """Write round r's rows, from the round assignment of the history."""
    members = assigned.where(F.col("round") == r).select("msg_id")
    snap = hist.join(members, "msg_id")
    rows = on_round(snap, r) if on_round else snap.select(F.lit(r).alias("round"), "msg_id")
    write_once(rows, f"{out}/rounds/round={r}")


def finish_rounds(spark: SparkSession, out: str, every_s: int, rounds: int,
                  on_round: Callable | None = None) -> None:
    """Emit the rounds still open when the input ended (their c_r never came)."""
    todo = [r for r in range(1, rounds + 1) if not path_exists(spark, f"{out}/rounds/round={r}/_SUCCESS")]
    if todo:
        emit_rounds(spark, out, todo, every_s, rounds, on_round)
