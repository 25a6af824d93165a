"""Streams cut into several micro-batches give the whole-table results, and a
restart from the checkpoint neither loses nor repeats rows."""

import json
import os
import random
import shutil

import pyarrow.parquet as pq
import pytest

from duckcheck import assert_matches
from weft.plans import messages
from weft.streaming import feed, jobs


@pytest.fixture(scope="module")
def feed_parts(sf001, tmp_path_factory):
    """The sf0.01 feed split by seq into 4 files with increasing modification times."""
    table = pq.read_table(os.path.join(sf001, "message_feed.parquet")).sort_by("seq")
    folder = tmp_path_factory.mktemp("feed_parts")
    n = table.num_rows
    paths = []
    for i in range(4):
        part = table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4)
        p = folder / f"part-{i}.parquet"
        pq.write_table(part, p)
        os.utime(p, (1_600_000_000 + i * 10, 1_600_000_000 + i * 10))
        paths.append(p)
    return paths


def _stream_dir(tmp_path, parts):
    d = tmp_path / "feed"
    d.mkdir(exist_ok=True)
    for p in parts:
        shutil.copy2(p, d / p.name)
    return str(d)


def test_message_table_in_batches_equals_batch(spark, sf001, feed_parts, tmp_path):
    src = _stream_dir(tmp_path, feed_parts)
    out = str(tmp_path / "out")
    stream = feed.read_feed_stream(spark, src, max_files_per_trigger=1)
    feed.run_query(feed.message_table(stream, out, out + "/_ckpt"))
    assert len(os.listdir(out + "/log")) >= 4
    assert_matches(feed.read_message_table(spark, out), jobs.MESSAGE_TABLE_STREAM_SQL, sf001)


def test_restart_adds_no_duplicates(spark, sf001, feed_parts, tmp_path):
    src = _stream_dir(tmp_path, feed_parts[:2])
    out = str(tmp_path / "out")
    ckpt = out + "/_ckpt"
    feed.run_query(feed.message_table(feed.read_feed_stream(spark, src, 1), out, ckpt))
    first = feed.read_message_table(spark, out).count()
    _stream_dir(tmp_path, feed_parts[2:])
    feed.run_query(feed.message_table(feed.read_feed_stream(spark, src, 1), out, ckpt))
    table = feed.read_message_table(spark, out)
    assert table.count() > first
    assert table.count() == table.select("msg_id").distinct().count()
    assert_matches(table, jobs.MESSAGE_TABLE_STREAM_SQL, sf001)


def test_window_counts_in_batches(spark, sf001, feed_parts, tmp_path):
    src = _stream_dir(tmp_path, feed_parts)
    out = str(tmp_path / "out")
    lex = messages.lexicon_table(spark, sf001)
    feed.run_query(feed.window_counts(feed.read_feed_stream(spark, src, 1), lex, out, out + "/_ckpt"))
    assert_matches(feed.read_window_counts(spark, out), jobs.SENTIMENT_WINDOW_COUNTS_SQL, sf001)


def test_snapshots_in_batches(spark, sf001, feed_parts, tmp_path):
    src = _stream_dir(tmp_path, feed_parts)
    out = str(tmp_path / "out")
    q, done = feed.snapshots(feed.read_feed_stream(spark, src, 1), ["covid19", "weather"],
                             out, out + "/_ckpt", 30, 3)
    feed.run_query(q, done)
    feed.finish_rounds(spark, out, 30, 3)
    got = spark.read.parquet(out + "/rounds").selectExpr("cast(round as int) round", "msg_id")
    assert_matches(got, jobs.CUMULATIVE_SNAPSHOTS_SQL, sf001)


def test_first_messages_stop_early(spark, sf001, feed_parts, tmp_path):
    src = _stream_dir(tmp_path, feed_parts)
    out = str(tmp_path / "out")
    q, done = feed.capture_first(feed.read_feed_stream(spark, src, 1), ["covid19", "weather"],
                                 100, out, out + "/_ckpt")
    feed.run_query(q, done)
    got = feed.read_captured(spark, out, 100)
    assert_matches(got, jobs.FIRST_MESSAGES_SQL.replace("LIMIT 1000", "LIMIT 100"), sf001)
    assert len(os.listdir(out + "/firsts")) < 4


def test_ingest_restart_publishes_each_seq_once(spark, sf001, feed_parts, tmp_path):
    src = _stream_dir(tmp_path, feed_parts[:1])
    out = str(tmp_path / "out")
    ckpt = out + "/_ckpt"
    feed.run_query(feed.ingest(feed.read_feed_stream(spark, src, 1), ["covid19", "weather"], out, ckpt))
    _stream_dir(tmp_path, feed_parts[1:])
    feed.run_query(feed.ingest(feed.read_feed_stream(spark, src, 1), ["covid19", "weather"], out, ckpt))
    topic = feed.read_batches(spark, out + "/topic",
                              "seq bigint, msg_id bigint, received_at timestamp, value binary")
    assert topic.count() == topic.select("seq").distinct().count()
    assert_matches(topic, jobs.INGEST_MESSAGES_SQL, sf001)


def test_tagged_stream_in_batches(spark, sf001, feed_parts, tmp_path):
    src = _stream_dir(tmp_path, feed_parts)
    out = str(tmp_path / "out")
    lex = messages.lexicon_table(spark, sf001)
    feed.run_query(feed.tagged_stream(feed.read_feed_stream(spark, src, 1), lex, out, out + "/_ckpt",
                                      trigger={"availableNow": True}))
    assert_matches(feed.read_index(spark, out), jobs.SENTIMENT_STREAM_SQL, sf001)


def test_smaller_seq_in_a_later_batch_replaces_the_first(spark, tmp_path):
    # made-up deliveries: id 1 first arrives with seq 10, then with seq 3 in the next file
    import datetime as dt
    import json
    t0 = dt.datetime(2020, 6, 1)

    def rec(seq, sec, mid, text):
        return (seq, t0 + dt.timedelta(seconds=sec), json.dumps({"data": {"id": mid, "text": text}}))

    src = tmp_path / "feed"
    src.mkdir()
    for i, rows in enumerate([[rec(10, 5, "1", "good day"), rec(11, 6, "2", "plain")],
                              [rec(3, 45, "1", "bad day"), rec(12, 46, "2", "plain again")]]):
        p = str(src / f"part-{i}.parquet")
        import pyarrow as pa
        pq.write_table(pa.table({"seq": [r[0] for r in rows], "received_at": [r[1] for r in rows],
                                 "payload": [r[2] for r in rows]}), p)
        os.utime(p, (1_600_000_000 + i * 10, 1_600_000_000 + i * 10))
    lex = spark.createDataFrame([("good", "valence", 2.0), ("bad", "valence", -2.0)],
                                "term string, kind string, valence double")
    out = str(tmp_path / "out")
    stream = feed.read_feed_stream(spark, str(src), 1)
    feed.run_query(feed.window_counts(stream, lex, out + "/w", out + "/w_ckpt"))
    counts = {(r.window_start.second, r.sentiment): r.n_messages
              for r in feed.read_window_counts(spark, out + "/w").collect()}
    assert counts == {(0, "neutral"): 1, (40, "negative"): 1}
    feed.run_query(feed.message_table(feed.read_feed_stream(spark, str(src), 1), out + "/m", out + "/m_ckpt"))
    table = {r.msg_id: (r.seq, r.text) for r in feed.read_message_table(spark, out + "/m").collect()}
    assert table == {1: (3, "bad day"), 2: (11, "plain")}
    feed.run_query(feed.tagged_stream(feed.read_feed_stream(spark, str(src), 1), lex, out + "/i",
                                      out + "/i_ckpt", trigger={"availableNow": True}))
    index = {r.msg_id: r.sentiment for r in feed.read_index(spark, out + "/i").collect()}
    assert index == {1: "negative", 2: "neutral"}


def test_completed_batch_folder_is_kept(spark, tmp_path):
    target = str(tmp_path / "root" / "batch_id=0")
    feed.write_once(spark.createDataFrame([(1,)], "x int"), target)
    feed.write_once(spark.createDataFrame([(2,), (3,)], "x int"), target)
    assert [r.x for r in spark.read.parquet(target).collect()] == [1]


def test_unfinished_batch_folder_is_replaced(spark, tmp_path):
    target = str(tmp_path / "root" / "batch_id=0")
    rows = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    rows.write.parquet(target)
    os.remove(target + "/_SUCCESS")
    feed.write_once(rows, target)
    feed.write_once(rows, target)
    assert sorted(r.x for r in spark.read.parquet(str(tmp_path / "root")).collect()) == [1, 2, 3]


# Deliveries made up for the tests: (seq, seconds after noon, id, text).
MADE_UP = [(1, 0, "7", "nothing here"), (2, 5, "8", "weather now"), (3, 12, "9", None), (4, 20, "7", "weather after all"),
           (5, 33, "9", "more weather"), (6, 41, "10", "weather"), (7, 70, "11", "weather"), (8, 95, "12", "weather")]


def _deliveries(spark, tmp_path, batches, rows=MADE_UP):
    """The deliveries as one file per batch, in order."""
    import datetime as dt
    import json
    folder = tmp_path / f"made-up-{batches}"
    folder.mkdir()
    size = -(-len(rows) // batches)
    for i in range(batches):
        part = [(seq, dt.datetime(2020, 6, 1, 12) + dt.timedelta(seconds=at),
                 json.dumps({"data": {"id": key} | ({"text": text} if text else {})}))
                for seq, at, key, text in rows[i * size:(i + 1) * size]]
        name = folder / f"part-{i}.parquet"
        spark.createDataFrame(part, feed.FEED_SCHEMA).toPandas().to_parquet(
            name, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(name, (1_600_000_000 + i * 10, 1_600_000_000 + i * 10))
    return feed.read_feed_stream(spark, str(folder), 1)


@pytest.mark.parametrize("batches", [1, 2, 4])
def test_captures_do_not_depend_on_the_cut(spark, tmp_path, batches):
    stream = _deliveries(spark, tmp_path, batches)
    out = str(tmp_path / "first")
    feed.run_query(*feed.capture_first(stream, ["weather"], 3, out, out + "/_ckpt"))
    assert [r.seq for r in feed.read_captured(spark, out, 3).collect()] == [2, 5, 6]
    out = str(tmp_path / "rounds")
    feed.run_query(*feed.snapshots(stream, ["weather"], out, out + "/_ckpt", 30, 3))
    feed.finish_rounds(spark, out, 30, 3)
    got = spark.read.parquet(out + "/rounds").collect()
    assert sorted((r.round, r.msg_id) for r in got) == [
        (1, 8), (1, 9), (2, 8), (2, 9), (2, 10), (3, 8), (3, 9), (3, 10), (3, 11)]


def test_message_that_first_arrives_without_text_is_kept(spark, tmp_path):
    out = str(tmp_path / "table")
    feed.run_query(feed.message_table(_deliveries(spark, tmp_path, 2), out, out + "/_ckpt"))
    assert {r.msg_id: r.seq for r in feed.read_message_table(spark, out).collect()}[9] == 5
    assert [r.seq for r in feed.read_batches(spark, out + "/quarantine", "seq bigint").collect()] == [3]


def test_first_delivery_hours_late_is_published(spark, tmp_path):
    rows = [(1, 30_000, "1", "weather"), (2, 30_001, "2", "weather"), (3, 0, "3", "weather"), (3, 0, "3", "weather")]
    out = str(tmp_path / "topic")
    feed.run_query(feed.ingest(_deliveries(spark, tmp_path, 4, rows), ["weather"], out, out + "/_ckpt"))
    assert sorted(r.seq for r in feed.read_batches(spark, out + "/topic", "seq bigint").collect()) == [1, 2, 3]


@pytest.fixture(scope="module")
def shuffled_feed(sf001, tmp_path_factory):
    """The sf0.01 feed in 60 files whose order of arrival has nothing to do with seq."""
    table = pq.read_table(os.path.join(sf001, "message_feed.parquet")).sort_by("seq")
    base = tmp_path_factory.mktemp("shuffled")
    folder = base / "message_feed.parquet"
    folder.mkdir()
    arrival = random.Random(1).sample(range(60), 60)
    for i, at in enumerate(arrival):
        start, end = (table.num_rows * x // 60 for x in (i, i + 1))
        path = folder / f"part-{i:02}.parquet"
        pq.write_table(table.slice(start, end - start), path)
        os.utime(path, (1_600_000_000 + at * 10, 1_600_000_000 + at * 10))
    return str(base), max(arrival[:2])


def test_first_messages_of_shuffled_files(spark, sf001, shuffled_feed, tmp_path):
    base, last_needed = shuffled_feed
    sql = jobs.FIRST_MESSAGES_SQL.replace("1000", "20")
    assert_matches(jobs.first_messages(spark, base, n=20, max_files_per_trigger=6), sql, sf001)
    path, out = base + "/message_feed.parquet", str(tmp_path / "out")
    q, done = feed.capture_first(feed.read_feed_stream(spark, path, 6), ["covid19", "weather"], 20, out,
                                 out + "/_ckpt", unread=feed.UnreadFiles(spark, path))
    feed.run_query(q, done)
    batches = len([n for n in os.listdir(out + "/firsts") if n.startswith("batch_id=")])
    assert last_needed // 6 < batches < 10, "it reads on until the earliest files came, and no further"


def test_snapshots_of_shuffled_files(spark, sf001, shuffled_feed, monkeypatch):
    monkeypatch.setattr(jobs, "DEFAULT_FILES", 12)
    assert_matches(jobs.cumulative_snapshots(spark, shuffled_feed[0]), jobs.CUMULATIVE_SNAPSHOTS_SQL, sf001)


def test_finished_batches_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feed, "MERGE", 3)
    root = str(tmp_path / "log")
    for i in [0, 1, 2, 3, 4, *range(6, 20), 17, 19]:  # batch 5 wrote nothing; 17 and 19 are replayed
        if i == 8:  # an unfinished merge that a stopped run left behind
            os.makedirs(f"{root}-merged/0-9")
        feed.write_batch(spark.createDataFrame([(i, i % 4), (i, 7)], "n bigint, k int"), root, i, sort_by="k")
    rows = feed.read_log(spark, root, "n bigint, k int").collect()
    assert sorted((r.n, r.k, r.batch_id) for r in rows) == sorted(
        x for i in range(20) if i != 5 for x in ((i, i % 4, i), (i, 7, i)))
    merged, single = feed._folders(spark, root, 0, 20)
    assert [p.rsplit("/")[-1] for p in merged + single] == ["0-9", "9-18", "batch_id=18", "batch_id=19"]
    assert {r.n for r in feed.read_batches(spark, root, "n bigint, k int", before=7).collect()} == {0, 1, 2, 3, 4, 6}
    assert feed.read_batches(spark, str(tmp_path / "none"), "n bigint").count() == 0


def test_late_messages_join_and_leave_sessions(spark, tmp_path):
    """Invented posts in five batches, the query stopped after every one."""
    batches = [
        [(0, 0, 0, 1, "ann"), (1, 0, 8, 2, "ann"), (0, 1, 30, 3, "bob"), (0, 2, 30, 4, None)],
        [(2, 0, 4, 5, "ann")],  # connects ann's two sessions
        [(3, 0, 29, 3, "cat"), (3, 1, 60, 3, "bob")],  # message 3 came first for cat, so bob has none
        [(1, 1, 13, 6, "ann")],  # a pause of exactly five minutes
        [(1, 1, 13, 6, "ann")],
    ]
    src, out = tmp_path / "topic", str(tmp_path / "out")
    seen = []
    for i, batch in enumerate(batches):
        rows = [(part, offset, minute, json.dumps({"data": {"id": str(m), "text": "t", "author_id": author}}))
                for part, offset, minute, m, author in batch]
        (spark.createDataFrame(rows, "partition int, record_offset bigint, minute int, value string")
         .selectExpr("partition", "record_offset", "timestamp_seconds(minute * 60) AS record_time", "value")
         .coalesce(1).write.mode("append").parquet(str(src)))
        feed.run_query(feed.author_sessions(feed.read_topic_stream(spark, str(src)), out, out + "/_ckpt"))
        found = feed.read_author_sessions(spark, out).selectExpr(
            "author_id", "unix_seconds(session_start) / 60 AS a", "unix_seconds(session_end) / 60 AS b", "n_messages")
        seen.append(sorted(tuple(r) for r in found.collect()))
    assert seen[0] == [("ann", 0, 0, 1), ("ann", 8, 8, 1), ("bob", 30, 30, 1)]
    assert seen[1] == [("ann", 0, 8, 3), ("bob", 30, 30, 1)]
    assert seen[2] == [("ann", 0, 8, 3), ("cat", 29, 29, 1)]
    assert seen[3] == seen[4] == [("ann", 0, 8, 3), ("ann", 13, 13, 1), ("cat", 29, 29, 1)]
