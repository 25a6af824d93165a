"""Line numbering and the inverted index on hand-made lines."""

import itertools
import random

from helpers import write_tables
from weft.operators import text_index as ti
from weft.operators.ordering import number_rows
from weft.plans import text_index

LINES = "line_id bigint, file_name string, line_no bigint, line string"


def _base(spark, tmp_path):
    rows = [(10, "b.csv", 1, "A"), (11, "a.csv", 2, "a,,c,,"), (12, "a.csv", 1, "b,a,b"),
            (13, "c.csv", 1, ",,,"), (14, "c.csv", 2, "")]
    return write_tables(spark, str(tmp_path / "i"), {"index_lines": (rows, LINES)})


def test_numbering_and_postings(spark, tmp_path):
    base = _base(spark, tmp_path)
    nums = {r.line_id: r.line_number for r in text_index.number_lines(spark, base).collect()}
    assert nums == {12: 1, 11: 2, 10: 3, 13: 4, 14: 5}
    idx = {r.token: list(r.postings) for r in text_index.inverted_index(spark, base).collect()}
    assert idx == {"b": [1, 1], "a": [1, 2], "": [2, 5], "c": [2], "A": [3]}
    top = text_index.most_frequent_token(spark, base).first()
    assert (top.token, top.occurrences) == ("", 2)
    freq = {r.token: (r.occurrences, r.n_lines) for r in text_index.token_frequencies(spark, base).collect()}
    assert freq["b"] == (2, 1) and freq["a"] == (2, 2)


def test_number_rows_is_a_gapless_total_order(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["x", "y", "é", "Z"]), rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "f string, n bigint, id bigint").repartition(13)
    got = {r.id: r.row_number for r in number_rows(df, ["f", "n", "id"], n_partitions=7).collect()}
    want = sorted(rows, key=lambda r: (r[0].encode(), r[1], r[2]))
    assert got == {r[2]: i + 1 for i, r in enumerate(want)}


def test_occurrences_keep_their_line_numbers_when_bounds_are_sampled(spark, sf001):
    """With one sampled row per partition every run of a range shuffle finds other bounds."""
    from duckcheck import assert_matches
    from weft.plans import text_index as jobs
    key = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    spark.conf.set(key, "1")
    try:
        assert_matches(jobs.token_occurrences(spark, sf001), jobs.TOKEN_OCCURRENCES_SQL, sf001)
        assert_matches(jobs.inverted_index(spark, sf001), jobs.INVERTED_INDEX_SQL, sf001)
    finally:
        spark.conf.unset(key)


def test_written_index_is_read_without_its_lines(spark, tmp_path):
    table, lists = str(tmp_path / "index"), {"a": [1, 2, 2, 3, 7], "b": [4]}
    occurrences = spark.createDataFrame([(n, t) for t, ns in lists.items() for n in ns],
                                        "line_number bigint, token string")
    ti.posting_blocks(occurrences).write.parquet(table)
    nowhere = str(tmp_path / "no-lines")
    assert [tuple(r) for r in text_index.most_frequent_token(spark, nowhere, table).collect()] == [("a", 5)]
    assert {tuple(r) for r in text_index.posting_list_stats(spark, nowhere, table).collect()} == {
        ("a", 4, 1, 7, 3), ("b", 1, 4, 4, 1)}


def test_posting_blocks_of_a_token_on_every_line(spark):
    """Runs go on across blocks, through whole blocks, and break at their ends."""
    pick = random.Random(2)
    lists = {"every": list(range(1, 501)), "gap": [n for n in range(1, 501) if n not in (64, 65, 301)],
             "ends": [10, 11, 20, 21, 31], "": [n for n in range(1, 501) if pick.random() < 0.8]}
    rows = [(n, t) for t, ns in lists.items() for n in ns for _ in range(1 + (n % 5 == 0))]
    blocks = ti.posting_blocks(spark.createDataFrame(rows, "line_number bigint, token string"), 10).persist()
    assert blocks.where("token = 'every'").count() == 50 and blocks.agg({"n": "max"}).first()[0] == 12
    want = {}
    for token, lines in lists.items():
        runs = [len(list(run)) for _, run in itertools.groupby(enumerate(lines), lambda x: x[1] - x[0])]
        want[token] = (len(lines), lines[0], lines[-1], max(runs))
    assert {r[0]: tuple(r)[1:] for r in ti.spread(blocks, 10).collect()} == want
    both = {r[0] for r in ti.lines_with_all(blocks, ["ends", "gap"]).collect()}
    assert both == set(lists["ends"]) & set(lists["gap"])
    whole = {r.token: r.postings for r in ti.joined_postings(blocks).collect()}
    assert whole == {t: sorted(n for n, x in rows if x == t) for t in lists}
