"""Text readers: line numbers across files and splits, and a round trip from
text inputs to the tables and jobs. All rows are made up for the test."""

import os

from weft.plans import graph, matrix, text_index
from weft.sources import files


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_line_numbers_across_splits(spark, tmp_path):
    folder = str(tmp_path / "lines")
    a = [f"a{i},x,{'y' * (i % 7)}" for i in range(4000)]
    b = [f"b{i}" for i in range(2500)]
    _write(folder, "a.txt", a)
    _write(folder, "b.txt", b)
    prev = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = files.number_file_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", prev)
    got = {(os.path.basename(r.file_name), r.line_no): r.line for r in rows}
    want = {("a.txt", i + 1): v for i, v in enumerate(a)}
    want.update({("b.txt", i + 1): v for i, v in enumerate(b)})
    assert got == want


def test_text_inputs_feed_the_jobs(spark, tmp_path):
    src = str(tmp_path / "src")
    _write(src + "/adj", "part-0", ["1\t2,3,4", "2\t1,3,4", "3\t1,2", "4\t1,2,5", "5\t4", "6"])
    _write(src + "/idx", "part-0", ["b,a,b", "a,,c,,", "A"])
    _write(src + "/left", "part-0", ["1 2 ", "3 4\r", "5 6"])
    _write(src + "/right", "part-0", [" ".join("1" if i == j else "0" for j in range(100)) + " "
                                      for i in range(100)])
    _write(src + "/reviews", "part-0", ["r1::u1::b1::4.0", "r2::u2::b1::", "r3::u1::b2::5"])
    base = str(tmp_path / "tables")
    files.import_text_tables(spark, {"friend_lists": src + "/adj", "index_lines": src + "/idx",
                                     "left_matrix": src + "/left", "right_matrix": src + "/right",
                                     "reviews": src + "/reviews"}, base)
    counts = {(r.user_a, r.user_b): r.n_mutual for r in graph.mutual_friend_counts(spark, base).collect()}
    assert counts[(1, 2)] == 2 and counts[(4, 5)] == 0
    idx = {r.token: list(r.postings) for r in text_index.inverted_index(spark, base).collect()}
    assert idx == {"b": [1, 1], "a": [1, 2], "": [2], "c": [2], "A": [3]}
    assert {r.row_id: r.n_cells for r in matrix.ragged_matrix_rows(spark, base, width=100).collect()} == \
        {0: 2, 1: 2, 2: 2}
    rv = {r.review_id: r.stars for r in spark.read.parquet(base + "/reviews.parquet").collect()}
    assert rv == {"r1": 4.0, "r2": None, "r3": 5.0}


def test_index_text_round_trip(spark, tmp_path):
    out = str(tmp_path / "idx")
    df = spark.createDataFrame([("a", [1, 2]), ("", [2, 5]), ("x\ty", [3])], "token string, postings array<bigint>")
    from weft.functions.parsing import format_long_list
    from pyspark.sql import functions as F
    df.select(F.concat_ws("\t", "token", format_long_list(F.col("postings")))).write.text(out)
    back = {r.token: list(r.postings) for r in files.read_index_text(spark, out).collect()}
    assert back == {"a": [1, 2], "": [2, 5], "x\ty": [3]}


def test_profile_lines_later_line_wins(spark, tmp_path):
    import datetime as dt
    from weft.plans import profiles
    src = str(tmp_path / "prof")
    # made-up profile records: ten comma fields, birth date last
    _write(src, "a.txt", ["1,Ann,Lee,1 Elm St,Town,CA,9,US,ann,1/1/1990",
                          "2,Bo,Ray,2 Elm St,Town,CA,9,US,bo,2/29/1996",
                          "3,too,few,fields"])
    _write(src, "b.txt", ["1,Ann,Lee,1 Elm St,Town,CA,9,US,ann,3/3/1991"])
    base = str(tmp_path / "tables")
    files.import_text_tables(spark, {"profiles": src}, base)
    cur = {r.user_id: r.dob for r in profiles.parse_profiles(spark, base).collect()}
    assert cur == {1: dt.date(1991, 3, 3), 2: dt.date(1996, 2, 29)}


def test_command_line_finds_jobs():
    import pytest
    from weft.__main__ import find_job
    from weft.plans import graph
    from weft.streaming import jobs
    assert find_job("friend_pairs") is graph.friend_pairs
    assert find_job("sentiment_stream") is jobs.sentiment_stream
    with pytest.raises(SystemExit):
        find_job("read_table")
