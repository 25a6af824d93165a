"""The shared work folder and range-partition sizing."""

from weft.operators.ordering import number_rows, partitions_for
from weft.session import run_dir, work_dir


def test_work_folder_comes_from_the_session(spark):
    d = work_dir(spark)
    assert d
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(d + "/weft/job/")


def test_range_partitions_never_fewer_than_the_session_default(spark):
    df = spark.range(1000)
    assert partitions_for(df) >= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rows_of_unknown_size_are_numbered(spark):
    ids = spark.createDataFrame([(7,), (3,), (5,)], "id bigint")
    assert partitions_for(ids) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {(r.id, r.place) for r in number_rows(ids, ["id"], "place").collect()} == {(3, 1), (5, 2), (7, 3)}
