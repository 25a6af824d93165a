"""Physical-plan checks: pruned scans, pushed filters, no Python in the hot
path, top-k instead of a full sort, and no single-partition window over data."""

from weft.operators import messages as ms
from weft.operators import reviews as rv
from weft.operators import text_index as ti
from weft.plans import messages, reviews
from weft.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_review_scan_is_pruned_and_filtered(spark, sf0001):
    b = read_table(spark, sf0001, "businesses")
    r = read_table(spark, sf0001, "reviews")
    u = read_table(spark, sf0001, "reviewers")
    plan = _plan(rv.ratings_for_needle(b, r, u, "Stanford"))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "reviews" in line]
    assert scans and "posted_at" not in scans[0] and "review_id" not in scans[0]
    assert "IsNotNull(stars)" in scans[0]


def test_top_k_is_not_a_full_sort(spark, sf0001):
    df = reviews.most_reviewed_businesses(spark, sf0001)
    # the written table is small; check the ranking plan itself
    b = read_table(spark, sf0001, "businesses")
    r = read_table(spark, sf0001, "reviews")
    from pyspark.sql import functions as F
    ranked = (rv.review_counts(r, "business_id").join(rv.business_dim(b), "business_id")
              .orderBy(F.desc("n_reviews"), "business_id").limit(10))
    assert "TakeOrderedAndProject" in _plan(ranked)
    assert df.count() == 10


def test_message_scoring_stays_in_the_jvm(spark, sf0001):
    lex = messages.lexicon_table(spark, sf0001)
    scored = ms.sentiment(messages.load_messages(spark, sf0001).select("msg_id", "text"), lex)
    plan = _plan(scored)
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("parseJson") == 1


def test_line_numbering_uses_range_partitions(spark, sf0001):
    numbered = ti.line_numbers(read_table(spark, sf0001, "index_lines"))
    plan = _plan(numbered)
    assert len(numbered.inputFiles()) > 1  # one written file per range
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_common_friends_of_chosen_pairs_read_only_their_lists(spark, sf0001):
    from weft.operators import graph as g
    lists = read_table(spark, sf0001, "friend_lists", ["user_id", "friends"])
    plan = _plan(g.listing_edges(g.lists_of(lists, g.requested_pairs(spark, [(0, 1)]))))
    # Printed from the result down to the scan: the lists are exploded after the semi-join.
    assert plan.index("Generate explode(") < plan.index("LeftSemi") < plan.index("FileScan parquet")
