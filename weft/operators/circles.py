"""Circles of friends: a split of the graph with many more links inside than chance gives.

Every user starts alone. In each round users look at the circles of their
friends and a random part of those who would fit elsewhere moves at once. A
user's fit to a circle is the number of links to its members less the number
expected by chance, so moves raise the split's modularity. Rounds are joins and
aggregations over the table of links; only the number of users who would still
rather move reaches Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import write_table

#: Percent of the willing who move in one round. If all did, friends would keep swapping circles.
MOVING = 60


def circles(links: DataFrame, path: str, willing: float = 0.008, max_rounds: int = 200) -> DataFrame:
    """``(user_id, circle)`` for all users in ``links``, which has ``user_id, friend_id`` in both directions.

    It ends once at most the share ``willing`` of them fit another circle, or
    none at all, better than their own, or after ``max_rounds``. The rounds'
    tables are written under ``path``.
    """
    ends = links.count()
    state = write_table(links.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))
                        .withColumn("circle", F.xxhash64("user_id", F.lit(0))), f"{path}/0")
    users = state.count()
    for step in range(1, max_rounds + 1):
        totals = state.groupBy("circle").agg(F.sum("degree").alias("total"))
        friends = state.select(F.col("user_id").alias("friend_id"), "circle")
        seen = (links.join(friends, "friend_id").select("user_id", "circle", F.lit(1).alias("n"))
                .unionByName(state.select("user_id", "circle", F.lit(0).alias("n")))
                .groupBy("user_id", "circle").agg(F.sum("n").alias("n")))
        home = F.col("circle") == F.col("home")
        others = F.col("total") - F.when(home, F.col("degree")).otherwise(0)
        fits = (seen.join(state.select("user_id", "degree", F.col("circle").alias("home")), "user_id")
                .join(totals, "circle").withColumn("fit", F.col("n") - F.col("degree") * others / ends))
        best = fits.groupBy("user_id", "degree", "home").agg(
            F.max(F.struct("fit", "circle")).alias("best"), F.max(F.when(home, F.col("fit"))).alias("stays"))
        # Alone, a user fits with 0.
        target = F.when(F.col("best.fit") > 0, F.col("best.circle")).otherwise(F.xxhash64("user_id", F.lit(step)))
        better = F.greatest("best.fit", F.lit(0.0)) > F.col("stays") + 1e-9
        moves = F.col("better") & (F.pmod(F.xxhash64(F.lit(step), "user_id"), F.lit(100)) < MOVING)
        state = write_table(best.withColumn("better", better).select(
            "user_id", "degree", "home", "better", F.when(moves, target).otherwise(F.col("home")).alias("circle")),
            f"{path}/{step}")
        if state.where("better").count() <= willing * users:
            return state.select("user_id", F.col("home").alias("circle"))
    return state.select("user_id", "circle")
