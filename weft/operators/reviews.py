"""Review operators: de-duplicated dimensions and per-key review counts.

The tables repeat whole rows; a repeated key always means an identical
copy, so de-duplicating a narrow projection is enough and the shuffle it
needs hashes on the full key (evenly spread even when one business holds
a large share of all reviews).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions.parsing import drop_last_char


def business_dim(businesses: DataFrame) -> DataFrame:
    """One row per business_id."""
    return businesses.select("business_id", "address", "categories").dropDuplicates(["business_id"])


def reviewer_dim(reviewers: DataFrame) -> DataFrame:
    """One row per reviewer user_id with its name."""
    return reviewers.select("user_id", "name").dropDuplicates(["user_id"])


def review_counts(reviews: DataFrame, key: str) -> DataFrame:
    """``(key, n_reviews)``: distinct review ids per key.

    Review ids are made distinct first (a shuffle on the id itself), then
    counted per key with map-side partial aggregation, which absorbs a hot
    key instead of sending all of its rows to one task.
    """
    return (reviews.select("review_id", key).distinct()
            .groupBy(key).agg(F.count(F.lit(1)).alias("n_reviews")))


def total_from_counts(counts: DataFrame) -> Column:
    """The number of reviews as the sum of per-key counts (a scalar subquery
    over the small aggregate). Every review has one key and copies are
    identical, so this equals the distinct review ids without a second
    shuffle of the review table."""
    return counts.agg(F.sum("n_reviews")).scalar()


def percent(n: Column, total: Column) -> Column:
    """``100 * n / total`` in double precision."""
    return F.lit(100.0) * n.cast("double") / total.cast("double")


def ratings_for_needle(businesses: DataFrame, reviews: DataFrame, reviewers: DataFrame,
                       needle: str) -> DataFrame:
    """``(name, stars)`` for the distinct (user, stars) of reviews of businesses
    whose address contains ``needle`` (case-sensitive literal substring).

    The distinct (user_id, stars) pairs are formed before names are joined;
    the final rows are never de-duplicated, so two users with the same short
    name and stars give two rows.
    """
    matching = businesses.where(F.col("address").contains(needle)).select("business_id")
    pairs = (reviews.where(F.col("stars").isNotNull())
             .join(matching, "business_id", "left_semi")
             .select("user_id", "stars").distinct())
    return (pairs.join(reviewer_dim(reviewers), "user_id")
            .select(drop_last_char(F.col("name")).alias("name"), "stars"))
