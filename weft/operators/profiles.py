"""Profile operators: the current profile of each user and birth-date facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.parsing import age_in_years, parse_mdy_date


def current_profiles(profiles: DataFrame) -> DataFrame:
    """``(user_id, dob, birth_year, dob_text, updated_at)``, one row per user.

    The current row is the one with the latest ``updated_at``; on a tie the
    row with the later parsed date wins and rows without a date come last.
    ``max`` over a struct orders by its fields in turn and combines
    map-side, so a user with very many rows does not pile up in one task.
    """
    parsed = profiles.select("user_id", "updated_at", F.col("dob").alias("dob_text"),
                             parse_mdy_date(F.col("dob")).alias("dob"))
    best = parsed.groupBy("user_id").agg(F.max(F.struct(
        "updated_at", F.col("dob").isNotNull().alias("has_dob"), "dob", "dob_text")).alias("p"))
    return best.select("user_id", F.col("p.dob").alias("dob"),
                       F.year("p.dob").alias("birth_year"),
                       F.col("p.dob_text").alias("dob_text"),
                       F.col("p.updated_at").alias("updated_at"))


def ages(current: DataFrame, as_of: dt.date | str) -> DataFrame:
    """``(user_id, dob, age)`` for users whose current profile has a date."""
    day = F.lit(as_of).cast("date")
    return (current.where(F.col("dob").isNotNull())
            .select("user_id", "dob", age_in_years(F.col("dob"), day).alias("age")))
