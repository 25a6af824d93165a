"""Review jobs over ``businesses``, ``reviews`` and ``reviewers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.parsing import drop_last_char
from weft.operators import reviews as rv
from weft.session import run_dir, write_table
from weft.sources.tables import read_table
from weft.sources.text import write_lines

# Word looked for in business addresses when the caller names none.
DEFAULT_NEEDLE = "Stanford"
# Length of the top and bottom lists when the caller names none.
DEFAULT_K = 10


def _tables(spark: SparkSession, base_dir: str):
    b = read_table(spark, base_dir, "businesses", ["business_id", "address", "categories"])
    r = read_table(spark, base_dir, "reviews",
                   ["review_id", "user_id", "business_id", "stars", "posted_at"])
    u = read_table(spark, base_dir, "reviewers", ["user_id", "name"])
    return b, r, u


def _name_stars_line(df: DataFrame):
    return F.concat_ws("\t", F.coalesce(F.col("name"), F.lit("")), F.col("stars").cast("string"))


def ratings_by_place(spark: SparkSession, base_dir: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Reviewer names and stars for businesses whose address contains ``needle``;
    written as ``name<TAB>stars`` lines."""
    b, r, u = _tables(spark, base_dir)
    out = run_dir(spark, "ratings_by_place")
    table = write_table(rv.ratings_for_needle(b, r, u, needle), out + "/table")
    write_lines(table, _name_stars_line(table), out + "/text")
    return table


def ratings_by_city(spark: SparkSession, base_dir: str, city: str = DEFAULT_NEEDLE) -> DataFrame:
    """As ratings_by_place, with the needle anchored by a comma (``City,``), so
    street names alone do not match; written as one text file."""
    b, r, u = _tables(spark, base_dir)
    out = run_dir(spark, "ratings_by_city")
    table = write_table(rv.ratings_for_needle(b, r, u, city + ","), out + "/table")
    write_lines(table, _name_stars_line(table), out + "/text", single_file=True)
    return table


def most_reviewed_businesses(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The k listed businesses with the most reviews, ties by id; written as one file.

    Counting happens before the join, and the ranking is a top-k
    (``TakeOrderedAndProject``), never a full sort.
    """
    b, r, _ = _tables(spark, base_dir)
    ranked = (rv.review_counts(r, "business_id").join(rv.business_dim(b), "business_id")
              .orderBy(F.desc("n_reviews"), "business_id").limit(k)
              .select("business_id", "address", "categories", "n_reviews"))
    out = run_dir(spark, "most_reviewed_businesses")
    table = write_table(ranked, out + "/table")
    write_lines(table, F.concat_ws("\t", "business_id", F.coalesce("address", F.lit("")),
                                   F.coalesce("categories", F.lit("")),
                                   F.col("n_reviews").cast("string")),
                out + "/text", order_by=[F.desc("n_reviews"), "business_id"], single_file=True)
    return table


def least_active_reviewers(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The k listed reviewers with the smallest share of all reviews, in percent;
    written as one file."""
    _, r, u = _tables(spark, base_dir)
    counts = rv.review_counts(r, "user_id")
    total = rv.total_from_counts(counts)
    ranked = (counts.join(rv.reviewer_dim(u), "user_id")
              .orderBy("n_reviews", "user_id").limit(k)
              .select("user_id", drop_last_char(F.col("name")).alias("name"),
                      rv.percent(F.col("n_reviews"), total).alias("pct_of_reviews")))
    out = run_dir(spark, "least_active_reviewers")
    table = write_table(ranked, out + "/table")
    write_lines(table, F.concat_ws("\t", "user_id", F.coalesce("name", F.lit("")),
                                   F.col("pct_of_reviews").cast("string")),
                out + "/text", order_by=["pct_of_reviews", "user_id"], single_file=True)
    return table


def business_review_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews and rated reviews of every reviewed business, and whether it is listed."""
    b, r, _ = _tables(spark, base_dir)
    counts = (r.select("review_id", "business_id", "stars").distinct()
              .groupBy("business_id")
              .agg(F.count(F.lit(1)).alias("n_reviews"), F.count("stars").alias("n_rated")))
    listed = b.select("business_id").distinct().withColumn("listed", F.lit(True))
    return (counts.join(listed, "business_id", "left")
            .select("business_id", "n_reviews", "n_rated",
                    F.coalesce(F.col("listed"), F.lit(False)).alias("listed")))


def reviewer_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reviewer's number of reviews and share of all reviews, in percent."""
    _, r, u = _tables(spark, base_dir)
    counts = rv.review_counts(r, "user_id")
    total = rv.total_from_counts(counts)
    return (counts.join(rv.reviewer_dim(u), "user_id", "left")
            .select("user_id", "name", "n_reviews",
                    rv.percent(F.col("n_reviews"), total).alias("pct_of_reviews")))


def review_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each review with its business's address and categories and its reviewer's
    name (inner joins), written as a table."""
    b, r, u = _tables(spark, base_dir)
    wide = (r.dropDuplicates(["review_id"])
            .join(rv.business_dim(b), "business_id")
            .join(rv.reviewer_dim(u), "user_id")
            .select("review_id", "user_id", "business_id", "stars", "posted_at",
                    "address", "categories", "name"))
    return write_table(wide, run_dir(spark, "review_details"))


def approx_distinct_reviewers_by_business(spark: SparkSession, base_dir: str,
                                          log2_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct reviewers per reviewed business.

    Sketches merge map-side, so neither repeated rows nor a business with a
    large share of all reviews concentrate work in one task. A sketch starts
    as a short list of hashes and grows with its business; 14 gives a
    standard error of about 0.8%.
    """
    r = read_table(spark, base_dir, "reviews", ["business_id", "user_id"])
    return r.groupBy("business_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_buckets)).alias("approx_reviewers"))


# Businesses compared when the caller names none.
DEFAULT_BUSINESSES = ("KcN5Lp9XRbodns7B9-Rurw", "zuxpf8KIM71XGdxtNs782Q")


def reviewer_business_overlap(spark: SparkSession, base_dir: str, business_a: str = DEFAULT_BUSINESSES[0],
                              business_b: str = DEFAULT_BUSINESSES[1]) -> DataFrame:
    """Reviewers of both businesses with the stars they gave each, ascending."""
    r = read_table(spark, base_dir, "reviews", ["review_id", "user_id", "business_id", "stars"])
    own = r.where(F.col("business_id").isin(business_a, business_b)).dropDuplicates(["review_id"])
    stars = lambda b: F.array_sort(F.collect_list(F.when(F.col("business_id") == b, F.col("stars"))))
    return (own.groupBy("user_id")
            .agg(stars(business_a).alias("stars_a"), stars(business_b).alias("stars_b"),
                 F.count_distinct("business_id").alias("n"))
            .where("n = 2").select("user_id", "stars_a", "stars_b"))


def business_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews and mean stars per business and UTC month, with the mean to date.

    Reviews are summed per month first, so the running mean orders a few
    hundred months per business and never its reviews.
    """
    r = read_table(spark, base_dir, "reviews", ["review_id", "business_id", "stars", "posted_at"])
    utc = F.to_utc_timestamp("posted_at", F.current_timezone())
    months = (r.dropDuplicates(["review_id"]).groupBy("business_id", F.trunc(utc, "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("stars").alias("total"),
                   F.count("stars").alias("rated")))
    to_date = (Window.partitionBy("business_id").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    mean = lambda total, n: F.when(n > 0, total / n)
    return months.select("business_id", "month", "n_reviews",
                         mean(F.col("total"), F.col("rated")).alias("mean_stars"),
                         mean(F.sum("total").over(to_date), F.sum("rated").over(to_date)).alias("mean_to_date"))


DAY = 86_400_000_000  # microseconds


def busiest_review_period(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """The ``days`` days in which each business got the most reviews, and the mean stars inside and outside.

    A period starts at a review. A business's reviews are dealt into stretches of
    ``days`` days and each also goes to the stretch before its own, which makes
    stretches independent: a business with a large share of all reviews spreads
    over many tasks. A period holds the reviews of its own stretch that are no
    earlier in it and those of the next that are earlier in theirs. So in order of
    that place, one running count gives the size of every period of a stretch.
    """
    length = days * DAY
    r = read_table(spark, base_dir, "reviews", ["review_id", "business_id", "stars", "posted_at"])
    at = F.unix_micros("posted_at")
    stretches = (r.dropDuplicates(["review_id"]).withColumn("place", F.pmod(at, F.lit(length)))
                 .withColumn("own", at - F.col("place"))
                 .withColumn("stretch", F.explode(F.array(F.col("own"), F.col("own") - length))))
    is_own = F.col("stretch") == F.col("own")
    whole = Window.partitionBy("business_id", "stretch")
    earlier = whole.orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    gained = F.coalesce(F.sum(F.when(is_own, -1).otherwise(1)).over(earlier), F.lit(0))
    first = F.max(F.when(is_own, F.struct(F.col("gained"), (-F.col("place")).alias("sooner")))).over(whole)
    inside = is_own == (F.col("place") >= -F.col("first.sooner"))
    best = (stretches.withColumn("gained", gained).withColumn("first", first).where(F.col("first").isNotNull())
            .groupBy("business_id", "stretch")
            .agg(F.count(F.when(inside, 1)).alias("n"), F.min(F.when(is_own & inside, F.col("posted_at"))).alias("start"),
                 F.sum(F.when(inside, F.col("stars"))).alias("total"), F.count(F.when(inside, F.col("stars"))).alias("rated"),
                 F.count(F.when(is_own, 1)).alias("n_own"), F.sum(F.when(is_own, F.col("stars"))).alias("total_own"),
                 F.count(F.when(is_own, F.col("stars"))).alias("rated_own"))
            .groupBy("business_id")
            .agg(F.max(F.struct("n", (-F.col("stretch")).alias("sooner"), "start", "total", "rated")).alias("p"),
                 F.sum("n_own").alias("n_total"), F.sum("total_own").alias("total"), F.sum("rated_own").alias("rated")))
    mean = lambda total, n: F.when(n > 0, total / n)
    outside = F.coalesce("total", F.lit(0.0)) - F.coalesce("p.total", F.lit(0.0))
    return best.select("business_id", F.col("p.start").alias("period_start"), F.col("p.n").alias("n_reviews"), "n_total",
                       mean(F.col("p.total"), F.col("p.rated")).alias("mean_stars"),
                       mean(outside, F.col("rated") - F.col("p.rated")).alias("mean_stars_outside"))


# DuckDB statements of the same results.
BUSIEST_REVIEW_PERIOD_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
periods AS (
  SELECT business_id, posted_at AS period_start, count(*) OVER p AS n, sum(stars) OVER p AS total, count(stars) OVER p AS rated
  FROM r WINDOW p AS (PARTITION BY business_id ORDER BY posted_at
                      RANGE BETWEEN CURRENT ROW AND INTERVAL '2591999.999999 seconds' FOLLOWING)
), best AS (SELECT DISTINCT ON (business_id) * FROM periods ORDER BY business_id, n DESC, period_start)
SELECT business_id, period_start, n AS n_reviews, a.n_total, CASE WHEN rated > 0 THEN total / rated END AS mean_stars,
       CASE WHEN a.n_rated > rated THEN (a.total_all - coalesce(total, 0)) / (a.n_rated - rated) END AS mean_stars_outside
FROM best JOIN (SELECT business_id, count(*) AS n_total, count(stars) AS n_rated, sum(stars) AS total_all
                FROM r GROUP BY business_id) a USING (business_id)
"""

_NAME = "CASE WHEN name IS NULL THEN NULL ELSE substring(name, 1, greatest(length(name) - 1, 0)) END"

RATINGS_BY_PLACE_SQL = f"""
SELECT {_NAME} AS name, p.stars FROM
  (SELECT DISTINCT user_id, stars FROM reviews WHERE stars IS NOT NULL AND business_id IN
     (SELECT business_id FROM businesses WHERE contains(address, 'Stanford'))) p
JOIN (SELECT DISTINCT user_id, name FROM reviewers) u USING (user_id)
"""

RATINGS_BY_CITY_SQL = RATINGS_BY_PLACE_SQL.replace("'Stanford'", "'Stanford,'")

MOST_REVIEWED_BUSINESSES_SQL = """
SELECT c.business_id, b.address, b.categories, c.n_reviews FROM
  (SELECT business_id, count(DISTINCT review_id)::BIGINT AS n_reviews FROM reviews GROUP BY business_id) c
JOIN (SELECT DISTINCT business_id, address, categories FROM businesses) b USING (business_id)
ORDER BY n_reviews DESC, business_id LIMIT 10
"""

LEAST_ACTIVE_REVIEWERS_SQL = f"""
SELECT c.user_id, {_NAME} AS name,
       100.0::DOUBLE * c.n / (SELECT count(DISTINCT review_id) FROM reviews)::DOUBLE AS pct_of_reviews FROM
  (SELECT user_id, count(DISTINCT review_id) AS n FROM reviews GROUP BY user_id) c
JOIN (SELECT DISTINCT user_id, name FROM reviewers) u USING (user_id)
ORDER BY c.n, c.user_id LIMIT 10
"""

BUSINESS_REVIEW_COUNTS_SQL = """
SELECT business_id, count(*)::BIGINT AS n_reviews, count(stars)::BIGINT AS n_rated,
       business_id IN (SELECT business_id FROM businesses) AS listed
FROM (SELECT DISTINCT review_id, business_id, stars FROM reviews) GROUP BY business_id
"""

REVIEWER_SHARES_SQL = """
SELECT c.user_id, u.name, c.n AS n_reviews,
       100.0::DOUBLE * c.n / (SELECT count(DISTINCT review_id) FROM reviews)::DOUBLE AS pct_of_reviews FROM
  (SELECT user_id, count(DISTINCT review_id)::BIGINT AS n FROM reviews GROUP BY user_id) c
LEFT JOIN (SELECT DISTINCT user_id, name FROM reviewers) u USING (user_id)
"""

REVIEW_DETAILS_SQL = """
SELECT r.review_id, r.user_id, r.business_id, r.stars, r.posted_at, b.address, b.categories, u.name
FROM (SELECT DISTINCT review_id, user_id, business_id, stars, posted_at FROM reviews) r
JOIN (SELECT DISTINCT business_id, address, categories FROM businesses) b USING (business_id)
JOIN (SELECT DISTINCT user_id, name FROM reviewers) u USING (user_id)
"""


# Star values counted one by one in the distribution report.
STAR_VALUES = (1.0, 2.0, 3.0, 4.0, 5.0)


def review_star_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reviewed business: reviews, how many gave each whole star value 1-5,
    how many are unrated, and the mean of the given stars.

    One aggregation with conditional counts (a fixed set of columns, no
    pivot discovery job), after review ids are made distinct."""
    r = read_table(spark, base_dir, "reviews", ["review_id", "business_id", "stars"]).distinct()
    counts = [F.count(F.when(F.col("stars") == v, 1)).alias(f"stars_{int(v)}") for v in STAR_VALUES]
    return r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), *counts,
        F.count(F.when(F.col("stars").isNull(), 1)).alias("n_unrated"),
        F.avg("stars").alias("mean_stars"))


REVIEW_STAR_DISTRIBUTION_SQL = """
SELECT business_id, count(*)::BIGINT AS n_reviews,
  count(*) FILTER (WHERE stars = 1)::BIGINT AS stars_1, count(*) FILTER (WHERE stars = 2)::BIGINT AS stars_2,
  count(*) FILTER (WHERE stars = 3)::BIGINT AS stars_3, count(*) FILTER (WHERE stars = 4)::BIGINT AS stars_4,
  count(*) FILTER (WHERE stars = 5)::BIGINT AS stars_5, count(*) FILTER (WHERE stars IS NULL)::BIGINT AS n_unrated,
  avg(stars) AS mean_stars
FROM (SELECT DISTINCT review_id, business_id, stars FROM reviews) GROUP BY business_id
"""

REVIEWER_BUSINESS_OVERLAP_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) review_id, user_id, business_id, stars FROM reviews)
SELECT user_id,
       coalesce(list(stars ORDER BY stars) FILTER (business_id = 'KcN5Lp9XRbodns7B9-Rurw' AND stars IS NOT NULL), [])
         AS stars_a,
       coalesce(list(stars ORDER BY stars) FILTER (business_id = 'zuxpf8KIM71XGdxtNs782Q' AND stars IS NOT NULL), [])
         AS stars_b
FROM r WHERE business_id IN ('KcN5Lp9XRbodns7B9-Rurw', 'zuxpf8KIM71XGdxtNs782Q')
GROUP BY user_id HAVING count(DISTINCT business_id) = 2
"""

BUSINESS_RATING_TREND_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) review_id, business_id, stars, posted_at FROM reviews),
m AS (SELECT business_id, date_trunc('month', posted_at)::DATE AS month, count(*)::BIGINT AS n_reviews,
             sum(stars) AS total, count(stars) AS rated FROM r GROUP BY ALL)
SELECT business_id, month, n_reviews, total / nullif(rated, 0) AS mean_stars,
       sum(total) OVER w / nullif(sum(rated) OVER w, 0) AS mean_to_date
FROM m WINDOW w AS (PARTITION BY business_id ORDER BY month)
"""
