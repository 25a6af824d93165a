"""Recommendation jobs over ``ratings``: the hash split, ALS predictions and
rank selection by held-out RMSE."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import ml
from weft.session import run_dir, write_table
from weft.sources.tables import read_table

# Factorisation ranks compared by the evaluation job, and the single-model rank.
DEFAULT_RANKS = (10, 16)
DEFAULT_RANK = 10


def _split(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    r = read_table(spark, base_dir, "ratings", ["user_id", "item_id", "rating", "rated_at"])
    return ml.hash_split(r, seed)


def ratings_split(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Repeatable 60/40 train/test label of every distinct (user, item) rating."""
    return _split(spark, base_dir, seed)


def _written_split(spark: SparkSession, out: str, base_dir: str) -> tuple[DataFrame, DataFrame]:
    split = write_table(_split(spark, base_dir), out + "/split")
    train = split.where(F.col("split") == "train").select("user_id", "item_id", "rating")
    test = split.where(F.col("split") == "test").select("user_id", "item_id", "rating")
    return train, test


def als_predictions(spark: SparkSession, base_dir: str, rank: int = DEFAULT_RANK) -> DataFrame:
    """Rank-10 ALS predictions for held-out pairs whose user and item were seen in training."""
    out = run_dir(spark, "als_predictions")
    train, test = _written_split(spark, out, base_dir)
    return write_table(ml.als_predict(train, test, rank), out + "/predictions")


def film_recommendations(spark: SparkSession, base_dir: str, k: int = 10, rank: int = DEFAULT_RANK) -> DataFrame:
    """The ``k`` films that each user has not rated and is predicted to like best, with their titles."""
    out = run_dir(spark, "film_recommendations")
    ratings = write_table(read_table(spark, base_dir, "ratings", ["user_id", "item_id", "rating"])
                          .dropDuplicates(["user_id", "item_id"]), out + "/ratings")
    films = read_table(spark, base_dir, "films", ["item_id", "title"]).dropDuplicates(["item_id"])
    best = ml.als_recommend(ratings, k, rank).join(films, "item_id", "left")
    return write_table(best.select("user_id", "position", "item_id", "title", "prediction"), out + "/best")


def similar_films(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` films most like each rated film by the tastes of those who rated both, with their titles."""
    ratings = read_table(spark, base_dir, "ratings", ["user_id", "item_id", "rating"])
    films = read_table(spark, base_dir, "films", ["item_id", "title"]).dropDuplicates(["item_id"])
    best = ml.similar_items(ratings.dropDuplicates(["user_id", "item_id"]), k)
    return (best.join(films.withColumnRenamed("item_id", "similar_id"), "similar_id", "left")
            .select("item_id", "position", "similar_id", "title", "similarity"))


def evaluate_recommender(spark: SparkSession, base_dir: str,
                         ranks: tuple[int, ...] = DEFAULT_RANKS) -> DataFrame:
    """Held-out RMSE of ALS per rank, and which rank is best (the smaller on a tie).

    The split is written once and shared by every fit; the fits run
    concurrently and each RMSE is one aggregate. The report row of the best
    rank is also written as text.
    """
    out = run_dir(spark, "evaluate_recommender")
    train, test = _written_split(spark, out, base_dir)

    def fit(rank: int) -> tuple[int, float]:
        pred = ml.als_predict(train, test, rank)
        return int(rank), float(ml.rmse(pred).first()["rmse"])

    # The fits are independent Spark jobs; submitting them from threads lets
    # the scheduler run them side by side, as CrossValidator's parallelism does.
    with ThreadPoolExecutor(max_workers=max(1, len(ranks))) as pool:
        rows = list(pool.map(fit, ranks))
    best = min(rows, key=lambda r: (r[1], r[0]))
    report = spark.createDataFrame([(r, e, r == best[0]) for r, e in rows],
                                   "rank int, rmse double, is_best boolean")
    table = write_table(report, out + "/report")
    table.where("is_best").select(F.format_string("best rank %d rmse %.6f", "rank", "rmse")) \
        .write.text(out + "/best")
    return table


RATINGS_SPLIT_SQL = """
SELECT user_id, item_id, rating, rated_at,
  CASE WHEN ('0x' || substr(md5('0:' || user_id || ':' || item_id), 1, 8))::UBIGINT % 10 < 6
       THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings)
"""


def _item_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(item_id, n_ratings, rating_sum)`` over distinct (user, item) ratings,
    combined map-side so a popular film adds no hot task."""
    r = read_table(spark, base_dir, "ratings", ["user_id", "item_id", "rating"])
    return (r.dropDuplicates(["user_id", "item_id"]).groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum")))


def film_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalogued film with its number of ratings and mean rating (null
    without ratings); ratings of films missing from the catalogue are left out."""
    films = read_table(spark, base_dir, "films", ["item_id", "title", "genres"])
    stats = _item_stats(spark, base_dir)
    return (films.join(stats, "item_id", "left")
            .select("item_id", "title", "genres",
                    F.coalesce(F.col("n_ratings"), F.lit(0)).alias("n_ratings"),
                    (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating")))


def genre_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre label (the ``|``-separated labels of a film, taken as written):
    films carrying it, their ratings and the mean rating (null without ratings).

    Ratings are reduced per film before the join, so the join sees one row
    per film and genre."""
    films = read_table(spark, base_dir, "films", ["item_id", "genres"])
    labels = films.select("item_id", F.explode(F.split("genres", r"\|")).alias("genre")).distinct()
    stats = _item_stats(spark, base_dir)
    per = labels.join(stats, "item_id", "left")
    return per.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
        (F.sum("rating_sum") / F.sum("n_ratings")).alias("mean_rating"))


FILM_RATING_SUMMARY_SQL = """
SELECT f.item_id, f.title, f.genres, coalesce(s.n, 0)::BIGINT AS n_ratings, s.total / s.n AS mean_rating
FROM films f LEFT JOIN (SELECT item_id, count(*) AS n, sum(rating) AS total
                        FROM (SELECT DISTINCT user_id, item_id, rating FROM ratings) GROUP BY item_id) s
  USING (item_id)
"""

GENRE_RATING_SUMMARY_SQL = """
WITH s AS (SELECT item_id, count(*) AS n, sum(rating) AS total
           FROM (SELECT DISTINCT user_id, item_id, rating FROM ratings) GROUP BY item_id),
g AS (SELECT DISTINCT item_id, unnest(string_split(genres, '|')) AS genre FROM films)
SELECT genre, count(*)::BIGINT AS n_films, coalesce(sum(s.n), 0)::BIGINT AS n_ratings,
       sum(s.total) / sum(s.n) AS mean_rating
FROM g LEFT JOIN s USING (item_id) GROUP BY genre
"""

SIMILAR_FILMS_SQL = """
WITH t AS (SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY user_id) AS taste
           FROM (SELECT DISTINCT user_id, item_id, rating FROM ratings)),
n AS (SELECT item_id, sqrt(sum(taste * taste)) AS norm FROM t GROUP BY item_id HAVING sum(taste * taste) > 0),
s AS (SELECT a.item_id, b.item_id AS similar_id, sum(a.taste * b.taste) AS dot
      FROM t a JOIN t b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY a.item_id, b.item_id),
c AS (SELECT s.item_id, similar_id, dot / (x.norm * y.norm) AS similarity
      FROM s JOIN n x ON x.item_id = s.item_id JOIN n y ON y.item_id = similar_id)
SELECT c.item_id, (row_number() OVER (PARTITION BY c.item_id ORDER BY round(similarity, 9) DESC, similar_id))::INT AS position,
       similar_id, title, similarity
FROM c LEFT JOIN films f ON f.item_id = similar_id QUALIFY position <= 10
"""
