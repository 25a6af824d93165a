"""Model operators: the repeatable ratings split, ALS, TF-IDF vectors,
k-means and the truncated SVD projection, all on Spark ML / MLlib."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from weft.operators.ordering import number_rows
from weft.session import run_dir, write_table

INT_MAX = 2**31 - 1


def hash_split(ratings: DataFrame, seed: int = 0, train_buckets: int = 6) -> DataFrame:
    """Distinct ``(user_id, item_id)`` rows with ``split`` = train/test.

    Bucket: the first 8 hex digits of MD5(``seed:user:item``) modulo 10, so
    the split is the same on every run and partitioning.
    """
    key = F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"),
                      F.col("item_id").cast("string"))
    bucket = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") % 10
    return (ratings.dropDuplicates(["user_id", "item_id"])
            .select("user_id", "item_id", "rating", "rated_at",
                    F.when(bucket < train_buckets, "train").otherwise("test").alias("split")))


def _dense_ids(ids: DataFrame, col: str) -> DataFrame:
    """``(col, _idx)``: consecutive int indexes for ids outside the int range ALS needs."""
    return number_rows(ids.select(col).distinct(), [col], "_idx").withColumn(
        "_idx", (F.col("_idx") - 1).cast("int"))


def _with_int_ids(ratings: DataFrame, *others: DataFrame) -> list[DataFrame]:
    """The frames with ``_u`` and ``_i``, int forms of the users and items in ``ratings``.

    Ids outside the int range are mapped to dense indexes; rows of ``others``
    whose user or item has none are dropped then.
    """
    bounds = ratings.agg(F.min("user_id"), F.max("user_id"), F.min("item_id"), F.max("item_id")).first()
    if all(v is None or 0 <= v <= INT_MAX for v in bounds):
        return [df.withColumn("_u", F.col("user_id").cast("int")).withColumn("_i", F.col("item_id").cast("int"))
                for df in (ratings, *others)]
    users = _dense_ids(ratings, "user_id").withColumnRenamed("_idx", "_u")
    items = _dense_ids(ratings, "item_id").withColumnRenamed("_idx", "_i")
    return [df.join(users, "user_id").join(items, "item_id") for df in (ratings, *others)]


def _als(rank: int, max_iter: int, reg: float, seed: int) -> ALS:
    return ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="_u", itemCol="_i",
               ratingCol="rating", implicitPrefs=False, nonnegative=False, coldStartStrategy="drop")


def als_predict(train: DataFrame, test: DataFrame, rank: int, max_iter: int = 20,
                reg: float = 0.1, seed: int = 10) -> DataFrame:
    """Fit explicit ALS on ``train`` and score ``test``.

    Spark's ALS scales the regularisation by each user's and item's rating
    count and factors may be negative. Test pairs whose user or item has no
    train rating are dropped, never scored NaN. Ids outside the int range
    are mapped to dense indexes first.
    """
    train, test = _with_int_ids(train, test)
    return _als(rank, max_iter, reg, seed).fit(train).transform(test).select(
        "user_id", "item_id", "rating", F.col("prediction").cast("double").alias("prediction"))


def als_recommend(ratings: DataFrame, k: int, rank: int, max_iter: int = 20,
                  reg: float = 0.1, seed: int = 10) -> DataFrame:
    """``(user_id, position, item_id, prediction)``: each user's ``k`` best items not rated yet.

    ``ratings`` has each (user, item) once. A user with n ratings needs the
    best n + k items to be sure of k new ones. Users are asked for in groups
    by the power of two above that, so that one user with many ratings does
    not lengthen everyone's list.
    """
    (ratings,) = _with_int_ids(ratings)
    model = _als(rank, max_iter, reg, seed).fit(ratings)
    depth = F.ceil(F.log2(F.count(F.lit(1)) + k + 1)).cast("int")
    users = ratings.groupBy("_u", "user_id").agg(depth.alias("depth")).persist()
    found = None
    for (d,) in users.select("depth").distinct().orderBy("depth").collect():  # 30 at most
        best = model.recommendForUserSubset(users.where(F.col("depth") == d), 2 ** d)
        best = best.select("_u", F.explode("recommendations").alias("r")).select("_u", "r._i", "r.rating")
        found = best if found is None else found.unionByName(best)
    if found is None:
        return ratings.sparkSession.createDataFrame(
            [], "user_id bigint, position int, item_id bigint, prediction double")
    new = found.join(ratings.select("_u", "_i"), ["_u", "_i"], "left_anti").withColumnRenamed("rating", "prediction")
    items = ratings.select("_i", "item_id").distinct()
    order = Window.partitionBy("user_id").orderBy(F.desc("prediction"), "item_id")
    return (new.join(items, "_i").join(users.select("_u", "user_id"), "_u")
            .withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .select("user_id", "position", "item_id", F.col("prediction").cast("double").alias("prediction")))


def similar_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, position, similar_id, similarity)``: the ``k`` items whose raters' tastes agree most.

    ``ratings`` has each (user, item) once. A user's taste for an item is the
    rating less the user's mean; similarity is the cosine of two items' tastes,
    over the users who rated both. Products are summed map-side, so only one
    row per pair of items and task is shuffled. Items that everyone finds
    average have no direction and are left out.
    """
    means = ratings.groupBy("user_id").agg(F.avg("rating").alias("mean"))
    tastes = ratings.join(means, "user_id").select("user_id", "item_id", (F.col("rating") - F.col("mean")).alias("taste"))
    norms = tastes.groupBy("item_id").agg(F.sqrt(F.sum(F.col("taste") ** 2)).alias("norm")).where("norm > 0")
    tastes = write_table(tastes.join(norms, "item_id").select("user_id", "item_id", (F.col("taste") / F.col("norm")).alias("taste")),
                         run_dir(ratings.sparkSession, "tastes"))
    other = tastes.select("user_id", F.col("item_id").alias("similar_id"), F.col("taste").alias("other"))
    pairs = (tastes.join(other, "user_id").where(F.col("item_id") < F.col("similar_id"))
             .groupBy("item_id", "similar_id").agg(F.sum(F.col("taste") * F.col("other")).alias("s"))
             .withColumn("similarity", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "s"))))
    both = F.explode(F.array(F.struct("item_id", "similar_id", "similarity"),
                             F.struct(F.col("similar_id").alias("item_id"), F.col("item_id").alias("similar_id"),
                                      "similarity")))
    order = Window.partitionBy("item_id").orderBy(F.desc(F.round("similarity", 9)), "similar_id")
    return (pairs.select(both.alias("p")).select("p.*").withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= k).select("item_id", "position", "similar_id", "similarity"))


def rmse(pred: DataFrame) -> DataFrame:
    return pred.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("rmse"))


VECTORS = StructType([StructField("msg_id", LongType()), StructField("features", VectorUDT())])


def tfidf_vectors(terms: DataFrame, path: str | None = None) -> DataFrame:
    """``(msg_id, features)``: smoothed, L2-normalised TF-IDF as sparse vectors, written under ``path``.

    ``terms`` has ``msg_id`` and its ``terms``, repeats included. A term's
    weight is its count times ``ln((1 + N) / (1 + df)) + 1``, with N counting
    messages without terms too; those are the zero vector. Terms are numbered
    and weighted by joins, so the vocabulary stays a table and never passes
    through Spark's driver.
    """
    spark = terms.sparkSession
    path = path or run_dir(spark, "tfidf_vectors")
    counts = write_table(terms.select("msg_id", F.explode_outer("terms").alias("term"))
                         .groupBy("msg_id", "term").agg(F.count(F.lit(1)).alias("n")), f"{path}-counts")
    vocabulary = number_rows(counts.where(F.col("term").isNotNull()).groupBy("term")
                             .agg(F.count(F.lit(1)).alias("df")), ["term"], "place")
    n_docs = terms.agg(F.count(F.lit(1))).scalar()
    weight = F.col("n") * (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1.0)
    cell = F.struct((F.col("place") - 1).cast("int").alias("at"), weight.alias("w"))
    rows = (counts.join(vocabulary, "term", "left").groupBy("msg_id")
            .agg(F.sort_array(F.collect_list(F.when(F.col("place").isNotNull(), cell))).alias("cells")))
    norm = F.sqrt(F.aggregate("cells", F.lit(0.0), lambda total, c: total + c["w"] * c["w"]))
    # The stored form of a sparse vector; read back below as the vectors that the fits expect.
    features = F.struct(F.lit(0).cast("tinyint").alias("type"),
                        F.lit(vocabulary.count()).cast("int").alias("size"),
                        F.col("cells.at").alias("indices"),
                        F.transform("cells", lambda c: c["w"] / F.col("norm")).alias("values"))
    write_table(rows.withColumn("norm", norm).select("msg_id", features.alias("features")), path)
    return spark.read.schema(VECTORS).parquet(path)


def kmeans_labels(vectors: DataFrame, k: int = 3, max_iter: int = 100, seed: int = 1) -> DataFrame:
    """``(msg_id, cluster)``: k-means labels numbered 0..k-1 by each cluster's smallest msg_id.

    The fit runs to convergence (tolerance 0) within ``max_iter`` Lloyd
    steps, so each message ends closest to its own cluster's mean.
    """
    km = KMeans(k=k, maxIter=max_iter, seed=seed, tol=0.0, featuresCol="features",
                predictionCol="_c", initMode="k-means||", initSteps=5)
    labelled = km.fit(vectors).transform(vectors).select("msg_id", "_c")
    order = labelled.groupBy("_c").agg(F.min("msg_id").alias("_first"))
    # At most k rows: one per cluster.
    order = order.select("_c", (F.rank().over(Window.orderBy("_first")) - 1)
                         .cast("int").alias("cluster"))
    return labelled.join(F.broadcast(order), "_c").select("msg_id", "cluster")


def _matrix_from_frame(rows: DataFrame):
    """An MLlib ``IndexedRowMatrix`` over an ``(index, vector)`` DataFrame.

    The public constructor takes a Python RDD, which would pickle every row
    through a Python worker on each pass of the solver; building it from the
    DataFrame (the same JVM call the constructor ends in) keeps the rows in
    the JVM.
    """
    from pyspark.mllib.common import callMLlibFunc
    from pyspark.mllib.linalg.distributed import IndexedRowMatrix

    return IndexedRowMatrix(callMLlibFunc("createIndexedRowMatrix", rows, 0, 0))


def _frame_from_matrix(matrix) -> DataFrame:
    """The ``(index, vector)`` rows of an ``IndexedRowMatrix`` as a DataFrame,
    without the Python RDD that its ``rows`` property builds."""
    from pyspark.mllib.common import callMLlibFunc

    return callMLlibFunc("getIndexedRows", matrix._java_matrix_wrapper._java_model)


def svd_coordinates(vectors: DataFrame, k: int = 2) -> DataFrame:
    """``(msg_id, x, y)``: projections on the top two right singular vectors of
    the (uncentred) message-by-term matrix, each signed so its coordinates
    sum to a positive number.

    Pass cached vectors: the basis comes from MLlib's ``computeSVD``
    (distributed Gramian-vector products, one pass over the rows per
    iteration); ``multiply`` then forms
    ``U * Sigma = A * V`` row by row on the executors. The rows go to the
    matrix and come back as DataFrames, so no row passes through Python.
    """
    from pyspark.ml.functions import vector_to_array
    from pyspark.mllib.util import MLUtils

    rows = MLUtils.convertVectorColumnsFromML(
        vectors.select(F.col("msg_id").alias("index"), F.col("features").alias("vector")), "vector")
    irm = _matrix_from_frame(rows)
    if irm.numCols() < k:
        raise ValueError("need at least %d distinct terms" % k)
    basis = irm.computeSVD(k, computeU=False, rCond=1e-12).V
    coords = MLUtils.convertVectorColumnsToML(_frame_from_matrix(irm.multiply(basis)), "vector")
    arr = vector_to_array(F.col("vector"))
    df = coords.select(F.col("index").alias("msg_id"), arr[0].alias("x"),
                       F.coalesce(F.get(arr, F.lit(1)), F.lit(0.0)).alias("y"))  # none if all texts are alike
    signs = df.agg(F.sum("x").alias("sx"), F.sum("y").alias("sy"))
    sx = F.when(signs.select("sx").scalar() < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    sy = F.when(signs.select("sy").scalar() < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    return df.select("msg_id", (F.col("x") * sx).alias("x"), (F.col("y") * sy).alias("y"))
