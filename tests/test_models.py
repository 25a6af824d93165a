"""Planted structure is recovered: clusters, SVD coordinates and ALS."""

import random

import numpy as np
from pyspark.sql import functions as F

from weft.operators import ml
from weft.plans.clustering import term_arrays


def test_disjoint_vocabularies_give_three_clusters(spark):
    rng = random.Random(3)
    groups = [["apple", "pear", "plum"], ["rain", "snow", "wind"], ["goal", "team", "match"]]
    rows = []
    for i in range(60):
        g = i % 3
        rows.append((i, " ".join(rng.choice(groups[g]) for _ in range(6))))
    msgs = spark.createDataFrame(rows, "msg_id bigint, text string")
    lex = spark.createDataFrame([("the", "stop", None)], "term string, kind string, valence double")
    vec = ml.tfidf_vectors(term_arrays(msgs, lex)).select("msg_id", "features")
    labels = {r.msg_id: r.cluster for r in ml.kmeans_labels(vec, 3).collect()}
    assert {labels[i] for i in range(60)} == {0, 1, 2}
    for i in range(60):
        assert labels[i] == labels[i % 3]
    assert [labels[0], labels[1], labels[2]] == [0, 1, 2]


def test_vectors_hold_the_weights_of_every_term(spark):
    rows = [(1, ["sun", "rain", "sun"]), (2, []), (3, ["rain"])]
    found = ml.tfidf_vectors(spark.createDataFrame(rows, "msg_id bigint, terms array<string>"))
    got = {r.msg_id: r.features.toArray() for r in found.collect()}
    rain, sun = np.log(4 / 3) + 1, 2 * (np.log(4 / 2) + 1)
    assert np.allclose(got[1], np.array([rain, sun]) / np.hypot(rain, sun))
    assert np.allclose(got[2], [0, 0])
    assert np.allclose(got[3], [1, 0])


def test_svd_matches_numpy(spark):
    rng = np.random.default_rng(5)
    a = rng.random((40, 6)) * (rng.random((40, 6)) > 0.4)
    from pyspark.ml.linalg import Vectors, VectorUDT
    from pyspark.sql.types import LongType, StructField, StructType
    schema = StructType([StructField("msg_id", LongType()), StructField("features", VectorUDT())])
    df = spark.createDataFrame([(i, Vectors.dense(a[i].tolist())) for i in range(40)], schema)
    got = {r.msg_id: (r.x, r.y) for r in ml.svd_coordinates(df).collect()}
    _, _, vt = np.linalg.svd(a, full_matrices=False)
    ref = a @ vt[:2].T
    ref *= np.where(ref.sum(axis=0) < 0, -1, 1)
    assert np.allclose(np.array([got[i] for i in range(40)]), ref, atol=1e-9)


def test_als_beats_the_mean_and_drops_cold_users(spark):
    rng = np.random.default_rng(11)
    u, v = rng.normal(size=(60, 2)), rng.normal(size=(40, 2))
    rows = [(i, j, float(np.clip(np.round((3 + u[i] @ v[j]) * 2) / 2, 0.5, 5.0)))
            for i in range(60) for j in range(40) if rng.random() < 0.6]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double") \
        .withColumn("rated_at", F.current_timestamp())
    split = ml.hash_split(ratings)
    train = split.where("split = 'train'").select("user_id", "item_id", "rating")
    test = split.where("split = 'test'").select("user_id", "item_id", "rating")
    test = test.unionByName(spark.createDataFrame([(999, 1, 3.0)], "user_id bigint, item_id bigint, rating double"))
    pred = ml.als_predict(train, test, rank=4, max_iter=15)
    assert pred.where("user_id = 999").count() == 0
    assert pred.where(F.isnan("prediction")).count() == 0
    mean = train.agg(F.avg("rating")).first()[0]
    base = pred.agg(F.sqrt(F.avg((F.col("rating") - mean) ** 2))).first()[0]
    assert ml.rmse(pred).first()["rmse"] < base


def test_split_is_disjoint_and_complete(spark):
    rows = [(i, j, 1.0) for i in range(30) for j in range(20)] + [(1, 1, 1.0)]
    r = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double") \
        .withColumn("rated_at", F.current_timestamp())
    s = ml.hash_split(r)
    assert s.count() == 600
    assert s.select("user_id", "item_id").distinct().count() == 600
    share = s.where("split = 'train'").count() / 600
    assert 0.5 < share < 0.7


def _feed_matrix(spark, base):
    """Dense message-by-term TF-IDF matrix built from the (SQL-checked) weights."""
    from weft.plans import messages
    w = messages.tfidf_weights(spark, base).toPandas()
    ids = sorted(r.msg_id for r in messages.load_messages(spark, base).select("msg_id").collect())
    terms = sorted(w.term.unique())
    ti = {t: i for i, t in enumerate(terms)}
    mi = {m: i for i, m in enumerate(ids)}
    a = np.zeros((len(ids), len(terms)))
    a[[mi[m] for m in w.msg_id], [ti[t] for t in w.term]] = w.weight
    return ids, a


def test_feed_clusters_are_a_lloyd_fixpoint(spark, data_root):
    import os
    from weft.plans import clustering
    base = os.path.join(data_root, "odd")
    ids, a = _feed_matrix(spark, base)
    got = {r.msg_id: r.cluster for r in clustering.cluster_all_messages(spark, base).collect()}
    lab = np.array([got[i] for i in ids])
    assert set(lab) == {0, 1, 2}
    means = np.stack([a[lab == c].mean(axis=0) for c in range(3)])
    d = ((a[:, None, :] - means[None]) ** 2).sum(-1)
    assert (d[np.arange(len(ids)), lab] <= d.min(axis=1) + 1e-9).all()
    firsts = [min(i for i, c in zip(ids, lab) if c == k) for k in range(3)]
    assert firsts == sorted(firsts)


def test_feed_projection_matches_numpy(spark, data_root):
    import os
    from weft.plans import clustering
    base = os.path.join(data_root, "odd")
    ids, a = _feed_matrix(spark, base)
    got = {r.msg_id: (r.x, r.y) for r in clustering.svd_projection(spark, base).collect()}
    _, _, vt = np.linalg.svd(a, full_matrices=False)
    ref = a @ vt[:2].T
    ref *= np.where(ref.sum(axis=0) < 0, -1, 1)
    assert np.allclose(np.array([got[i] for i in ids]), ref, rtol=1e-9, atol=1e-9)


def test_recommender_beats_the_mean_on_the_ratings_table(spark, sf001):
    from weft.plans import recommender
    split = recommender.ratings_split(spark, sf001)
    mean = split.where("split = 'train'").agg(F.avg("rating")).first()[0]
    pred = recommender.als_predictions(spark, sf001)
    baseline = pred.agg(F.sqrt(F.avg((F.col("rating") - mean) ** 2))).first()[0]
    assert pred.where(F.isnan("prediction")).count() == 0
    assert ml.rmse(pred).first()["rmse"] < baseline
    report = recommender.evaluate_recommender(spark, sf001).collect()
    assert sorted(r["rank"] for r in report) == [10, 16]
    assert sum(r.is_best for r in report) == 1
    best = min(report, key=lambda r: (r.rmse, r["rank"]))
    assert best.is_best


def test_recommended_films_are_new_and_liked(spark, sf001):
    from weft.plans import recommender
    from weft.sources.tables import read_table
    best = recommender.film_recommendations(spark, sf001)
    ratings = read_table(spark, sf001, "ratings").dropDuplicates(["user_id", "item_id"])
    assert best.join(ratings, ["user_id", "item_id"], "left_semi").isEmpty()
    for user in best.groupBy("user_id").agg(F.sort_array(F.collect_list("position")).alias("p"),
                                            F.count_distinct("item_id").alias("n")).collect():
        assert user.p == list(range(1, 11)) and user.n == 10
    means = ratings.groupBy("item_id").agg(F.avg("rating").alias("mean"))
    assert best.join(means, "item_id").agg(F.avg("mean")).first()[0] > ratings.agg(F.avg("rating")).first()[0]


def _assert_clustered(spark, rows, texts, lexicon):
    """Every message is nearest its own cluster's mean, and the coordinates are NumPy's."""
    from weft.plans.clustering import term_arrays
    found = {r.msg_id: r for r in rows}
    vectors = ml.tfidf_vectors(term_arrays(texts, lexicon)).select("msg_id", "features").collect()
    a = np.stack([v.features.toArray() for v in vectors])
    assert sorted(found) == sorted(v.msg_id for v in vectors)
    labels = np.array([found[v.msg_id].cluster for v in vectors])
    means = np.stack([a[labels == c].mean(axis=0) for c in range(3)])
    far = ((a[:, None, :] - means[None]) ** 2).sum(-1)
    assert (far[np.arange(len(a)), labels] <= far.min(axis=1) + 1e-9).all()
    _, _, vt = np.linalg.svd(a, full_matrices=False)
    want = a @ vt[:2].T
    want *= np.where(want.sum(axis=0) < 0, -1, 1)
    assert np.allclose([(found[v.msg_id].x, found[v.msg_id].y) for v in vectors], want, atol=1e-6)


def test_stream_clusters_match_numpy(spark, sf001):
    from weft.plans import messages
    from weft.streaming import jobs
    lexicon = messages.lexicon_table(spark, sf001)
    texts = messages.load_messages(spark, sf001).select("msg_id", "text")
    first = jobs.first_messages(spark, sf001).select("msg_id", "text")
    _assert_clustered(spark, jobs.cluster_messages(spark, sf001).collect(), first, lexicon)
    rounds = jobs.recluster_stream(spark, sf001).persist()
    members = jobs.cumulative_snapshots(spark, sf001).persist()
    last = members.where("round = 3").select("msg_id")
    _assert_clustered(spark, rounds.where("round = 3").collect(), texts.join(last, "msg_id", "left_semi"), lexicon)
