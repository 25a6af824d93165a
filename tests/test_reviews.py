"""Review jobs on hand-made rows, and the distinct-count estimate's error."""

import datetime as dt
import random

from pyspark.sql import functions as F

from helpers import write_tables
from weft.plans import reviews
from weft.sources.tables import read_table

B = "business_id string, address string, categories string"
U = "user_id string, name string, joined_at timestamp"
R = "review_id string, user_id string, business_id string, stars double, posted_at timestamp"


def _base(spark, tmp_path):
    t = dt.datetime(2020, 1, 1)
    b = [("b1", "1 Elm StStanford, CA 94305", "List(Food)"), ("b1", "1 Elm StStanford, CA 94305", "List(Food)"),
         ("b2", "2 Stanford AveOakton, CA 1", "List()"), ("b3", None, None)]
    u = [("u1", "Ada Q.", t), ("u2", "Ada Q.", t), ("u3", "Bo R.", t), ("u3", "Bo R.", t), ("u4", "", t)]
    r = [("r1", "u1", "b1", 4.0, t), ("r1", "u1", "b1", 4.0, t), ("r2", "u2", "b1", 4.0, t),
         ("r3", "u3", "b2", 5.0, t), ("r4", "u4", "b1", None, t), ("r5", "u9", "b9", 1.0, t)]
    return write_tables(spark, str(tmp_path / "r"), {"businesses": (b, B), "reviewers": (u, U), "reviews": (r, R)})


def test_place_and_city(spark, tmp_path):
    base = _base(spark, tmp_path)
    place = sorted(tuple(r) for r in reviews.ratings_by_place(spark, base).collect())
    assert place == [("Ada Q", 4.0), ("Ada Q", 4.0), ("Bo R", 5.0)]
    city = sorted(tuple(r) for r in reviews.ratings_by_city(spark, base).collect())
    assert city == [("Ada Q", 4.0), ("Ada Q", 4.0)]


def test_rankings_and_shares(spark, tmp_path):
    base = _base(spark, tmp_path)
    top = [(r.business_id, r.n_reviews) for r in reviews.most_reviewed_businesses(spark, base, 2).collect()]
    assert sorted(top) == [("b1", 3), ("b2", 1)]
    least = {r.user_id: (r.name, r.pct_of_reviews) for r in reviews.least_active_reviewers(spark, base, 2).collect()}
    assert least == {"u1": ("Ada Q", 20.0), "u2": ("Ada Q", 20.0)}
    shares = reviews.reviewer_shares(spark, base)
    assert abs(shares.agg(F.sum("pct_of_reviews")).first()[0] - 100.0) < 1e-9
    counts = {r.business_id: (r.n_reviews, r.n_rated, r.listed)
              for r in reviews.business_review_counts(spark, base).collect()}
    assert counts == {"b1": (3, 2, True), "b2": (1, 1, True), "b9": (1, 1, False)}


def test_approx_distinct_within_bounds(spark, sf001):
    est = reviews.approx_distinct_reviewers_by_business(spark, sf001)
    exact = read_table(spark, sf001, "reviews").groupBy("business_id").agg(
        F.countDistinct("user_id").alias("n"))
    rows = est.join(exact, "business_id", "full").collect()
    assert all(r.n is not None and r.approx_reviewers is not None for r in rows)
    for r in rows:
        assert abs(r.approx_reviewers - r.n) <= (1 if r.n < 20 else 0.05 * r.n)


def test_busiest_period_counts_each_stretch_once(spark, tmp_path, capsys):
    """Made-up reviews at few distinct times, some before 1970; a frame that moves with each row would read a crowd anew for all."""
    pick, day = random.Random(3), dt.timedelta(days=1)
    zero = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"r{i}", "u", pick.choice("ab"), float(pick.randint(1, 5)), zero + pick.randint(-24, 24) * day / 2)
            for i in range(120)]
    found = reviews.busiest_review_period(spark, write_tables(spark, str(tmp_path), {"reviews": (rows, R)}), days=3)
    for r in found.withColumn("period_start", F.unix_micros("period_start")).collect():
        own = [(t, stars) for _, _, b, stars, t in rows if b == r.business_id]
        n, start = min((-sum(s <= t < s + 3 * day for t, _ in own), s) for s, _ in own)
        inside = [stars for t, stars in own if start <= t < start + 3 * day]
        assert (r.n_reviews, r.n_total, r.period_start) == (-n, len(own), (start - zero) // dt.timedelta(microseconds=1))
        assert abs(r.mean_stars - sum(inside) / len(inside)) < 1e-12
    found.explain()
    assert "currentrow" not in capsys.readouterr().out
