"""Birth-date parsing, current-profile choice and ages on hand-made profiles."""

import datetime as dt

from helpers import joined_rows, write_tables
from weft.plans import profiles

PROFILES = "user_id bigint, dob string, updated_at timestamp"
FL = "user_id bigint, friends string"


def _base(spark, tmp_path):
    t = dt.datetime(2020, 1, 1)
    later = dt.datetime(2021, 1, 1)
    rows = [(1, "1/1/1990", t), (2, "12/31/1995", t), (3, " 2/29/1996", later), (3, "1/1/1980", t),
            (4, "2/29/1996", t), (8, "2/30/1987", t), (9, "1990-04-02", t),
            (10, "13/32/1990", t), (10, "3/3/1993", t), (11, "4/4/1994", t), (11, None, later)]
    friends = [(1, "2,3,4"), (2, "1,3,4"), (3, "1,2"), (4, "1,2,5"), (5, "4"), (7, "5")]
    return write_tables(spark, str(tmp_path / "p"), {"profiles": (rows, PROFILES),
                                                     "friend_lists": (friends, FL)})


def test_current_profile_and_dates(spark, tmp_path):
    base = _base(spark, tmp_path)
    cur = {r.user_id: r.dob for r in profiles.parse_profiles(spark, base).collect()}
    assert cur[3] == dt.date(1996, 2, 29)
    assert cur[8] is None and cur[9] is None
    assert cur[10] == dt.date(1993, 3, 3)
    assert cur[11] is None  # the latest row has no date, even though an older one had
    bad = {r.user_id for r in profiles.invalid_birth_dates(spark, base).collect()}
    assert bad == {8, 9, 11}


def test_ages_leap_day(spark, tmp_path):
    base = _base(spark, tmp_path)
    ages = {r.user_id: r.age for r in profiles.user_ages(spark, base, dt.date(2022, 2, 28)).collect()}
    assert ages[1] == 32 and ages[2] == 26 and ages[3] == 25 and ages[4] == 25
    ages = {r.user_id: r.age for r in profiles.user_ages(spark, base, dt.date(2022, 3, 1)).collect()}
    assert ages[3] == 26


def test_friend_ages_and_birthdays(spark, tmp_path):
    base = _base(spark, tmp_path)
    young = {r.user_id: r.min_age for r in
             profiles.youngest_friend_age(spark, base, dt.date(2022, 2, 28)).collect()}
    assert young == {1: 25, 2: 25, 3: 26, 4: 26, 5: 25, 7: None}
    rows = profiles.mutual_friend_birthdays(spark, base, pairs=[(2, 1), (1, 3), (3, 4)])
    got = {(r.user_a, r.user_b): (list(r.dobs), r.n_after) for r in rows.collect()}
    assert got == {(1, 2): ([dt.date(1996, 2, 29), dt.date(1996, 2, 29)], 2),
                   (1, 3): ([dt.date(1995, 12, 31)], 0)}


def test_birthdays_of_all_pairs(spark, tmp_path):
    """Odd lists: null or empty, repeated ids and users, and friendships that one side lists."""
    t = dt.datetime(2020, 1, 1)
    dates = [(1, "1/1/1990", t), (2, "1/1/1990", t), (3, "5/6/1997", t), (4, None, t)]
    friends = [(1, "2,3,3,x"), (1, "4"), (2, "1,3,4"), (3, "4,1,2"), (4, None), (5, ""), (6, "1,2"), (2, "1")]
    base = write_tables(spark, str(tmp_path / "p"), {"profiles": (dates, PROFILES), "friend_lists": (friends, FL)})
    got = {(r.user_a, r.user_b): ([d.year for d in r.dobs], r.n_after)
           for r in profiles.mutual_friend_birthdays_all_pairs(spark, base).collect()}
    assert got == {(1, 2): ([1997], 1), (1, 3): ([1990], 0), (1, 4): ([], 0), (1, 6): ([1990], 0), (2, 3): ([1990], 0),
                   (2, 4): ([], 0), (2, 6): ([1990], 0), (3, 4): ([], 0)}


def test_birthdays_look_for_common_friends_once(spark, tmp_path, monkeypatch):
    """20 users who all know each other are 1140 triangles; no join makes more rows."""
    friends = [(u, ",".join(map(str, range(20)))) for u in range(20)]
    dates = [(1, "1/1/1990", dt.datetime(2020, 1, 1))]
    base = write_tables(spark, str(tmp_path / "p"), {"profiles": (dates, PROFILES), "friend_lists": (friends, FL)})
    monkeypatch.setattr(profiles, "write_table", lambda df, path: df)  # one plan for the whole job
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan holds the counts of its joins
    try:
        found = profiles.mutual_friend_birthdays_all_pairs(spark, base)
        assert sum(len(r.dobs) for r in found.collect()) == 171
        assert joined_rows(found) == 1140
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
