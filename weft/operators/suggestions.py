"""People you may know: the users who share the most friends with each user.

Two friends of one person share that person, so walking from a person to all
pairs of their friends finds every candidate. These pairs are far more than the
friendships, so they never leave the task that counts them: users are dealt into
blocks, each task compares the friend lists of two blocks, and only the best
candidates of each user go on. For the few people with the most friends, the
hubs, even counting would take the square of their friends. They are not walked:
every user gets a signature instead, one bit for each hub that is a friend, and
the hubs two users share are the common bits.

Users who share hubs alone are found by signature. For every combination of
hubs the users who have all of them are listed by id, as far as needed; the best
candidates of a signature stand at the front of the lists of its combinations.
Users with one signature share that search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.operators.graph import friend_sets
from weft.session import write_table

#: Users that are hubs; the combinations of so many are still few.
HUBS = 10
#: Blocks of users; there are more once a block would hold over ``BLOCK_LINKS`` list entries.
BLOCKS = 12
BLOCK_LINKS = 6_000_000
#: Pairs of users that a task counts at a time.
PAIRS = 4_000_000


def hub_signatures(links: DataFrame, n_hubs: int = HUBS) -> tuple[list[int], DataFrame]:
    """The ``n_hubs`` users with the most friends, and ``(user_id, hubs)`` of their friends."""
    top = links.groupBy("friend_id").count().orderBy(F.desc("count"), "friend_id").limit(n_hubs)
    hubs = sorted(r["friend_id"] for r in top.collect())
    bit = F.lit(0).cast("bigint")
    for i, hub in enumerate(hubs):
        bit = F.when(F.col("friend_id") == hub, F.lit(1 << i)).otherwise(bit)
    return hubs, links.where(F.col("friend_id").isin(hubs)).groupBy("user_id").agg(F.sum(bit).alias("hubs"))


class _Lists:
    """The friend lists of one block: ``users`` ascending, and an entry ``(row, friend)`` for each friend."""

    def __init__(self, table: pa.Table, hubs: list[int]):
        table = table.select(["user_id", "friends"]).sort_by("user_id")
        self.users = table["user_id"].to_numpy()
        self.row = np.repeat(np.arange(len(self.users)), pc.list_value_length(table["friends"]).to_numpy())
        self.friend = pc.list_flatten(table["friends"]).to_numpy()
        self.hubs = np.zeros(len(self.users), np.int64)
        for i, hub in enumerate(hubs):
            self.hubs[self.row[self.friend == hub]] |= 1 << i


def _positions(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``values`` stand in the ascending ``among``, and whether they do."""
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return at, among[at] == values


def _best_of_block(mine: _Lists, others: _Lists, hubs: list[int], k: int) -> list[pa.Table]:
    """The ``k`` best candidates among ``others`` for each user of ``mine``, by friends in common."""
    entries = np.flatnonzero(~np.isin(others.friend, hubs))
    entries = entries[np.argsort(others.friend[entries], kind="stable")]
    if not len(entries) or not len(mine.users):
        return []
    people, start, size = np.unique(others.friend[entries], return_index=True, return_counts=True)
    knows, width = others.row[entries], len(others.users)
    at, shared = _positions(mine.friend, people)
    start, size = start[at], np.where(shared, size[at], 0)

    # Friends and the user are no candidates.
    at, here = _positions(mine.friend, others.users)
    self_at, self_here = _positions(mine.users, others.users)
    barred = np.sort(np.concatenate([(mine.row * width + at)[here],
                                     (np.arange(len(mine.users)) * width + self_at)[self_here]]))

    ends = np.searchsorted(mine.row, np.arange(len(mine.users)), side="right")
    pairs_before = np.concatenate([[0], np.cumsum(size)])
    done, found = 0, []
    while done < len(mine.users):
        first = ends[done - 1] if done else 0
        upto = max(done + 1, np.searchsorted(pairs_before[ends], pairs_before[first] + PAIRS, side="right"))
        part = slice(first, ends[upto - 1])
        n_pairs = pairs_before[part.stop] - pairs_before[first]
        shift = start[part] - (pairs_before[part] - pairs_before[first])
        pair = np.repeat(mine.row[part] * width, size[part]) + knows[np.repeat(shift, size[part]) + np.arange(n_pairs)]
        pair, n = np.unique(pair, return_counts=True)
        no = barred[slice(*np.searchsorted(barred, [done * width, upto * width]))]
        done = upto
        if not len(pair):
            continue
        at, hit = _positions(no, pair)
        free = np.ones(len(pair), bool)
        free[at[hit]] = False
        user, other = np.divmod(pair[free], width)
        n = n[free] + np.bitwise_count(mine.hubs[user] & others.hubs[other])
        order = np.lexsort((-n, user))  # stable, so smaller ids stay first
        rank = np.arange(len(order)) - np.searchsorted(user, user)
        order = order[rank < k]
        found.append(pa.table({"user_id": mine.users[user[order]], "friend_id": others.users[other[order]],
                               "n_common": n[order].astype(np.int64)}))
    return found


def _compare_blocks(table: pa.Table, hubs: list[int], k: int) -> pa.Table:
    low, high = (_Lists(table.filter(pc.equal(table["block"], table[side][0])), hubs) for side in ("low", "high"))
    found = _best_of_block(low, high, hubs, k)
    if table["low"][0] != table["high"][0]:
        found += _best_of_block(high, low, hubs, k)
    none = pa.schema([(name, pa.int64()) for name in ("user_id", "friend_id", "n_common")]).empty_table()
    return pa.concat_tables([none, *found])


def _by_people(links: DataFrame, hubs: list[int], k: int) -> DataFrame:
    """``(user_id, friend_id, n_common)``: each user's ``k`` best candidates of those who share a friend that is no hub.

    Every list goes to one task for each block, so the rows shuffled grow with
    the friendships and not with the pairs of users who share a friend.
    """
    n_blocks = max(BLOCKS, -(-links.count() // BLOCK_LINKS))
    lists = (friend_sets(links).withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(n_blocks)))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1).cast("bigint")))))
    best = Window.partitionBy("user_id").orderBy(F.desc("n_common"), "friend_id")
    return (lists.select("user_id", "friends", "block", F.least("block", "other").alias("low"),
                         F.greatest("block", "other").alias("high"))
            .groupBy("low", "high").applyInArrow(lambda table: _compare_blocks(table, hubs, k),
                                                 "user_id bigint, friend_id bigint, n_common bigint")
            .withColumn("n", F.row_number().over(best)).where(F.col("n") <= k).drop("n"))


def _by_hubs(signatures: DataFrame, combinations: DataFrame, depth: int) -> DataFrame:
    """``(hubs, friend_id, n_common)``: the ``depth`` users who share the most hubs with each signature."""
    first = Window.partitionBy("some").orderBy("friend_id")
    members = (signatures.withColumnRenamed("user_id", "friend_id").join(combinations, "hubs")
               .select("some", "friend_id").withColumn("n", F.row_number().over(first)).where(F.col("n") <= depth))
    best = Window.partitionBy("hubs").orderBy(F.desc("n_common"), "friend_id")
    return (combinations.join(members.drop("n"), "some").groupBy("hubs", "friend_id")
            .agg(F.max(F.bit_count("some")).cast("bigint").alias("n_common"))
            .withColumn("n", F.row_number().over(best)).where(F.col("n") <= depth).drop("n"))


def suggested_friends(links: DataFrame, path: str, k: int = 10, n_hubs: int = HUBS) -> DataFrame:
    """``(user_id, position, friend_id, n_common)``: each user's ``k`` best candidates.

    ``links`` has both directions of every friendship once. Candidates share at
    least one friend with the user and are not linked to them; more common
    friends rank first, then smaller ids. Tables are written under ``path``.
    """
    hubs, signatures = hub_signatures(links, n_hubs)
    signatures = write_table(signatures, f"{path}/signatures")
    near = write_table(_by_people(links, hubs, k), f"{path}/by_people")
    every = F.sequence(F.lit(1), F.lit(max(1, (1 << len(hubs)) - 1)))
    combinations = write_table(signatures.select("hubs").distinct().select("hubs", F.explode(F.filter(
        every, lambda some: some.bitwiseAND(F.col("hubs")) == some)).alias("some")), f"{path}/combinations")

    found, waiting, depth = near, signatures, 4 * k
    while not waiting.isEmpty():
        # Friends are no candidates, so a user may need a longer list than others of the signature.
        lists = write_table(_by_hubs(signatures, combinations, depth), f"{path}/by_hubs-{depth}")
        new = write_table(waiting.join(lists, "hubs").where("user_id <> friend_id")
                          .join(links, ["user_id", "friend_id"], "left_anti"), f"{path}/candidates-{depth}")
        cut = lists.groupBy("hubs").count().where(F.col("count") == depth).select("hubs")
        enough = new.groupBy("user_id").count().where(F.col("count") >= k).select("user_id")
        found = found.unionByName(new.select("user_id", "friend_id", "n_common"))
        waiting = write_table(waiting.join(cut, "hubs", "left_semi").join(enough, "user_id", "left_anti"),
                              f"{path}/waiting-{depth}")
        depth *= 8
    order = Window.partitionBy("user_id").orderBy(F.desc("n_common"), "friend_id")
    return (found.groupBy("user_id", "friend_id").agg(F.max("n_common").alias("n_common"))
            .withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .select("user_id", "position", "friend_id", "n_common"))
