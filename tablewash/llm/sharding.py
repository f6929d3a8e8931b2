"""Uniform random shuffle of rows into shards of exact sizes.

How many rows each partition sends to each shard is drawn first, from the law that a
uniform permutation of all rows follows (a matrix of hypergeometric counts with given row
and column sums). Each partition then permutes its rows and deals them out by those counts,
and each shard permutes what it got. Only the counts, one row per partition, pass through
the driver.
"""

from __future__ import annotations

import random
from math import exp, lgamma

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.workspace import shared_root

BLOCK_ROWS = 100_000  # rows of a shard that one task puts in order, on average


def draw_hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` taken without replacement from ``good + bad`` are good.

    Inverts the distribution outwards from its most likely value, so it takes time in
    proportion to the spread and works for any size.
    """
    low, high = max(0, draws - bad), min(good, draws)
    log_choose = lambda n, k: lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)
    middle = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    chance = exp(log_choose(good, middle) + log_choose(bad, draws - middle) - log_choose(good + bad, draws))
    down, up, p_down, p_up = middle, middle, chance, chance
    left = rng.random() - chance
    while left > 0 and (down > low or up < high):
        if down > low:
            p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
    return middle


def communication_matrix(row_sums: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard; shard totals are at most one apart."""
    rng, total = random.Random(seed), sum(row_sums)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in row_sums:
        sent, rest = [], sum(room)
        for s in range(shards):
            rest -= room[s]
            sent.append(draw_hypergeometric(rng, room[s], rest, rows - sum(sent)))
        room = [a - b for a, b in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 8, key: str = "doc_id", seed: int = 7) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in the shard, from 0 without gaps).

    Every order of the rows is as likely as any other, and the shards' row counts differ by
    at most one. ``key`` only feeds the random order; it may repeat or be null, as rows are
    dealt one by one. Columns of these two names are replaced, all others stay; an empty
    table gives an empty one. Pass only the columns that should travel.
    """
    spark = rows.sparkSession
    shared_root(spark)
    rows = rows.drop("shard", "slot")
    own = "_".join(["place", *rows.columns])  # a name that no column has
    by = lambda salt: F.xxhash64(F.lit(seed + salt), F.col(key), F.col(own))  # the row's place tells repeated keys apart
    # The id holds the partition and, below 33 bits, the place there after the local permutation.
    # The checkpoint fixes both: a lost executor must not deal rows out anew.
    dealt = rows.withColumn(own, F.monotonically_increasing_id()).sortWithinPartitions(by(0), own).withColumn(own, F.monotonically_increasing_id()).checkpoint()
    part, place = F.shiftright(own, 33), F.col(own).bitwiseAND((1 << 33) - 1)
    counts = sorted((r.part, r.n) for r in dealt.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect())
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    ends = [(p, [sum(sent[: s + 1]) for s in range(shards)]) for (p, _), sent in zip(counts, matrix)]
    bounds = spark.createDataFrame(ends, f"{own}_part long, {own}_ends array<long>")
    sent = dealt.join(F.broadcast(bounds), part == F.col(f"{own}_part")).withColumn(
        "shard", F.size(F.filter(f"{own}_ends", lambda end: end <= place))
    )
    # Within a shard: blocks by random key, each put in order by one task, one after the other.
    blocks = max(1, sum(n for _, n in counts) // shards // BLOCK_ROWS)
    sent = sent.withColumn(f"{own}_block", F.pmod(by(1), F.lit(blocks)))
    group = ["shard", f"{own}_block"]
    sizes = sent.groupBy(*group).agg(F.count("*").alias(f"{own}_size"))
    ahead = Window.partitionBy("shard").orderBy(f"{own}_block").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*group, F.coalesce(F.sum(f"{own}_size").over(ahead), F.lit(0)).alias(f"{own}_before"))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(by(2), own))
    ranked = sent.withColumn(f"{own}_rank", rank).join(before, group)
    return ranked.select(*rows.columns, "shard", (F.col(f"{own}_before") + F.col(f"{own}_rank") - 1).alias("slot"))
