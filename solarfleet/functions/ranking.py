"""Skew-safe ranking helpers.

A group key such as a fleet-wide project may hold a large share of all rows. These
helpers never put a whole group in one task: top-k is found per salted sub-group first
and then among the few survivors, and ordinals are computed from a range-partitioned
global sort with per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarfleet.session import checkpoint_dir

DEFAULT_SALT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank",
                    salt_buckets: int = DEFAULT_SALT_BUCKETS, salt_key: Column | None = None) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (which must be a total order within the group).

    Each group is split into ``salt_buckets`` sub-groups by a hash; the top k of every
    sub-group are kept, and the final ranking runs over at most ``k * salt_buckets``
    rows per group. The result equals a plain ``row_number`` over the whole group.
    """
    key = salt_key if salt_key is not None else F.struct(*[F.col(c) for c in df.columns])
    salt = F.pmod(F.xxhash64(key), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= k)


def ordinal_within_group(df: DataFrame, group: list[str], order: list[str], out_col: str = "ordinal",
                         checkpoint: bool = True) -> DataFrame:
    """1-based position of each row within its group by ``order`` (a total order), skew-safe.

    The rows are sorted globally by ``group + order``; range partitioning balances a hot
    group across many tasks. Within a partition, rows of one group are contiguous, so a
    row's position is its offset in the partition plus the counts of the same group in
    earlier partitions. Only the small (partition, group) count table is windowed. The
    sorted rows are checkpointed so both uses see the same ids, even after a lost executor.
    """
    keys = group + order
    ranked = (df.repartitionByRange(*[F.col(c) for c in keys])
              .sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    if checkpoint:
        checkpoint_dir(df.sparkSession)
        ranked = ranked.checkpoint(eager=True)
    pieces = ranked.groupBy("_part", *group).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ranked.join(offsets.select("_part", *group, "_first", "_before"), ["_part", *group], "inner")
    return (joined.withColumn(out_col, F.col("_before") + F.col("_mid") - F.col("_first") + F.lit(1))
            .drop("_part", "_mid", "_first", "_before"))


def exact_percentile(df: DataFrame, group: list[str], value: str, q: float, out_col: str = "percentile",
                     count_col: str = "n") -> DataFrame:
    """Exact ``q`` percentile of ``value`` per group, interpolating linearly between neighbours.

    Equal values are counted first, across tasks, so what comes together for a group is
    each distinct value with its count. NULL values are ignored; ``count_col`` is the
    number of values.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_times"))
    return counts.groupBy(*group).agg(F.sum("_times").alias(count_col),
                                      F.percentile(F.col(value), F.lit(q), F.col("_times")).alias(out_col))
