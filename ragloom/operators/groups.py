"""Ordered work within groups of any size.

A window over a group sorts the whole group in one task, and one group can hold
a large share of all rows. Here the rows are range-partitioned on (group,
order), so a large group spans several partitions. Each partition works through
its own rows, and what earlier partitions hand over is one small row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragloom.sources.store import shared_dir


def _ranged(df: DataFrame, group: str, order: str, partitions: int | None) -> DataFrame:
    """``df`` dealt by (group, order), with the partition in ``_pid``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    # Range bounds come from a sample, so the partition of a row is only
    # stable within one evaluation: pin it with a reliable checkpoint before
    # it is read twice.
    return df.repartitionByRange(n, F.col(group), F.col(order)).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)


_BEFORE = (Window.unboundedPreceding, -1)


def number_within_groups(df: DataFrame, group: str, order: str, out: str, partitions: int | None = None) -> DataFrame:
    """1-based position of each row within its group, by ``order``.

    Each partition numbers its rows and adds the count of the group's rows in
    earlier partitions.
    """
    ranged = _ranged(df, group, order, partitions)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy(group, "_pid").orderBy(order)))
    counts = ranged.groupBy(group, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.partitionBy(group).orderBy("_pid").rowsBetween(*_BEFORE))
    ).select(group, "_pid", F.coalesce(F.col("_off"), F.lit(0)).alias("_off"))
    return (
        local.join(offsets, [group, "_pid"])
        .withColumn(out, (F.col("_off") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_off")
    )


def covered_length(intervals: DataFrame, group: str, start: str, end: str, partitions: int | None = None) -> DataFrame:
    """``group, covered``: how much the group's intervals cover, overlaps once.

    Sweeps over the intervals by start. Each adds what lies behind the furthest
    end before it, which earlier partitions hand over as one value per group.
    """
    ranged = _ranged(intervals.select(group, start, end), group, start, partitions)
    handed = ranged.groupBy(group, "_pid").agg(F.max(end).alias("_end"))
    handed = handed.select(
        group, "_pid", F.max("_end").over(Window.partitionBy(group).orderBy("_pid").rowsBetween(*_BEFORE)).alias("_handed")
    )
    before = F.max(end).over(Window.partitionBy(group, "_pid").orderBy(start, end).rowsBetween(*_BEFORE))
    swept = ranged.withColumn("_before", before).join(handed, [group, "_pid"])
    # greatest() leaves out nulls: the first interval of a group has nothing before it
    added = F.greatest(F.lit(0), F.col(end) - F.greatest(start, "_before", "_handed"))
    return swept.groupBy(group).agg(F.sum(added).alias("covered"))
