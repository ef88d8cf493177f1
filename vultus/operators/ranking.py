"""Dense positions in a global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
:func:`global_position` instead range-partitions and sorts the rows,
checkpoints the result (so that the partition boundaries are fixed even if a
stage is recomputed), counts each partition, and adds each partition's offset
to the row's place within it.  Only one count per partition reaches the
driver-side plan, as a small broadcast table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vultus.session import ensure_checkpoint_dir


def global_position(df: DataFrame, order: list[Column | str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N following ``order`` (which must be a total order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
        .drop("_pid", "_mid", "_off")
    )


def grouped_position(
    df: DataFrame,
    group: list[str],
    order: list[Column | str],
    name: str = "position",
    max_group_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``name`` = 1..n within each group following ``order`` (a total order within the group).

    Groups of at most ``max_group_rows`` rows are numbered by an ordinary
    window, one group per task.  Larger groups - a key holding a large share
    of the rows - are found by a partial count first and numbered like
    :func:`global_position`: range-partitioned over several tasks by
    (group, order), checkpointed so the boundaries stay fixed, and offset
    per partition.  No hot group is ever sorted in one task.
    """
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.where(F.col("_n") > max_group_rows).select(*group)
    window = Window.partitionBy(*group).orderBy(*order)
    if hot.isEmpty():
        return df.withColumn(name, F.row_number().over(window).cast("bigint"))
    # at most (rows / max_group_rows) hot keys, so the key list is small by construction
    flagged = df.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), group, "left")
    cold = flagged.where(F.col("_hot").isNull()).drop("_hot").withColumn(
        name, F.row_number().over(window).cast("bigint")
    )
    return cold.unionByName(_range_positions(flagged.where(F.col("_hot")).drop("_hot"), group, order, name))


def _range_positions(df: DataFrame, group: list[str], order: list[Column | str], name: str) -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group] + [F.col(o) if isinstance(o, str) else o for o in order]
    sorted_df = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    per = tagged.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select(*group, "_pid", "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    return (
        tagged.join(F.broadcast(offsets), [*group, "_pid"])
        .withColumn(name, (F.col("_off") + F.col("_local") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_local", "_first", "_off")
    )
