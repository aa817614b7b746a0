"""Order-dependent calculations over one global series, without a single-task window.

An unpartitioned ``Window.orderBy`` sends every row to one task. These helpers instead
range-partition the series on its order, checkpoint it (cutting lineage and fixing the
partition contents), and combine a small table with one row per partition:

* ``with_series_index`` numbers the rows 0, 1, 2, ... in order.
* ``over_lookback`` evaluates window expressions that look at most ``lookback`` rows back,
  on blocks of consecutive rows each extended with a copy of the previous block's tail.

``greatest_before`` is a running maximum over positions that are numbers already; it needs neither.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedwatch.session import checkpoint_root

_POS_BITS = 33
BLOCK_ROWS = 1_000_000


def _sorted_checkpoint(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-partitioned, sorted within partitions and checkpointed, with ``_pid`` and ``_pos``."""
    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = ordered.withColumn("_mid", mid).checkpoint(eager=True)
    return tagged.withColumn("_pid", F.shiftright("_mid", _POS_BITS).cast("int")).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    ).drop("_mid")


def with_series_index(df: DataFrame, order: Sequence[Column], name: str = "_idx") -> DataFrame:
    """Add the 0-based position of each row in ``order`` (a total order) as ``name``.

    The offsets table has one row per partition, so broadcasting it is bounded by the
    partition count, not the data.
    """
    tagged = _sorted_checkpoint(df, order)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_pid", "_pos", "_offset")
    )


def over_lookback(
    indexed: DataFrame,
    lookback: int,
    build: Callable[[Window], dict[str, Column]],
    index: str = "_idx",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Evaluate window columns that see at most ``lookback`` earlier rows of the series.

    Rows are cut into blocks of ``block_rows`` consecutive positions; each block also gets a
    copy of the last ``lookback`` rows of the block before it, so every frame is complete.
    ``build`` receives the window (partitioned by block, ordered by position) and returns
    the new columns; the copies are dropped afterwards.
    """
    if lookback >= block_rows:
        raise ValueError("lookback must be shorter than a block")
    blk = F.floor(F.col(index) / F.lit(block_rows)).cast("bigint")
    own = indexed.withColumn("_blk", blk).withColumn("_copy", F.lit(False))
    tail = (
        indexed.where((F.col(index) % F.lit(block_rows)) >= F.lit(block_rows - lookback))
        .withColumn("_blk", blk + 1)
        .withColumn("_copy", F.lit(True))
    )
    w = Window.partitionBy("_blk").orderBy(index)
    cols = build(w)
    return own.unionByName(tail).select("*", *[c.alias(n) for n, c in cols.items()]).where(~F.col("_copy")).drop(
        "_blk", "_copy"
    )


def greatest_before(df: DataFrame, position: str, value: str, width: int, key: str | None = None) -> DataFrame:
    """The greatest ``value`` at strictly earlier positions, per distinct key and position.

    Returns the key, ``position`` (a whole number; rows without one take no part), ``value``, now the
    greatest at that position, and ``before``, null where nothing comes earlier. Null keys are one key.

    A key is cut into blocks of ``width`` positions. Each block is scanned on its own, and a second,
    much smaller table holds one row per block, so a key with most of the rows spreads over many tasks.
    """
    keys = [key] if key else []
    points = (
        df.where(F.col(position).isNotNull())
        .groupBy(*keys, position)
        .agg(F.max(value).alias(value))
        .withColumn("_block", F.col(position) - F.pmod(F.col(position), F.lit(width)))
    )
    earlier = (Window.unboundedPreceding, -1)
    in_block = Window.partitionBy(*keys, "_block").orderBy(position).rowsBetween(*earlier)
    over_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(*earlier)
    blocks = points.groupBy(*keys, "_block").agg(F.max(value).alias("_top"))
    carried = blocks.select(
        *[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_block").alias("_of_block"),
        F.max("_top").over(over_blocks).alias("_carried"),
    )
    same = F.col("_block") == F.col("_of_block")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    before = F.array_max(F.array("_carried", "_inside"))
    return (
        points.withColumn("_inside", F.max(value).over(in_block))
        .join(carried, same)
        .select(*keys, position, value, before.alias("before"))
    )
