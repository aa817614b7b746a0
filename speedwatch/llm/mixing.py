"""Mixing sources to target weights over a tree of domain, language and source.

A token budget is handed down the tree. At every node the children share it by weight; a child that
cannot use its share, even when its documents are read several times, leaves the rest to its
siblings, and only what all of them cannot use goes back up. Each leaf then takes whole epochs and a
prefix of one more, in the order of a seeded hash.

Budgets are computed on one row per leaf. Documents of a leaf are never gathered: hash ranges are
summed first, and only the range in which the budget ends is looked at row by row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedwatch.llm.words import count_words
from speedwatch.operators.dimension import bounded_broadcast

LEVELS = ("domain", "lang", "source")
# Ranges of the order hash that are summed per leaf before any document is looked at.
RANGES = 1 << 12


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    """The weight a level's value has among its siblings: 1 unless stated."""
    out = F.lit(1.0)
    for value, weight in weights.items():
        out = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(out)
    return out


def _share_out(children: DataFrame, parents: Sequence[str], budgets: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` among its ``children`` by ``weight``, none above its ``capacity``.

    In the order of capacity per weight, those that fill up come first, and the others share what is
    left in proportion to their weights. That common rate is the largest of the rates found by taking
    each child in turn as the first that does not fill up.
    """
    group = [F.col(p) for p in parents]
    order = Window.partitionBy(*group, F.lit(0)).orderBy("fill", "weight", "capacity", *children.columns)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    joined = children
    if parents:
        same = F.lit(True)
        for p in parents:
            same = same & F.col(f"up.{p}").eqNullSafe(F.col(f"low.{p}"))
        joined = children.alias("low").join(budgets.alias("up"), same).select("low.*", "up.budget")
    else:
        joined = children.crossJoin(F.broadcast(budgets))
    rate = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        joined.withColumn("fill", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf"))))
        .withColumn("rate", F.when(F.sum("weight").over(after) > 0, rate).otherwise(F.lit(0.0)))
        .withColumn("rate", F.max("rate").over(Window.partitionBy(*group, F.lit(0))))
        .withColumn("budget", F.greatest(F.lit(0.0), F.least("capacity", F.col("weight") * F.col("rate"))))
        .drop("fill", "rate")
    )


def leaf_budgets(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], tokens: float | None, ratio: float, epochs: int) -> DataFrame:
    """``budget`` in tokens for each leaf of ``leaves`` (the levels and ``tokens``).

    The total is ``tokens``, or ``ratio`` times what the leaves hold, but never more than ``epochs``
    readings of everything. A weight of 0 excludes a branch.
    """
    sized = leaves.withColumn("capacity", F.col("tokens") * float(epochs))
    for depth in range(len(LEVELS), 0, -1):
        sized = sized.withColumn("capacity", F.when(_weight(LEVELS[depth - 1], weights.get(LEVELS[depth - 1], {})) > 0, F.col("capacity")).otherwise(F.lit(0.0)))
    wanted = F.lit(float(tokens)) if tokens is not None else F.sum("tokens") * ratio
    budgets = sized.agg(F.least(wanted, F.sum("capacity")).alias("budget"))
    for depth in range(1, len(LEVELS) + 1):
        own = list(LEVELS[:depth])
        children = sized.groupBy(*own).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(own[-1], weights.get(own[-1], {})))
        budgets = _share_out(children, own[:-1], budgets).select(*own, "budget")
    return budgets


def mix_sources(
    docs: DataFrame,
    domain: Column,
    weights: Mapping[str, Mapping[str, float]],
    tokens: float | None = None,
    ratio: float = 1.0,
    epochs: int = 4,
    seed: int = 7,
) -> DataFrame:
    """Every document of ``docs`` as ``row`` with ``domain``, ``tokens`` and ``copies``, how often it is read.

    ``domain`` is computed from the columns of ``docs``. ``weights`` maps each level's values to their
    weight among siblings (1 if absent). A token is a word. Null languages, sources and domains are
    values of their own. Documents without a word cost nothing and go with their place in the order;
    a leaf that has no words at all gets none. Repeated rows share their place, so all or none of
    them are in a partial epoch. The last document of a leaf is in if at least half of it fits.
    """
    level = {"domain": F.col("row.domain_"), "lang": F.col("row.row.lang"), "source": F.col("row.row.source")}
    placed = (
        docs.select(F.struct("*").alias("row"), domain.alias("domain_"))
        .select(F.struct("*").alias("row"))
        .select(
            *(c.alias(name) for name, c in level.items()),
            F.xxhash64(F.lit(seed), "row.row.doc_id", "row.row.text").alias("place"),
            F.col("row.row").alias("row"),
        )
    )
    sizes = placed.select(*LEVELS, "place", count_words(F.col("row.text")).alias("tokens")).checkpoint()
    spread = sizes.withColumn("range", F.shiftright("place", 64 - RANGES.bit_length() + 1))
    ranges = spread.groupBy(*LEVELS, "range").agg(F.sum("tokens").alias("tokens"))
    leaves = ranges.groupBy(*LEVELS).agg(F.sum("tokens").cast("double").alias("tokens"))
    budgets = leaf_budgets(leaves, weights, tokens, ratio, epochs)

    same = lambda a, b: [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in LEVELS]
    plan = (
        leaves.alias("a")
        .join(budgets.alias("b"), same("a", "b"))
        .select("a.*", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).alias("whole"), "budget")
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("tokens")))
        .select(*LEVELS, "whole", "rest")
    )
    running = Window.partitionBy(*LEVELS).orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        ranges.withColumn("upto", F.sum("tokens").over(running))
        .alias("a")
        .join(plan.alias("b"), same("a", "b"))
        .where("upto > rest")
        .groupBy(*(F.col(f"b.{c}").alias(c) for c in LEVELS), "whole", "rest")
        .agg(F.min_by(F.struct("range", (F.col("upto") - F.col("tokens")).alias("before")), "range").alias("end"))
        .select(*LEVELS, "whole", "rest", "end.*")
    )
    inside = Window.partitionBy(*LEVELS).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        spread.alias("a")
        .join(last.alias("b"), [*same("a", "b"), F.col("a.range") == F.col("b.range")])
        .groupBy(*(F.col(f"a.{c}").alias(c) for c in LEVELS), "place", "before", "rest")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("middle", F.col("before") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)) + F.col("tokens") / 2)
        .where("middle <= rest")
        .groupBy(*LEVELS)
        .agg(F.max("place").alias("cut"))
    )
    edge = F.shiftleft(F.col("range").cast("long"), 64 - RANGES.bit_length() + 1)
    ends = (
        last.alias("a")
        .join(cut.alias("b"), same("a", "b"), "left")
        .select(*(F.col(f"a.{c}").alias(c) for c in LEVELS), "whole", F.coalesce("cut", F.when(F.col("range") > -(RANGES // 2), edge - 1)).alias("cut"))
        .checkpoint()
    )
    # One row per leaf: while these are few, no text is shuffled.
    return (
        placed.alias("a")
        .join(bounded_broadcast(ends).alias("b"), same("a", "b"), "left")
        .select(
            "a.domain",
            "row",
            count_words(F.col("row.text")).alias("tokens"),
            (F.coalesce("whole", F.lit(0)) + F.coalesce(F.col("place") <= F.col("cut"), F.lit(False)).cast("int")).cast("int").alias("copies"),
        )
    )


def mixed_documents(docs: DataFrame, domain: Column, weights: Mapping[str, Mapping[str, float]], **options: float) -> DataFrame:
    """``docs`` after mixing, each row as often as it is read; see ``mix_sources``."""
    mixed = mix_sources(docs, domain, weights, **options).where("copies > 0")
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
