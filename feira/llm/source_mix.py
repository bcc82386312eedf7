"""Mixing sources to target weights by pivotal dependent rounding.

A source that should give ``r`` times its words gives every document ``floor(r)`` times, and once more with the
fractional probability that is left.  These probabilities are rounded dependently: two documents at a time pass words
of expected mass between them, in a random direction that keeps both expectations, until one of them is in or out for
sure.  The mass of a source never changes on the way, so its taken words end within one document of its target.

Documents are rounded in small groups, each of which hands one undecided document up; those are grouped again, until
one is left for each source.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.llm.storage import written
from feira.llm.words import WORD_PATTERN

FAN_IN = 64
MOST_COPIES = 3


def source_targets(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to a table of sources with weight and source_size.

    The sources share the sum of all sizes by weight.  None gets more than ``most_copies`` times its size; what is
    above goes to the others by weight.  With sources sorted by size over weight, that fixed point is the greatest
    share per weight that is left after capping the sources before.
    """
    everything = Window.partitionBy()
    order = everything.orderBy(F.col("source_size") / F.col("weight"), "missing", "name").rowsBetween(Window.unboundedPreceding, -1)
    most = F.lit(most_copies) * F.col("source_size")
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(order), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(order), F.lit(0))
    return (
        sources.withColumn("per_weight", left / weights)
        .withColumn("target", F.least(most.cast("double"), F.max("per_weight").over(everything) * F.col("weight")))
        .drop("per_weight")
    )


def _draw(*columns: Column | str) -> Column:
    """A number in [0, 1) that depends on the columns alone, so that reruns agree."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _item(x: Column, chance: Column) -> Column:
    return F.struct(x["item"].alias("item"), x["words"].alias("words"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), chance)).alias("chance"))


def _pass_mass(state: Column, x: Column) -> Column:
    """One pivotal step between the undecided document and the next: one of them is decided."""
    one = state["open"]
    gain_one, gain_x = (1 - one["chance"]) * one["words"], (1 - x["chance"]) * x["words"]
    mass_one, mass_x = one["chance"] * one["words"], x["chance"] * x["words"]
    to_one, to_x = F.least(gain_one, mass_x), F.least(gain_x, mass_one)
    decided = lambda y, taken: F.concat(state["decided"], F.array(F.struct(y["item"].alias("item"), F.lit(taken).alias("extra"))))
    after = lambda left, chance, y, taken: F.struct(_item(left, chance).alias("open"), decided(y, taken).alias("decided"))
    return (
        F.when(one.isNull(), F.struct(_item(x, x["chance"]).alias("open"), state["decided"].alias("decided")))
        .when(
            _draw(one["item"], x["item"]) * (to_one + to_x) < to_x,
            F.when(gain_one <= mass_x, after(x, x["chance"] - to_one / x["words"], one, 1)).otherwise(
                after(one, one["chance"] + to_one / one["words"], x, 0)
            ),
        )
        .otherwise(
            F.when(gain_x <= mass_one, after(one, one["chance"] - to_x / one["words"], x, 1)).otherwise(
                after(x, x["chance"] + to_x / x["words"], one, 0)
            )
        )
    )


def pivotal_rounding(items: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Decide each item: (item, extra), extra being 1 with probability ``chance``.

    ``items`` has a group (its columns missing and name), item (long, distinct), words (positive) and chance.  In each
    group, the sum of words times extra stays within one item's words of the sum of words times chance.
    """
    columns = ["missing", "name", "item", "words", "chance"]
    start = F.expr(
        "named_struct('open', cast(null as struct<item: bigint, words: double, chance: double>), 'decided', cast(array() as array<struct<item: bigint, extra: int>>))"
    )
    open_items = items.select("missing", "name", "item", F.col("words").cast("double").alias("words"), "chance")
    largest = open_items.groupBy("missing", "name").count().agg(F.max("count")).first()[0] or 0
    decided = []
    for level in range(1, max(1, math.ceil(math.log(max(largest, 2), fan_in))) + 1):
        groups = max(1, math.ceil(largest / fan_in**level))
        rounded = written(
            open_items.withColumn("part", F.pmod(F.xxhash64("item", F.lit(level)), F.lit(groups)))
            .groupBy("missing", "name", "part")
            .agg(F.sort_array(F.collect_list(F.struct((-F.col("words")).alias("order"), "item", "words", "chance"))).alias("items"))
            .select("missing", "name", F.aggregate("items", start, _pass_mass).alias("state")),
            "rounded",
        )
        decided.append(rounded.select(F.inline("state.decided")))
        open_items = rounded.select("missing", "name", "state.open.*").select(*columns)
    decided.append(open_items.select("item", (_draw("item", F.lit("last")) < F.col("chance")).cast("int").alias("extra")))
    result = decided[0]
    for part in decided[1:]:
        result = result.union(part)
    return result


def told_apart(rows: DataFrame) -> DataFrame:
    """Give rows of equal ``item`` an item of their own each, the same ones on every run.

    Equal rows are numbered within their part of the written table, after those of the parts before.  Which of them has
    which number makes no difference, as they are equal.
    """
    parts = rows.groupBy("item", "part").agg(F.count("*").alias("here"))
    item = Window.partitionBy("item")
    before = F.coalesce(F.sum("here").over(item.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    repeated = parts.select("item", "part", before.alias("before"), F.sum("here").over(item).alias("equal")).where("equal > 1").drop("equal")
    repeated = written(repeated, "repeated-rows")
    number = F.col("before") + F.row_number().over(Window.partitionBy("item", "part").orderBy(F.lit(0)))
    several = rows.join(repeated, ["item", "part"]).withColumn("number", number).withColumn("item", F.xxhash64("item", "number"))
    return rows.join(repeated, ["item", "part"], "left_anti").select(*rows.columns).union(several.select(*rows.columns))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = MOST_COPIES, row: str | None = None) -> DataFrame:
    """How often each document goes into a mix whose sources have given weights.

    ``docs`` has doc_id, text and source.  A document's size is its number of words (null text: 0).  Sources sorted
    by name, null last, weigh ``weights`` in turn.  Returns doc_id, source, size, source_size, target (of the source, in
    words), copies and taken (copies times size), and the column ``row`` if it is named.  Repeated rows, and those
    without doc_id, are decided one by one.  Documents without words are taken as often as their source's other
    documents at least are, which adds no words.
    """
    words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    name = F.col("source").cast("string")
    carried = (F.col(row) if row else F.lit(None).cast("long")).alias("row")
    sizes = docs.select(
        "doc_id", name.alias("source"), name.isNull().alias("missing"), F.coalesce(name, F.lit("")).alias("name"), words.alias("size"), carried, F.spark_partition_id().alias("part")
    )
    sizes = written(sizes.withColumn("item", F.xxhash64("doc_id", "missing", "name", "size")), "sizes")
    place = F.row_number().over(Window.orderBy("missing", "name")) - 1
    weight = F.element_at(F.lit(list(weights)), (place % len(weights) + 1).cast("int"))
    sources = written(
        source_targets(sizes.groupBy("missing", "name").agg(F.sum("size").alias("source_size")).withColumn("weight", weight), most_copies), "sources"
    ).withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    chance = F.col("ratio") - F.floor("ratio")
    sizes = written(told_apart(sizes), "single-sizes")
    items = sizes.where("size > 0").select("missing", "name", "item", F.col("size").alias("words"))
    decided = pivotal_rounding(items.join(sources, ["missing", "name"]).select("missing", "name", "item", "words", chance.alias("chance")))
    return (
        sizes.join(decided, "item", "left")
        .join(sources, ["missing", "name"])
        .withColumn("copies", (F.floor("ratio") + F.coalesce("extra", F.lit(0))).cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), *([F.col("row").alias(row)] if row else []))
    )
