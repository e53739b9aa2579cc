"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Whole passes over a source come first; what
is left of its budget is filled with documents in the order of exponential keys
scaled by their quality, so that better documents tend to come earlier. Keys are
hashes of the ids: a rerun, or a task repeated after a lost executor, takes the
same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brisa.llm.common import stored, unit_interval, word_count

WEIGHTS = (5.0, 2.0, 1.0)
MOST_PASSES = 3
SEED = 20


def text_quality(text: Column, size: Column) -> Column:
    """Sampling weight from 0.1 to 1: lower for texts with many symbols per word."""
    symbols = F.length("text") - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.greatest(F.lit(0.1), F.lit(1.0) - F.coalesce(symbols, F.lit(0)) / F.greatest(size, F.lit(1)))


def sampling_columns(docs: DataFrame) -> DataFrame:
    """``docs`` with each row's size in words and its place in the order of selection, from 0 to 1.

    An exponential key -ln(u)/quality orders documents like its distribution
    value 1 - u^(1/quality), which is the place used here.
    """
    sized = docs.withColumn("_size", word_count(F.col("text")))
    chance = unit_interval(F.xxhash64(F.lit(SEED), "doc_id"))
    key = -F.log(chance) / text_quality(F.col("text"), F.col("_size"))
    return sized.withColumn("_place", 1.0 - F.exp(-key))


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, passes: float = MOST_PASSES) -> DataFrame:
    """Adds ``target`` to rows of ``source`` and ``source_size``: its share of all words.

    Sources in code point order, null last, take the ``weights`` in turn. A target
    stops at ``passes`` times its source's size, and what it would exceed that by
    is shared out among the others by weight. With sources in the order of their
    cap per weight, the capped ones come first, so one pass finds the common level
    of words per weight. This gathers one row per source in a task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    capped = sources.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * float(passes))
    capped = capped.withColumn("_ratio", F.col("_cap") / F.col("_weight"))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weights_left = F.sum("_weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    levelled = capped.withColumn("_level", words_left / weights_left)
    level = F.max(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))).over(everything)
    target = F.least(F.col("_cap"), F.coalesce(level, F.lit(0.0)) * F.col("_weight"))
    return levelled.withColumn("target", target).drop("_weight", "_cap", "_ratio", "_level")


def source_cuts(rows: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Per source: size, target, whole passes, and the place up to which one more copy is taken.

    ``rows`` has ``source``, ``_size`` and ``_place``. Words are summed by slices of
    the places first; only the slice in which a budget runs out is looked at row by
    row, so no task sorts a source. The last document is taken if that brings the
    source nearer to its target.
    """
    sums = rows.groupBy("source").agg(F.sum("_size").alias("source_size"), F.count("*").alias("_rows"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sums, weights).withColumn("passes", passes.cast("int"))
    targets = targets.withColumn("_rest", F.col("target") - F.col("passes") * F.col("source_size"))
    targets = stored(targets.withColumn("_slices", F.ceil(F.sqrt("_rows"))), "targets")

    source = targets.withColumnRenamed("source", "_source")
    same = F.col("source").eqNullSafe(F.col("_source"))
    sliced = rows.join(source, same).withColumn("_slice", F.floor(F.col("_place") * F.col("_slices")))
    along = Window.partitionBy("source").orderBy("_slice")
    slices = sliced.groupBy("source", "_slice", "_rest").agg(F.sum("_size").alias("_sum"))
    slices = slices.withColumn("_through", F.sum("_sum").over(along))
    last = slices.where("_through > _rest").groupBy("source").agg(
        F.min(F.struct("_slice", (F.col("_through") - F.col("_sum")).alias("before"))).alias("last")
    )
    last = stored(last.select(F.col("source").alias("_in"), "last.*"), "slices").withColumnRenamed("_slice", "_last")
    edge = sliced.join(last, F.col("source").eqNullSafe(F.col("_in")) & (F.col("_slice") == F.col("_last")))
    edge = edge.groupBy("source", "_place", "_rest", "before").agg(F.sum("_size").alias("_sum"))
    taken = F.col("before") + F.sum("_sum").over(Window.partitionBy("source").orderBy("_place")) - F.col("_sum") / 2
    edge = edge.withColumn("_middle", taken).where("_middle <= _rest").groupBy("source").agg(F.max("_place").alias("_edge"))

    cuts = source.join(last, F.col("_source").eqNullSafe(F.col("_in")), "left").drop("_in")
    cuts = cuts.join(edge, F.col("_source").eqNullSafe(F.col("source")), "left").drop("source")
    # Without a document from the last slice, the cut lies just below the slice.
    cut = F.coalesce("_edge", F.col("_last") / F.col("_slices") - 1e-15, F.lit(-1.0))
    return stored(cuts.select("_source", "source_size", "target", "passes", cut.alias("_cut")), "cuts")


def with_copies(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``rows`` with their source's figures and ``copies``, how often the mix takes each."""
    joined = rows.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
    return joined.withColumn("copies", F.col("passes") + F.when(F.col("_place") <= F.col("_cut"), 1).otherwise(0))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """How much of each document the mix takes: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``.

    ``taken`` counts words, repeats included. A null or empty text has size 0 and
    takes nothing from a budget. Rows alike in id and source are taken together.
    """
    rows = stored(sampling_columns(docs.select("doc_id", "source", "text")).drop("text"), "sizes")
    mixed = with_copies(rows, source_cuts(rows, weights))
    taken = (F.col("_size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", F.col("_size").alias("size"), "source_size", "target", taken, "copies")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, with its own columns."""
    packed = docs.select("doc_id", "source", "text", F.struct("*").alias("_row"))
    sized = sampling_columns(packed).drop("text")
    rows = stored(sized.select("doc_id", "source", "_size", "_place"), "sizes")
    mixed = with_copies(sized, source_cuts(rows, weights)).where("copies > 0")
    return mixed.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")
