"""Sharding a corpus by balanced label propagation over documents with equal texts.

Documents with equal texts are linked. Each starts in the shard its id's hash
names; in every round, linked documents move to the shard that most of their
neighbours are in, as far as that shard's quota of bytes allows. Last, the
documents without links fill the shards up, so that all end with nearly the same
number of bytes. Documents that take up much of a shard are placed before all others.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from brisa.llm.common import running_total, stored

SHARDS = 16
ROUNDS = 3
LAW = "bytes"
LARGE = 1 / 4  # part of a shard above which a document is placed first


def shard_documents(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Shard and slot of each document: ``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot``, ``grown_shard``.

    The law is ``bytes``: shard sizes are nearly equal, and equal texts share a
    shard where the quotas allow it; a group larger than a shard is split. A document
    larger than a shard's share has a shard to itself, and the others are even. A null
    text has no bytes and counts as equal to an empty one. ``grown_shard`` is null,
    as a shard more would move documents between all shards.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long").alias("size")
    rows = docs.select("doc_id", size, F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_group"))
    rows = stored(rows.withColumn("_order", F.xxhash64("doc_id", "_group")).withColumn("_row", F.monotonically_increasing_id()), "rows")
    whole = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("size"), F.max("size").alias("largest")).first()
    largest, homes, held = whole["largest"] or 0, {}, [0] * shards
    if largest > LARGE * whole["size"] / shards:
        # Each document placed takes a set part of what is left, so after so many next to nothing is.
        top = rows.select("_row", "_group", "size").orderBy(F.desc("size"), "_group").limit(round(16 * shards / LARGE)).collect()
        homes, held = place_large(top, whole["size"], shards)
        largest = next((r["size"] for r in top if r["_row"] not in homes), 0)
    large = rows.join(F.broadcast(rows.sparkSession.createDataFrame([*homes.items()], "_row long, shard int")), "_row")
    rows = rows.where(~F.col("_row").isin([*homes])) if homes else rows
    quota = even_level(held, whole["size"] - sum(held))
    # Linked documents leave room for the largest document, so that the others can even the shards out.
    most = [quota - largest - h for h in held]
    roomy = [s for s in range(shards) if most[s] > max(most) / 2] or [*range(shards)]

    rows = rows.withColumn("_start", F.pmod("_order", F.lit(len(roomy)))).withColumn("_start", _pick("_start", roomy))
    cells = rows.groupBy("_group", "text_crc32", "_start").agg(F.sum("size").alias("size"), F.count("*").alias("members"))
    linked = rows.groupBy("_group", "text_crc32").count().where("count > 1").drop("count")
    cells = stored(cells.join(linked, ["_group", "text_crc32"]).withColumn("shard", F.col("_start")), "cells")
    for _ in range(rounds):
        cells = stored(move_to_neighbours(cells, most, shards), "cells")
    cells = groups_that_fit(cells, most)

    key = ["_group", "text_crc32", "_start"]
    placed = rows.join(cells.select(*key, F.col("shard").alias("_linked")), key, "left")
    placed = fill_shards(placed, quota, held, whole["n"]).select(*large.columns)
    placed = stored(placed.union(large) if homes else placed, "placed")
    numbered = running_total(placed.withColumn("_one", F.lit(1)), ["shard"], "_order", "_one", "slot", whole["n"])
    law, grown = F.lit(LAW).alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return numbered.select("doc_id", "size", "text_crc32", law, "shard", F.col("slot").cast("long"), grown)


def place_large(largest: Iterable[Row], total: int, shards: int) -> tuple[dict[int, int], list[int]]:
    """Shards of the documents that take up much of the room left, largest first, and the bytes each shard then holds.

    A document joins its copies if there is room, or else the emptiest shard.
    """
    homes, held, copies = {}, [0] * shards, {}
    for row in largest:
        left = total - sum(held)
        if row["size"] <= LARGE * left / shards:
            break
        shard = copies.get(row["_group"])
        if shard is None or held[shard] + row["size"] > even_level(held, left):
            shard = held.index(min(held))
        homes[row["_row"]] = copies[row["_group"]] = shard
        held[shard] += row["size"]
    return homes, held


def even_level(held: list[int], left: int) -> float:
    """The bytes that shards end with if what is left evens out all that do not hold more already."""
    order = sorted(held)
    return min((left + sum(order[:n])) / n for n in range(1, len(order) + 1))


def move_to_neighbours(cells: DataFrame, most: list[float], shards: int) -> DataFrame:
    """One round: members of a group that share a shard move together to the group's most common shard.

    Movers are let in, in hashed order, while their new shard has room beside the
    linked documents that stay in it; the others wait where they are.
    """
    group = ["_group", "text_crc32"]
    votes = cells.groupBy(*group, "shard").agg(F.sum("members").alias("votes"))
    # Among equally common shards, the hash of group and shard decides, so that ties spread over all shards.
    best = F.max_by("shard", F.struct("votes", F.xxhash64(*group, "shard")))
    wanted = cells.join(votes.groupBy(*group).agg(best.alias("_wanted")), group)
    wanted = stored(wanted.withColumn("_order", F.xxhash64(*group, "_start")), "wanted")
    staying = wanted.where("_wanted = shard")
    load = {r["shard"]: r["size"] for r in staying.groupBy("shard").agg(F.sum("size").alias("size")).collect()}
    room = _pick("_wanted", [max(0.0, most[s] - load.get(s, 0)) for s in range(shards)])
    movers = wanted.where("_wanted != shard")
    let_in = running_total(movers, ["_wanted"], "_order", "size", "_before", movers.count())
    let_in = let_in.withColumn("shard", F.when(F.col("_before") + F.col("size") <= room, F.col("_wanted")).otherwise(F.col("shard")))
    return let_in.select(cells.columns).union(staying.select(cells.columns))


def groups_that_fit(cells: DataFrame, most: list[float]) -> DataFrame:
    """The cells whose group fits into their shard, groups taken in hashed order.

    A group that is still spread over several shards, though one has room for it, is given up as a whole.
    """
    group = ["_group", "text_crc32"]
    spread = cells.groupBy(*group).agg(F.min("shard").alias("low"), F.max("shard").alias("high"), F.sum("size").alias("all"))
    united = spread.where((F.col("low") == F.col("high")) | (F.col("all") > max(most))).select(*group)
    cells = stored(cells.join(united, group), "united")
    parts = cells.groupBy(*group, "shard").agg(F.sum("size").alias("size")).withColumn("_order", F.xxhash64(*group))
    parts = stored(parts, "parts")
    fitting = running_total(parts, ["shard"], "_order", "size", "_before", parts.count())
    return cells.join(fitting.where(F.col("_before") + F.col("size") <= _pick("shard", most)).select(*group, "shard"), [*group, "shard"])


def fill_shards(placed: DataFrame, quota: float, held: list[int], rows: int) -> DataFrame:
    """Gives every row its final ``shard``, beside the bytes that shards ``held`` before.

    Linked documents that fit stay where they are. All others are laid end to end
    in hashed order, equal texts together, and cut where a shard is full: large ones first, each
    kind filling its part of the room left, so the last cuts fall between small
    documents and the shards end almost even.
    """
    done = placed.where("_linked is not null").withColumn("shard", F.col("_linked"))
    free = placed.where("_linked is null")
    shards = len(held)
    mean = quota * shards / max(1, rows)
    kind = F.when(F.col("size") > 4 * mean, 0).when(F.col("size") > mean / 4, 1).otherwise(2)
    # A common text is cut into cells, so that no task places all its copies.
    free = free.withColumn("_kind", kind).withColumn("_cell", F.pmod("_order", F.lit(max(1, round(rows**0.5)))))
    cell = ["_kind", "_group", "text_crc32", "_cell"]
    cells = free.groupBy(*cell).agg(F.sum("size").alias("_sum"))
    cells = running_total(cells, ["_kind"], "_group", "_sum", "_first", rows).drop("_sum")
    inside = Window.partitionBy(*cell).orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    free = free.withColumn("_inside", F.sum("size").over(inside) - F.col("size")).join(cells, cell)
    free = stored(free.withColumn("_before", F.col("_first") + F.col("_inside")).drop("_cell", "_first", "_inside"), "free")

    load = dict(enumerate(held))
    for r in done.groupBy("shard").agg(F.sum("size").alias("size")).collect():
        load[r["shard"]] += r["size"]
    kinds = {r["_kind"]: r["size"] for r in free.groupBy("_kind").agg(F.sum("size").alias("size")).collect()}
    for kind in sorted(kinds):
        room = [max(0.0, quota - load[s]) for s in range(shards)]
        scale = kinds[kind] / (sum(room) or 1.0)
        ends = [scale * sum(room[: s + 1]) for s in range(shards - 1)]
        middle = F.col("_before") + F.col("size") / 2
        shard = sum((F.when(middle >= end, 1).otherwise(0) for end in ends), F.lit(0))
        part = free.where(F.col("_kind") == kind).withColumn("shard", shard)
        for r in part.groupBy("shard").agg(F.sum("size").alias("size")).collect():
            load[r["shard"]] += r["size"]
        done = done.unionByName(part.select(done.columns))
    return done


def _pick(index: str, values: list[float]) -> Column:
    """The value at the position that column ``index`` holds."""
    return F.element_at(F.array(*map(F.lit, values)), F.col(index).cast("int") + 1)
