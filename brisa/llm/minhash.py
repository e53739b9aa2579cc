"""Near-duplicate groups by fast similarity sketches, banding and exact verification.

A document is the set of its distinct shingles. Each set is thrown into the
coordinates of a sketch round after round until every coordinate is filled, so
short texts get as full a sketch as long ones and equal coordinates estimate the
Jaccard similarity closely. Bands of coordinates bring similar sets together, and
every link is confirmed on the full sets.

At the threshold of 0.85 a pair agrees in a band of six with probability 0.377, so
it shares none of 40 bands with a probability of one in 160 million.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brisa.llm.common import stored
from brisa.llm.components import connected_components

SHINGLE_WORDS = 3
SIMILARITY_PERCENT = 85
BANDS = 40
BAND_SIZE = 6
COORDINATES = BANDS * BAND_SIZE
#: Sets that a task hands over together, so that its memory stays bounded.
SETS_AT_ONCE = 200

ROUND_BITS = np.uint64(54)  # a coordinate holds its round above, the hash below these bits
ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * ODD[1]
    values = (values ^ (values >> np.uint64(27))) * ODD[2]
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    A-Z are lower-cased and words are split at ASCII white space. A text shorter
    than a shingle is one shingle; a text without words has none.
    """
    from xxhash import xxh64_intdigest

    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    width = min(words, len(parts))
    hashed = np.fromiter(map(xxh64_intdigest, parts), np.uint64, len(parts))
    count = len(parts) - width + 1
    shingles = np.full(count, width, np.uint64)
    for k in range(width):
        shingles = _mixed(shingles * ODD[0] + hashed[k : k + count])
    return np.unique(shingles)


def similarity_sketch(hashes: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """Coordinates of a non-empty set; equal ones estimate the similarity of two sets.

    In round i every element falls into a coordinate of its own choice, and a
    coordinate keeps the least hash of the first round that reaches it. What is
    still empty after ``size`` rounds takes the least hash of all elements.
    """
    sketch = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    empty = sketch[0]
    done, at_once = 0, max(1, 4 * size // len(hashes))
    while done < size and (sketch == empty).any():
        rounds = np.arange(done, min(size, done + at_once), dtype=np.uint64)[:, None]
        thrown = _mixed(hashes + (rounds + np.uint64(1)) * ODD[0])
        places = ((thrown >> np.uint64(40)) * np.uint64(size)) >> np.uint64(24)
        values = (rounds << ROUND_BITS) | (_mixed(thrown) >> np.uint64(10))
        np.minimum.at(sketch, places.ravel().astype(np.int64), values.ravel())
        done += at_once
    for place in np.flatnonzero(sketch == empty):
        last = np.array([size + place], np.uint64)
        thrown = _mixed(hashes + (last + np.uint64(1)) * ODD[0])
        sketch[place] = (last[0] << ROUND_BITS) | (_mixed(thrown) >> np.uint64(10)).min()
    return sketch


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One key for each band of a sketch, as signed longs; keys of different bands differ."""
    bands = sketch.reshape(-1, BAND_SIZE)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for k in range(BAND_SIZE):
        keys = _mixed(keys * ODD[0] + bands[:, k])
    return keys.view(np.int64)


def set_name(hashes: np.ndarray) -> bytes:
    """128 bits that name a set."""
    return blake2b(hashes.tobytes(), digest_size=16).digest()


def sketched(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Size of each text's shingle set, a 128-bit ``node`` that names the set, and its band keys."""

    @F.pandas_udf("n_shingles long, node binary, bands array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hashes = shingle_set(text, words)
            bands = band_keys(similarity_sketch(hashes)) if len(hashes) else None
            rows.append((len(hashes), set_name(hashes), bands))
        return pd.DataFrame(rows, columns=["n_shingles", "node", "bands"])

    return sketch.asNondeterministic()(text)  # else conditions on its result take every sketch again


def full_sets(docs: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """``node`` and ``shingles`` of the sets in ``members``, each taken from one document that has it.

    ``members`` names that document in ``first_id``, and ``copies`` tells how many rows have this id.
    """

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SETS_AT_ONCE):
                part = batch.iloc[at : at + SETS_AT_ONCE]
                sets = [shingle_set(text, words) for text in part["text"]]
                names = [set_name(hashes) for hashes in sets]
                frame = pd.DataFrame({"node": names, "shingles": [hashes.view(np.int64) for hashes in sets]})
                yield frame[[wanted is None or wanted == name for wanted, name in zip(part["node"], names)]]

    texts = docs.select("doc_id", "text")
    wanted = members.select(F.col("first_id").alias("doc_id"), "node", "copies")
    alone = texts.join(wanted.where("copies = 1"), "doc_id").select("text", "node")
    found = alone.mapInPandas(listed, "node binary, shingles array<long>")
    # Rows with a repeated id, or with none, are told apart by their sets.
    repeated = texts.join(wanted.where("copies > 1 and doc_id is not null").select("doc_id").distinct(), "doc_id")
    unclear = repeated.union(texts.where("doc_id is null")).select("text", F.lit(None).cast("binary").alias("node"))
    sets = unclear.mapInPandas(listed, "node binary, shingles array<long>")
    unclear_nodes = members.where("copies > 1 or first_id is null").select("node")
    return found.union(sets.join(unclear_nodes, "node", "left_semi").dropDuplicates(["node"]))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are at least ``percent`` per cent alike."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_b"))
    both = F.size(F.array_intersect("_a", "_b"))
    joined = pairs.select("a", "b").join(left, "a").join(right, "b")
    return joined.where(100 * both >= percent * (F.size("_a") + F.size("_b") - both)).select("a", "b")


def partner_limits(sets: DataFrame, percent: int) -> DataFrame:
    """``node``, its ``size`` and ``reach``, the largest set it can be linked with.

    Shingles that occur in no other set are lost to any link. A set with many of
    them can only be linked with smaller sets, or with none. This is exact, and it
    settles most members of a crowd of edited copies without comparing them.
    """
    lone = sets.select("node", F.explode("shingles").alias("s")).groupBy("s").agg(F.count("*").alias("n"), F.min("node").alias("node"))
    lost = lone.where("n = 1").groupBy("node").agg(F.count("*").alias("lost"))
    size = F.size("shingles").cast("long")
    shared = F.col("size") - F.coalesce("lost", F.lit(0))
    # |A & B| <= shared and 100 |A & B| >= percent |A | B| bound the other set's size.
    reach = F.floor(shared * (100 + percent) / percent + 1e-6) - F.col("size")
    sized = sets.select("node", size.alias("size")).join(lost, "node", "left")
    return sized.select("node", "size", reach.alias("reach"))


def similar_sets(docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all sets at least ``percent`` per cent alike, directly or in chains.

    ``nodes`` holds the distinct sets with ``first_id``, its ``copies`` and ``bands``. In every
    bucket of a band, members are first compared with its most typical set. Most
    copies are linked by then. Where a bucket still holds several groups, its members
    are compared by their differences from the typical set.
    """
    keyed = nodes.select("node", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("_members")).where("_members > 1").select("key")
    buckets = stored(keyed.join(shared, "key"), "buckets")
    members = nodes.join(buckets.select("node").distinct(), "node").select("node", "first_id", "copies")
    sets = stored(full_sets(docs, members, words), "sets")
    limits = stored(partner_limits(sets, percent).where(100 * F.col("reach") >= percent * F.col("size")), "limits")
    buckets = stored(buckets.join(limits, "node"), "limited")

    typical = F.min(F.struct((F.col("size") - F.col("reach")).alias("edits"), "node", "size", "reach"))
    leaders = buckets.groupBy("key").agg(typical.alias("leader"))
    led = buckets.join(leaders, "key")
    around = led.where("node != leader.node and size <= leader.reach and leader.size <= reach")
    counted = around.groupBy(F.col("node").alias("a"), F.col("leader.node").alias("b")).agg(F.count("*").alias("n"))
    nearest = counted.groupBy("a").agg(F.max(F.struct("n", "b"))["b"].alias("b"))
    links = stored(confirmed(nearest, sets, percent), "first-links")

    groups = connected_components(links).withColumnRenamed("component", "group")
    # Buckets whose typical sets are linked share the most typical of them, so a crowd is compared once.
    homes = leaders.withColumn("node", F.col("leader.node")).join(groups, "node", "left").withColumn("home", F.coalesce("group", "node"))
    pivots = homes.groupBy("home").agg(F.min("leader")["node"].alias("pivot"))
    pivots = homes.join(pivots, "home").select("key", "pivot")
    grouped = buckets.join(pivots, "key").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    grouped = stored(grouped.select("key", "node", "group", "pivot"), "grouped")
    mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("key")
    compared = grouped.join(mixed, "key").select("node", "group", "pivot").distinct()
    return links.union(stored(links_by_differences(compared, sets, percent), "other-links"))


def links_by_differences(compared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect the sets (``node``, ``group``) around each ``pivot``, as far as groups don't already.

    Two sets differ in the elements in which just one of them differs from the pivot.
    If a set is so near to it that it must be linked with the best placed set, it is. Any
    other link needs differences that the two share, and so many of them that at
    least one is among the rarest of both. Only these are looked up.
    """
    mine = sets.select("node", "shingles")
    others = sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("_pivot"))
    changes = F.concat(F.array_except("shingles", "_pivot"), F.array_except("_pivot", "shingles"))
    # A pair is linked if its differences, times this, are within the slack of both sizes.
    slack = (100 - percent) * F.size("shingles").cast("long") - (100 + percent) * F.size("changes")
    placed = compared.join(mine, "node").join(others, "pivot").withColumn("changes", changes)
    placed = stored(placed.select("pivot", "node", "group", "changes", slack.alias("slack")), "differences")

    best = placed.groupBy("pivot").agg(F.max(F.struct("slack", "node")).alias("best"))
    placed = placed.join(best, "pivot").withColumn("far", F.expr("slack + best.slack < 0"))
    near = placed.where("not far and node != best.node").select(F.col("node").alias("a"), F.col("best.node").alias("b"))

    # Near sets are linked through the best one, so every other pair has a far set. The most
    # slack that a partner can have tells how many differences a set must share with it.
    most = placed.where("far").groupBy("pivot").agg(F.max("slack").alias("far_slack"))
    partner = F.when(F.col("far"), F.col("best.slack")).otherwise(F.col("far_slack"))
    gain = 2 * (100 + percent)
    needed = F.greatest(F.lit(1), F.ceil(-(F.col("slack") + partner) / gain)).alias("needed")
    asked = placed.join(most, "pivot").select("pivot", "node", "group", "slack", "far", needed, "changes")
    each = asked.select("*", F.explode("changes").alias("change")).drop("changes")
    common = each.groupBy("pivot", "change").agg(F.count("*").alias("n"), F.max("far").alias("_far")).where("n > 1 and _far")
    each = each.join(common.drop("_far"), ["pivot", "change"])
    own = Window.partitionBy("pivot", "node")
    ranked = each.withColumn("place", F.row_number().over(own.orderBy("n", "change"))).withColumn("shared", F.count("*").over(own))
    rarest = stored(ranked.where("place <= shared - needed + 1"), "rarest-differences")

    a, b = rarest.where("far").alias("a"), rarest.alias("b")
    same = (F.col("a.pivot") == F.col("b.pivot")) & (F.col("a.change") == F.col("b.change"))
    able = F.expr(f"a.group != b.group and (not b.far or a.node < b.node) and {gain} * least(a.shared, b.shared) + a.slack + b.slack >= 0")
    met = a.join(b, same & able).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    return near.union(confirmed(met.distinct(), sets, percent))


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each document.

    The component is the smallest id that chains of links reach. Documents with
    equal sets, repeated rows among them, are one set from the start. A text without
    words (null, empty, white space) is linked with nothing and keeps its own id.
    ``kept`` marks the document that names its component. Documents without an id
    take part, but name a component only (with null) where no member has an id;
    such a component keeps them all.
    """
    prints = stored(docs.select("doc_id", sketched(F.col("text"), words).alias("_s")).select("doc_id", "_s.*"), "sketches")
    filled = prints.where("n_shingles > 0")
    copies = prints.groupBy(F.col("doc_id").alias("first_id")).agg(F.count("*").alias("copies"))
    named = filled.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    nodes = stored(named.join(copies, "first_id", "left"), "sets-by-name")
    groups = connected_components(similar_sets(docs, nodes, words, percent))
    joined = nodes.select("node", "first_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(joined.join(names, "component").select("node", "component_id"), "components")
    linked = filled.join(named, "node").select("doc_id", "n_shingles", "component_id")
    alone = prints.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
