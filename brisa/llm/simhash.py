"""Near-duplicate groups by SimHash fingerprints and pigeonhole blocks.

A text's fingerprint has a bit set if more than half of its shingles' hashes do.
Texts whose fingerprints differ in few bits are linked, and linked texts form a
group named by its smallest id.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisa.llm.common import stored
from brisa.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BITS = 64
#: Blocks up to this many fingerprints are compared pair by pair.
SMALL_BLOCK = 32


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """64-bit fingerprint (as a signed long) of each text; 0 for a text without words.

    A-Z are lower-cased, words are split at ASCII white space, and shingles count
    as often as they occur. A text shorter than a shingle is one shingle.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        from xxhash import xxh64_intdigest

        out = np.zeros(len(texts), np.uint64)
        for at, text in enumerate(texts):
            parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
            if not parts:
                continue
            width = min(words, len(parts))
            shingles = map(b" ".join, zip(*(parts[k:] for k in range(width))))
            hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, len(parts) - width + 1)
            set_bits = np.zeros(BITS, np.int64)
            for part in np.array_split(hashes, len(hashes) // 65_536 + 1):  # bounds memory for long texts
                set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
            out[at] = np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0]
        return pd.Series(out.view(np.int64))

    return fingerprint.asNondeterministic()(text)  # else conditions on it take every fingerprint again


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` at most ``max_bits`` bits apart.

    Fingerprints are cut into ``max_bits + 3`` pieces; two close ones agree in at
    least three pieces, so they meet in a block keyed by three pieces' bits. Blocks
    are joined with themselves and every pair is verified. Around a crowd of near
    copies a block can hold any number of fingerprints; for two bits these are
    linked by ``crowd_links`` instead, without a pair for every two members.
    """
    count = max_bits + 3
    cuts = [BITS * k // count for k in range(count + 1)]
    masks = [_signed(sum((1 << cuts[k + 1]) - (1 << cuts[k]) for k in chosen)) for chosen in combinations(range(count), 3)]
    keys = F.array(*(F.struct(F.lit(k).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(masks)))
    keyed = prints.select("fp", F.explode(keys).alias("key")).select("fp", "key.*")
    shared = keyed.groupBy("mask", "bits").agg(F.count("*").alias("members")).where("members > 1")
    blocks = stored(keyed.join(shared, ["mask", "bits"]), "blocks")

    compared = blocks.where(F.col("members") <= SMALL_BLOCK) if max_bits == 2 else blocks
    other = compared.select("mask", "bits", F.col("fp").alias("b"))
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = compared.join(other, ["mask", "bits"]).where((F.col("fp") < F.col("b")) & near)
    links = pairs.select(F.col("fp").alias("a"), "b")
    if max_bits == 2:
        links = links.union(crowd_links(blocks.where(F.col("members") > SMALL_BLOCK).select("fp").distinct()))
    return links.distinct()


def crowd_links(prints: DataFrame) -> DataFrame:
    """Links between fingerprints at most two bits apart, found through the points around them.

    A fingerprint reaches itself and the 64 points one bit away. Two fingerprints
    reach a common point exactly if they differ in two bits or fewer, so each is
    linked to the smallest fingerprint that reaches the same point. No point is
    reached by more than 65 fingerprints.
    """
    around = F.array(F.col("fp"), *(F.col("fp").bitwiseXOR(F.lit(_signed(1 << bit))) for bit in range(BITS)))
    points = prints.select("fp", F.explode(around).alias("point"))
    smallest = points.groupBy("point").agg(F.min("fp").alias("b"))
    return points.join(smallest, "point").where("fp != b").select(F.col("fp").alias("a"), "b")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of each document.

    The component is the smallest id among the documents that chains of close
    fingerprints reach. Texts without words (null, empty, white space) share
    fingerprint zero and are linked like any others. Documents without an id take
    part, but name a component only (with null) where none of its members has one.
    """
    prints = stored(docs.select("doc_id", simhash(F.col("text"), words).alias("fp")), "fingerprints")
    named = fingerprint_groups(prints, max_bits).select("fp", "component_id")
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return prints.join(named, "fp").select("doc_id", digits, "component_id")


def fingerprint_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``component_id`` of each distinct ``fp``, and ``leader``, the fingerprint of the document that names the group.

    Among documents with the smallest id, or in a group without ids, the smallest fingerprint leads.
    """
    firsts = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct")
    groups = connected_components(close_fingerprints(firsts, max_bits)).withColumnRenamed("node", "fp")
    joined = firsts.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    leader = F.min(F.struct(F.col("first").isNull(), "first", "fp"))["fp"]
    names = joined.groupBy("component").agg(F.min("first").alias("component_id"), leader.alias("leader"))
    return stored(joined.join(names, "component").select("fp", "component_id", "leader"), "groups")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows are told apart by id and fingerprint, so different texts may share an id.
    A group in which no document has an id keeps one of them too.
    """
    prints = stored(docs.select("doc_id", simhash(F.col("text"), words).alias("fp")), "fingerprints")
    leaders = fingerprint_groups(prints, max_bits).where("fp = leader").select(F.col("component_id").alias("_id"), F.col("fp").alias("_fp"))
    copies = prints.where("doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("_copies"))
    kept = stored(leaders.join(copies, "_id", "left"), "kept")

    packed = docs.select(F.col("doc_id").alias("_id"), F.struct("*").alias("_row"))
    alone = packed.join(kept.where("_copies = 1").select("_id"), "_id")
    # Only where the id does not settle it are fingerprints taken again.
    unclear = packed.where("_id is null")
    repeated = kept.where("_copies > 1").select("_id").distinct()
    if not repeated.isEmpty():  # else the texts would be moved a second time for nothing
        unclear = unclear.union(packed.join(repeated, "_id"))
    unclear = unclear.withColumn("_fp", simhash(F.col("_row.text"), words))
    leading = kept.where("_copies is null or _copies > 1").select("_fp", F.col("_id").alias("_first"))
    settled = unclear.dropDuplicates(["_id", "_fp"]).join(leading, "_fp").where("_id <=> _first")
    return alone.select("_row").union(settled.select("_row")).select("_row.*")


def _signed(value: int) -> int:
    """The 64-bit pattern ``value`` as Spark's signed long."""
    return value - (1 << BITS) if value >> (BITS - 1) else value
