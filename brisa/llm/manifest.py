"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each.

Every row is a leaf of its language's tree, the trees' roots are the leaves of a
last tree, and its root names the dataset. Up to eight consecutive nodes become
one. Levels are stored as families: the hashes of siblings with a link to the
family above. A recursive query then climbs from the leaves to the root, gathers
the siblings on its way and folds each row's present hash with them, so a changed
row no longer leads to the stored root.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brisa.llm.common import stored

FAN_OUT = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Number that stands for the tree over the languages' roots.
LAST_TREE = -1

#: The hash of a family in which the child in ``slot`` has changed to ``hash``.
REFOLDED = "sha2(array_join(transform(f.children, (child, k) -> if(k = {slot}, {hash}, child)), ''), 256)"

#: Climbs one level per step. Leaves of one family climb together: they have the same siblings from there on.
CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT f.family AS start, f.parent AS family, f.slot, unhex('') AS siblings,
           transform(g.leaves, leaf -> {REFOLDED.format(slot="leaf.slot", hash="leaf.present")}) AS folded
    FROM {{groups}} g JOIN {{families}} f ON g.family = f.family
    UNION ALL
    SELECT c.start, f.parent, f.slot,
           concat(c.siblings, unhex(array_join(filter(f.children, (child, k) -> k != c.slot), ''))),
           transform(c.folded, hash -> {REFOLDED.format(slot="c.slot", hash="hash")})
    FROM climb c JOIN {{families}} f ON c.family = f.family
)
SELECT start, siblings, folded FROM climb WHERE family IS NULL
"""


def row_hash(columns: dict[str, Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and the value, or ``-`` if null."""
    texts = [value.cast("string") for value in columns.values()]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def numbered(df: DataFrame, by: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """``df`` stored with ``out``, each row's place (from 0) within ``by`` in the order of ``order``, nulls first.

    Rows are dealt out in sorted ranges, numbered within each, and shifted by the
    rows in earlier ranges, so no task holds a whole group.
    """
    ranged = stored(df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("_range", *by).agg(F.count("*").alias("_n"))
    shifts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    shifts = shifts.select(F.col("_range").alias("_r"), *(F.col(c).alias("_by_" + c) for c in by), "_before")
    same = F.col("_range") == F.col("_r")
    for column in by:
        same &= F.col(column).eqNullSafe(F.col("_by_" + column))
    inside = F.row_number().over(Window.partitionBy("_range", *by).orderBy(*order)) - 1
    joined = ranged.withColumn("_inside", inside).join(shifts, same)
    return stored(joined.select(*df.columns, (F.col("_before") + F.col("_inside")).alias(out)), "numbered")


def _above(level: int, trees: int) -> list[Column]:
    """``parent`` family and ``slot`` there of a node with ``tree``, ``place`` and ``width``, its level's size."""

    def name(tree, at, place):
        return F.concat_ws(".", tree.cast("string"), F.lit(str(at)), F.floor(place / FAN_OUT).cast("string"))

    on_top = (F.col("tree") != LAST_TREE) & F.lit(trees > 1)
    parent = F.when(F.col("width") > 1, name(F.col("tree"), level + 1, F.col("place"))).when(on_top, name(F.lit(LAST_TREE), 1, F.col("tree")))
    slot = F.when(F.col("width") > 1, F.col("place") % FAN_OUT).when(on_top, F.col("tree") % FAN_OUT)
    return [parent.alias("parent"), slot.cast("int").alias("slot")]


def _built(nodes: DataFrame, widest: int, trees: int) -> tuple[DataFrame | None, DataFrame]:
    """Families of all levels above ``nodes`` (``tree, place, width, hash``), and the root of each tree."""
    families, roots, level = None, nodes.where("width = 1").select("tree", "hash"), 0
    while widest > 1:
        level, widest = level + 1, -(-widest // FAN_OUT)
        parents = nodes.where("width > 1").groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("place"), F.ceil(F.col("width") / FAN_OUT).alias("width"))
        children = F.array_sort(F.collect_list(F.struct((F.col("place") % FAN_OUT).alias("slot"), "hash")))["hash"]
        grown = parents.agg(children.alias("children"))
        nodes = stored(grown.withColumn("hash", F.sha2(F.array_join("children", "").cast("binary"), 256)), "level")
        family = F.concat_ws(".", F.col("tree").cast("string"), F.lit(str(level)), F.col("place").cast("string"))
        rows = nodes.select(family.alias("family"), *_above(level, trees), "children")
        families = rows if families is None else families.union(rows)
        roots = roots.union(nodes.where("width = 1").select("tree", "hash"))
    return families, roots


def dataset_manifest(docs: DataFrame, present_text: Column | None = None) -> DataFrame:
    """Each row's ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and whether it is ``verified``.

    ``present_text`` is the text a row has now, where it may differ from the one the
    manifest was built on; without it every row is verified. Rows of a language,
    null being one, are ordered by id and then by hash, so repeated ids and repeated
    rows have a place of their own. Rows without an id come first. Other columns are
    ignored, and an empty table has no rows and no root.
    """
    original = {name: F.col(name) for name in LEAF_COLUMNS}
    now = row_hash(original | {"text": F.col("text") if present_text is None else present_text})
    hashed = stored(docs.select("doc_id", "lang", row_hash(original).alias("leaf"), now.alias("present")), "hashes")
    leaves = numbered(hashed, ["lang"], ["doc_id", "leaf"], "place")
    langs = numbered(leaves.groupBy("lang").agg(F.count("*").alias("width")), [], ["lang"], "tree")
    trees, widest = langs.agg(F.count("*"), F.coalesce(F.max("width"), F.lit(0))).first()
    named = langs.select(F.col("lang").alias("_lang"), "tree", "width")
    placed = stored(leaves.join(named, F.col("lang").eqNullSafe(F.col("_lang"))).drop("lang", "_lang"), "leaves")

    families, subroots = _built(placed.select("tree", "place", "width", F.col("leaf").alias("hash")), widest, trees)
    subroots = stored(subroots, "subroots")
    last = subroots.select(F.lit(LAST_TREE).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(trees).alias("width"), "hash")
    upper, roots = _built(last, trees, trees)
    root = roots.first()
    families = upper if families is None else families if upper is None else families.union(upper)

    leaves = placed.select("doc_id", "tree", "leaf", "present", *_above(0, trees)).withColumnRenamed("parent", "family")
    if families is None:  # a single row is its own root
        climbed = leaves.select("doc_id", "tree", "leaf", F.col("present").alias("folded"), F.lit("").alias("siblings"))
    else:
        climbed = _climb(leaves, stored(families, "families"))
    result = climbed.join(subroots.withColumnRenamed("hash", "subroot"), "tree")
    top = F.lit(root["hash"] if root else None).cast("string")
    return result.select(
        "doc_id",
        "leaf",
        "subroot",
        top.alias("root"),
        F.sha2(F.col("siblings").cast("binary"), 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"),
        (F.col("folded") == top).alias("verified"),
    )


def _climb(leaves: DataFrame, families: DataFrame) -> DataFrame:
    """``doc_id``, ``tree``, ``leaf``, the ``folded`` root and all ``siblings`` of each leaf.

    The recursive query runs over stored tables; its row limit is lifted while it runs.
    """
    spark = leaves.sparkSession
    members = F.collect_list(F.struct("slot", "doc_id", "tree", "leaf", "present"))
    groups = stored(leaves.groupBy("family").agg(members.alias("leaves")), "leaf-groups")
    names = {name: f"{name}_{uuid.uuid4().hex}" for name in ("groups", "families")}
    groups.createOrReplaceTempView(names["groups"])
    families.createOrReplaceTempView(names["families"])
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        climbed = stored(spark.sql(CLIMB.format(**names)), "climbed")
    finally:
        spark.conf.set(limit, before)
        for name in names.values():
            spark.catalog.dropTempView(name)

    first = families.select("family", "children")
    together = groups.join(first, "family").join(climbed, F.col("family") == F.col("start"))
    each = together.select("children", "siblings", F.explode(F.arrays_zip("leaves", "folded")).alias("_"))
    own = F.array_join(F.filter("children", lambda child, k: k != F.col("slot")), "")
    return each.select("children", "siblings", "_.leaves.*", "_.folded").select(
        "doc_id", "tree", "leaf", "folded", F.concat(own, F.lower(F.hex("siblings"))).alias("siblings")
    )
