"""A manifest of digests that proves which documents a data set holds.

Documents are the leaves of one tree per group, here per language.  Every ``FAN_OUT``
consecutive nodes become one node whose digest covers theirs, until one is left; the
groups' roots are merged in the same way into a single root.  Who knows the root can
check any document with the digests beside its path, without the other documents.

A manifest is a folder.  ``leaves`` has a row per document; ``levels`` and ``top``
hold a record for each inner node, found by its digest, that lists its children;
``groups`` and ``root`` name the roots.  Proofs are made for all requested leaves
at once: nodes are followed downwards from the root, each carrying the digests that
were passed by, so what many leaves share is looked up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm.ranks import positions_in_order
from regulars.session import stored

FAN_OUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before string, after string>>"


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of some values.  Each counts as its length in UTF-8 bytes, a colon and
    its text, or as a dash if null, so no two lists of values are read alike."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _height(leaves: str) -> Column:
    """Levels above the leaves of a tree: the digits of its last position."""
    return F.when(F.col(leaves) > 1, F.length(F.conv(F.col(leaves) - 1, 10, FAN_OUT))).otherwise(0)


def _highest(trees: DataFrame) -> int:
    return trees.agg(F.max("height")).first()[0] or 0


def _merge(nodes: DataFrame, folder: str) -> DataFrame:
    """Build trees over nodes ``(tree, position, height, digest)``, where ``height``
    is that of the tree.  Store a record per inner node and return the roots."""
    roots = nodes.where("height = 0")
    for level in range(1, _highest(nodes) + 1):
        children = F.sort_array(F.collect_list(F.struct("position", "digest")))["digest"]
        above = F.floor(F.col("position") / FAN_OUT).alias("position")
        merged = nodes.where(F.col("height") >= level).groupBy("tree", "height", above).agg(children.alias("children"))
        merged = merged.withColumn("digest", F.sha2(F.array_join("children", ""), 256))
        merged.write.parquet(f"{folder}/level={level}")
        nodes = nodes.sparkSession.read.schema(merged.schema).parquet(f"{folder}/level={level}").drop("children")
        roots = roots.unionByName(nodes.where(F.col("height") == level))
    return roots


def write_manifest(documents: DataFrame, folder: str, fields: tuple[str, ...] = FIELDS, group: str = "lang", key: str = "doc_id", keep: tuple[str, ...] = ()) -> None:
    """Write the manifest of some documents.

    Leaves cover ``fields`` and ascend by ``key`` in each ``group``; null is a group
    of its own and comes first.  Rows with the same key are leaves of their own, in
    the order of their digests.  Columns in ``keep`` are stored with the leaves, all
    others are ignored.  Without documents there are no groups and no root.
    """
    spark = documents.sparkSession
    leaves = documents.select(F.col(group).alias("tree"), F.col(key).alias("key"), leaf_digest([F.col(f) for f in fields]).alias("digest"), *keep)
    leaves = stored(leaves, "leaves")  # sorting reads them twice, the texts only once
    placed = positions_in_order(leaves, ["key", "digest"], "position", "leaves", "tree")
    placed.withColumn("height", _height("leaves")).drop("leaves").write.parquet(f"{folder}/leaves")
    ordered = spark.read.parquet(f"{folder}/leaves")
    roots = _merge(ordered.select("tree", "position", "height", "digest"), f"{folder}/levels")
    groups = positions_in_order(roots.select("tree", "height", "digest"), ["tree"], "position", "groups")
    groups.write.parquet(f"{folder}/groups")
    top = spark.read.parquet(f"{folder}/groups").select(F.lit(0).alias("tree"), "position", _height("groups").alias("height"), "digest")
    _merge(top, f"{folder}/top").write.parquet(f"{folder}/root")


def _beside(children: str | Column, at: Column) -> Column:
    """The digests before and after one of some children."""
    nodes = F.col(children) if isinstance(children, str) else children
    return F.struct(F.array_join(F.slice(nodes, F.lit(1), at), "").alias("before"), F.array_join(F.slice(nodes, at + 2, F.lit(FAN_OUT)), "").alias("after"))


def _records(spark: SparkSession, folder: str, level: int) -> DataFrame:
    """What the nodes of a level consist of; equal nodes have one record."""
    found = spark.read.parquet(f"{folder}/level={level}").select(F.col("digest").alias("_digest"), "children")
    return found.dropDuplicates(["_digest"])


def _descend(nodes: DataFrame, folder: str, highest: int, lowest: int, wanted: DataFrame | None = None) -> DataFrame:
    """Replace roots ``(tree, position, height, digest, path, ...)``, none above height
    ``highest``, by the nodes at height ``lowest`` below them; lower ones stay.  With
    ``wanted``, leaves as ``(tree, position)``, only nodes above one are followed."""
    for level in range(highest, lowest, -1):
        opened = nodes.join(_records(nodes.sparkSession, folder, level), (F.col("digest") == F.col("_digest")) & (F.col("height") == level), "left")

        def child(digest: Column, i: Column) -> Column:
            path = F.concat("path", F.array(_beside("children", i)))
            return F.struct((F.col("position") * FAN_OUT + i).alias("position"), F.lit(level - 1).alias("height"), digest.alias("digest"), path.alias("path"))

        own = F.array(F.struct("position", "height", "digest", "path"))
        others = [c for c in nodes.columns if c not in ("position", "height", "digest", "path")]
        nodes = opened.select(*others, F.explode(F.coalesce(F.transform("children", child), own)).alias("_node")).select(*others, "_node.*")
        if wanted is not None:
            above = wanted.select(F.col("tree").alias("_tree"), F.floor(F.col("position") / FAN_OUT ** (level - 1)).alias("_position")).distinct()
            nodes = nodes.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("position") == F.col("_position")), "left_semi")
    return nodes


def prove(spark: SparkSession, folder: str, wanted: Column | None = None) -> DataFrame:
    """``(key, leaf, subroot, root, path, ...)`` for the leaves that meet ``wanted``, a
    condition on ``key``, ``tree`` (the group) or the columns kept, or for all leaves.

    ``path`` leads from the leaf to the root: for each level, the joined digests of
    the node's siblings before and after it.
    """
    leaves, groups, root = (spark.read.parquet(f"{folder}/{t}") for t in ("leaves", "groups", "root"))
    requests = leaves if wanted is None else leaves.where(wanted)
    start = {"position": F.lit(0).cast("long"), "path": F.array().cast(PATH)}
    tops = _descend(root.withColumns(start | {"root": F.col("digest")}), f"{folder}/top", _highest(root), 0)
    subroots = groups.select("tree", "height", "position").join(tops.drop("tree", "height"), "position").withColumns({"position": start["position"], "subroot": F.col("digest")})
    parents = _descend(subroots, f"{folder}/levels", _highest(groups), 1, None if wanted is None else requests.select("tree", "position"))
    if _highest(groups):
        parents = parents.join(_records(spark, f"{folder}/levels", 1), (F.col("digest") == F.col("_digest")) & (F.col("height") == 1), "left")
    else:
        parents = parents.withColumn("children", F.lit(None).cast("array<string>"))
    parents = parents.select(F.col("tree").alias("_tree"), F.col("position").alias("_parent"), "children", "path", "subroot", "root")

    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.floor(F.col("position") / FAN_OUT) == F.col("_parent"))
    digit = (F.col("position") % FAN_OUT).cast("int")
    lowest = F.when(F.col("children").isNotNull(), F.array(_beside("children", digit))).otherwise(F.array().cast(PATH))
    kept = [c for c in leaves.columns if c not in ("tree", "key", "digest", "position", "height")]
    return requests.join(parents, same).select("key", F.col("digest").alias("leaf"), "subroot", "root", F.concat(lowest, F.reverse("path")).alias("path"), *kept)


def fold(leaf: str, path: str = "path") -> Column:
    """The root that a leaf and the siblings on its path give."""
    return F.aggregate(path, F.col(leaf), lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def siblings(path: str = "path") -> Column:
    """All digests on a path, from leaf to root and left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")
