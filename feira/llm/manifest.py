"""Merkle manifest of a dataset: one root digest vouches for every row, and a short proof ties each row to it.

Rows are the leaves of one tree for each group, in ascending order.  Every eight consecutive nodes (the last ones of a
level may be fewer) hash to one node of the next level, up to the group's own root; the groups' roots are the leaves of
the last tree, whose top is the root of the dataset.

Proofs are found by pointer jumping.  Every inner node starts with a pointer to its parent and the siblings it needs to
compute it.  Joining the pointers with themselves doubles the distance to the ancestor that a node points to and appends
that ancestor's siblings, so a tree of height h takes log2(h) joins.  Leaves come last: each takes the finished
pointer of its parent, so that no long proof is ever shuffled for a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.llm.storage import written

FANOUT = 8
TOP = "top"


def digest(text: Column) -> Column:
    """SHA-256 in lowercase hex of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: for each value its length in UTF-8 bytes, a colon and the value; a dash for null."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _node(tree: Column | str, level: Column | int, position: Column) -> Column:
    level = F.lit(level) if isinstance(level, int) else level
    return F.concat_ws("/", level, position, tree)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add position, the place of each row in its ``tree`` from 0, and n, the number of rows of that tree.

    Rows are sorted across partitions and numbered there; the numbers of the partitions before are added afterwards, so
    that no tree goes through one task.
    """
    placed = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = written(placed.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "ordered")
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("here"))
    tree = Window.partitionBy("tree")
    before = F.sum("here").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("here").over(tree).alias("n"))
    return placed.join(shifts, ["tree", "part"]).withColumn("position", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def _runs(nodes: DataFrame) -> DataFrame:
    """Every inner node above ``nodes`` (tree, position, n, node, digest) with its children, and its level from 1."""
    most, level, found = nodes.agg(F.max("n")).first()[0] or 0, 0, []
    while most > 1:
        most, level = -(-most // FANOUT), level + 1
        groups = nodes.where("n > 1").groupBy("tree", F.expr(f"position div {FANOUT}").alias("position"), F.expr(f"(n + {FANOUT - 1}) div {FANOUT}").alias("n"))
        runs = groups.agg(F.sort_array(F.collect_list(F.struct(F.col("position").alias("at"), "node", "digest"))).alias("children"))
        names = {"node": _node(F.col("tree"), level, F.col("position")), "digest": digest(F.concat_ws("", "children.digest")), "level": F.lit(level)}
        nodes = written(runs.withColumns(names), "runs")
        found.append(nodes)
    if not found:
        nothing = "array<struct<at: bigint, node: string, digest: string>>"
        return nodes.limit(0).select("tree", "position", "n", F.lit(None).cast(nothing).alias("children"), "node", "digest", F.lit(0).alias("level"))
    runs = found[0]
    for more in found[1:]:
        runs = runs.union(more)
    return runs


def _step(children: Column, slot: Column) -> Column:
    """The digests before and after the child in ``slot``, from 0."""
    digests = F.transform(children, lambda child: child["digest"])
    return F.struct(
        F.concat_ws("", F.slice(digests, F.lit(1), slot)).alias("before"),
        F.concat_ws("", F.slice(digests, slot + 2, F.lit(FANOUT))).alias("after"),
    )


def _pointers(runs: DataFrame) -> DataFrame:
    """Each inner node's path to the root: (node, path), found by doubling the distance of its pointer."""
    pointers = written(
        runs.select("node", "level", "children", F.posexplode("children").alias("slot", "child"))
        .where("child.node is not null")
        .select("child.node", F.col("node").alias("ancestor"), (F.col("level") - 1).alias("level"), F.array(_step(F.col("children"), F.col("slot"))).alias("path")),
        "pointers",
    )
    height, reached = runs.agg(F.max("level")).first()[0] or 0, 1
    while reached < height:
        # Whoever is an ancestor now has at least ``reached`` levels below it.
        ancestors = pointers.where(F.col("level") >= reached).select(F.col("node").alias("ancestor"), F.col("ancestor").alias("next"), F.col("path").alias("more"))
        jumped = pointers.join(ancestors, "ancestor", "left")
        path = F.when(F.col("more").isNull(), F.col("path")).otherwise(F.concat("path", "more"))
        pointers = written(jumped.select("node", F.coalesce("next", "ancestor").alias("ancestor"), "level", path.alias("path")), "pointers")
        reached *= 2
    return pointers.select("node", "path")


def merkle_proofs(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add subroot, root and path to ``leaves``, whose column ``leaf`` holds the digests of their rows.

    There is one tree for each value of ``group``, null first and then by its text; within it, leaves ascend by
    ``order``, null first and ties by digest.  ``path`` lists for each level up to the root the digests before and after
    the node, and is empty where a single leaf is the whole dataset.  Repeated rows are leaves of their own.  Own
    columns named subroot, root or path are replaced; others are returned as they are.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    rows = leaves.select(key.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct(*[leaves[c] for c in leaves.columns]).alias("row"))
    rows = numbered(written(rows, "leaves"), ["order", "digest"])
    # Only a leaf that is its tree's root needs a name, as a leaf of the last tree.
    rows = rows.withColumn("node", F.when(F.col("n") == 1, _node(F.col("tree"), 0, F.col("position"))))
    runs = _runs(rows.select("tree", "position", "n", "node", "digest"))
    subroots = written(rows.where("n = 1").select("tree", "node", "digest").union(runs.where("n = 1").select("tree", "node", "digest")), "subroots")
    last = numbered(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("order"), "node", "digest"), ["order"])
    last_runs = _runs(last.select("tree", "position", "n", "node", "digest"))
    root = (last_runs.where("n = 1") if last_runs.head(1) else subroots).select("digest").first()

    # Levels of the last tree stand above those of all others.
    height = runs.agg(F.max("level")).first()[0] or 0
    pointers = _pointers(runs.union(last_runs.withColumn("level", F.col("level") + height)))
    parents = runs.where("level = 1").select("node", "children").join(pointers, "node", "left")
    alone = pointers.join(rows.where("n = 1").select("node"), "node", "left_semi").select("node", F.lit(None).cast(runs.schema["children"].dataType).alias("children"), "path")
    above = parents.select("node", "children", "path").union(alone).withColumnRenamed("node", "above")

    rows = rows.withColumn("above", F.coalesce("node", _node(F.col("tree"), 1, F.expr(f"position div {FANOUT}"))))
    found = rows.select("tree", "position", "row", "above").join(above, "above", "left").join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    own = F.when(F.col("children").isNotNull(), F.array(_step(F.col("children"), (F.col("position") % FANOUT).cast("int"))))
    none = F.array().cast("array<struct<before: string, after: string>>")
    path = F.concat(F.coalesce(own, none), F.coalesce("path", none))
    kept = [F.col("row")[c].alias(c) for c in leaves.columns if c.lower() not in ("subroot", "root", "path")]
    return found.select(*kept, "subroot", F.lit(root and root[0]).cast("string").alias("root"), path.alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to; it is the dataset's own only for the leaf that the path was made for."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def proof_digest(path: Column) -> Column:
    """Digest of all digests of a path, level by level."""
    return digest(F.concat_ws("", F.transform(path, lambda step: F.concat(step["before"], step["after"]))))
