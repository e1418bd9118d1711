"""A manifest of a dataset as hash trees: every row proves that it belongs, and any change shows.

The rows of each partition of the dataset (say, each language) are the leaves of a tree, and the roots
of these trees are the leaves of one more. Nodes live in tables, so a level is a join and an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticketlens.llm.tables import parked

FAN_OUT = 8
#: What a node is hashed with on one level: the texts of its siblings to the left and to the right.
PATH = "array<struct<left:string,right:string>>"


def digest(parts: Column) -> Column:
    """The SHA-256 in lower-case hexadecimal of an array of strings, joined without a mark between."""
    return F.sha2(F.array_join(parts, ""), 256)


def row_digest(*values: Column) -> Column:
    """A row's leaf: each value as its length in bytes, a colon and its text; a null as a dash. So no two
    different rows give the same text to hash."""
    field = lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
    return digest(F.array(*(field(v.cast("string")) for v in values)))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with its siblings up to the root."""
    return F.aggregate(path, leaf, lambda node, level: digest(F.array(level["left"], node, level["right"])))


def numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """Adds each row's `place` from 0 within its `tree` and the tree's `size`.

    The rows are range-sorted over all trees, so a tree that holds most rows is split over many tasks;
    what comes before a task's rows is added from one count per task and tree.
    """
    sorted_rows = leaves.orderBy("tree", *order).select("*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_row"))
    placed = parked(sorted_rows, "manifest-leaves")
    tree = Window.partitionBy("tree")
    counts = placed.groupBy("tree", "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    starts = counts.select("tree", "_task", (F.sum("_n").over(tree.orderBy("_task")) - F.col("_n") - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    return placed.join(starts, ["tree", "_task"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_task", "_row", "_shift")


def grown(leaves: DataFrame, fan_out: int = FAN_OUT) -> tuple[list[DataFrame], DataFrame]:
    """The inner nodes of all trees level by level, and each tree's root with its height.

    On each level the first node of every run of `fan_out` computes the places of its siblings. An
    equijoin fetches their digests, and the run becomes its parent: `tree`, `place`, `size` (of the
    parent's level) and `members`, the digests below it. `leaves` has `tree`, `place`, `size` and `node`.
    """
    levels: list[DataFrame] = []
    roots = leaves.where("size = 1").select("tree", F.col("node").alias("root"), F.lit(0).alias("height"))
    nodes = leaves.where("size > 1").select("tree", "place", "size", "node")
    while not nodes.isEmpty():
        slot_zero = nodes.where(F.col("place") % fan_out == 0)
        siblings = F.sequence(F.col("place"), F.least(F.col("place") + fan_out, "size") - 1)
        wanted = slot_zero.select("tree", F.col("place").alias("first"), "size", F.explode(siblings).alias("place"))
        runs = wanted.join(nodes.select("tree", "place", "node"), ["tree", "place"]).groupBy("tree", "first", "size").agg(F.sort_array(F.collect_list(F.struct("place", "node")))["node"].alias("members"))
        level = parked(runs.select("tree", (F.col("first") / fan_out).cast("long").alias("place"), F.ceil(F.col("size") / fan_out).alias("size"), "members"), "manifest-level")
        levels.append(level)
        parents = level.select("tree", "place", "size", digest(F.col("members")).alias("node"))
        roots = roots.union(parents.where("size = 1").select("tree", "node", F.lit(len(levels))))
        nodes = parents.where("size > 1")
    return levels, roots


def _below(members: Column, slot: Column) -> Column:
    """The one level of a path that leads from the member in a slot to the node above it."""
    side = lambda start, length: F.array_join(F.slice(members, start, length), "")
    return F.array(F.struct(side(F.lit(1), slot).alias("left"), side(slot + 2, F.size(members)).alias("right")))


def proven(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fan_out: int = FAN_OUT) -> DataFrame:
    """Adds to each leaf its `path` to the root, and further columns of `tops` about its tree.

    `tops` has a row for each tree: `tree`, `height`, the `path` that goes on from the tree's root, and
    what else is to be known. Going down, each node hands its path to the members below it, so the paths
    are only as many as the nodes; the leaves meet those of their parents.
    """
    further = [c for c in tops.columns if c not in ("tree", "height", "path")]
    place = F.lit(0).cast("long").alias("place")
    at = lambda height: tops.where(F.col("height") == height).select("tree", place, "path", *further)
    above = at(len(levels))
    for height in range(len(levels) - 1, 0, -1):
        met = levels[height].select("tree", "place", "members").join(above, ["tree", "place"])
        spread = met.select("tree", "place", "path", "members", *further, F.explode(F.sequence(F.lit(0), F.size("members") - 1)).alias("slot"))
        above = spread.select("tree", (F.col("place") * fan_out + F.col("slot")).alias("place"), F.concat(_below(F.col("members"), F.col("slot")), "path").alias("path"), *further).union(at(height))
    alone = leaves.where("size = 1").join(at(0).drop("place"), "tree")
    if not levels:
        return alone
    parents = levels[0].select("tree", "place", "members").join(above, ["tree", "place"]).withColumnRenamed("place", "parent")
    met = leaves.where("size > 1").withColumn("parent", (F.col("place") / fan_out).cast("long")).join(parents, ["tree", "parent"])
    whole = F.concat(_below(F.col("members"), (F.col("place") % fan_out).cast("int")), "path")
    return met.withColumn("path", whole).select(alone.columns).union(alone)


def manifest(rows: DataFrame, tree: str, key: str, leaf: str = "leaf", fan_out: int = FAN_OUT) -> DataFrame:
    """All columns of `rows`, with `subroot` (the root of the row's tree), `root` (that of the dataset)
    and `path`, the siblings from the leaf to the root.

    Each value of the column `tree`, null included, has a tree whose leaves ascend by `key`; equal keys,
    null ones first, ascend by leaf, and repeated rows are leaves of their own. While a level has several
    nodes, every `fan_out` neighbours become their digest, the last run also with fewer or one. The trees'
    roots, by tree name with null first, are the leaves of the dataset's tree. A tree or dataset of one
    leaf has this leaf for its root. An empty table gives no rows. `rows` is computed once.
    """
    # A null name sorts first and equals itself in joins.
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    source = parked(rows.select(name.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("node"), F.struct(*rows.columns).alias("row"), F.rand(0).alias("tie")), "manifest-rows")
    leaves = numbered(source, "key", "node", "tie")
    levels, roots = grown(leaves, fan_out)
    roots = parked(roots, "manifest-roots")

    trees = numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("node"), "height"), "name")
    top_levels, top = grown(trees, fan_out)
    tops = proven(trees, top_levels, top.select("tree", "height", F.expr(f"cast(array() as {PATH})").alias("path"), "root"), fan_out)
    tops = parked(tops.select(F.col("name").alias("tree"), trees["height"], "path", F.col("node").alias("subroot"), "root"), "manifest-trees")
    return proven(leaves, levels, tops, fan_out).select("row.*", "subroot", "root", "path")
