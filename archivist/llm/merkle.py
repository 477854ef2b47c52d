"""A dataset manifest that proves single rows: a Merkle tree kept as content-addressed records.

Rows are leaves, grouped into trees; the trees' roots are the leaves of one
more tree, whose root stands for the whole dataset. Every node is the SHA-256
of its two children's digests as hex text, or of its only child's.

A record holds eight levels of a tree at once: its key is the digest of the
top node, its value the digests below, level by level. So a tree over billions
of rows is four records high. A proof descends from the root: a digit of the
row's rank picks the child in each record, the siblings on the way are
collected, and the segments are reversed to run from the leaf up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from archivist.llm.rows import stored

#: Levels of two-way branching in a record.
LEVELS = 8
#: Tables of up to so many records or roots, a few MB at most, are sent to every task.
BROADCAST_ROWS = 64


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its byte length, a colon and its text, or as `-` if it is null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(rows: DataFrame) -> DataFrame:
    """`rows` (tree, order, leaf, ...) with `tree_no`, `rank` in the tree and its size `n`.

    Ranges of the sorted rows are numbered on their own; the ranges' counts
    give each its place, so a tree with most of the rows takes many tasks.
    """
    ranges = stored(rows.repartitionByRange("tree", "order", "leaf").withColumn("part", F.spark_partition_id()), "leaves")
    counts = ranges.groupBy("part", "tree").agg(F.count(F.lit(1)).alias("rows"))
    # one row for each tree
    trees = counts.groupBy("tree").agg(F.sum("rows").alias("n")).withColumn("tree_no", F.row_number().over(Window.orderBy("tree")).cast("long") - 1)
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = counts.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).alias("c").join(
        trees.alias("t"), F.col("c.tree").eqNullSafe(F.col("t.tree"))).select(
        F.col("part").alias("_part"), F.col("c.tree").alias("_tree"), "before", "n", "tree_no")
    within = Window.partitionBy("part", "tree").orderBy("order", "leaf")
    numbered = ranges.withColumn("nth", F.row_number().over(within))
    placed = numbered.join(places, (F.col("part") == F.col("_part")) & F.col("tree").eqNullSafe(F.col("_tree")))
    return placed.withColumn("rank", F.col("before") + F.col("nth") - 1).drop("part", "_part", "_tree", "before", "nth")


def _levels(leaves: Column, whole: Column) -> Column:
    """The levels above `leaves`, these included: up to one node, or all `LEVELS` if the tree goes on (not `whole`)."""
    def above(levels: Column, _: Column) -> Column:
        last = F.element_at(levels, -1)
        pairs = F.transform(F.sequence(F.lit(0), F.size(last) - 1, F.lit(2)),
                            lambda i: F.sha2(F.concat(F.get(last, i), F.coalesce(F.get(last, i + 1), F.lit(""))), 256))
        return F.when(whole & (F.size(last) == 1), levels).otherwise(F.concat(levels, F.array(pairs)))
    return F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array(leaves), above)


def grow(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Trees over `nodes` (tree_no, n, rank, digest): their roots, and their records, lowest first.

    Roots are (tree_no, digest, height in records); a tree of one node is that
    node. Records are (digest, levels).
    """
    width, records, roots = 1 << LEVELS, [], []
    while True:
        roots.append(nodes.where("n = 1").select("tree_no", "digest", F.lit(len(records)).alias("height")))
        nodes = nodes.where("n > 1")
        if nodes.isEmpty():
            break
        blocks = nodes.groupBy("tree_no", (F.col("n") <= width).alias("whole"), F.ceil(F.col("n") / width).alias("n"),
                               F.shiftright("rank", LEVELS).alias("rank")).agg(
            F.array_sort(F.collect_list(F.struct(F.col("rank").alias("at"), "digest"))).alias("nodes"))
        built = stored(blocks.select("tree_no", "n", "rank", _levels(F.col("nodes.digest"), F.col("whole")).alias("levels")), "merkle")
        built = built.withColumn("digest", F.element_at("levels", -1)[0])
        records.append(built.select("digest", "levels"))
        nodes = built.select("tree_no", "n", "rank", "digest")
    out = roots[0]
    for more in roots[1:]:
        out = out.unionByName(more)
    return out, records


def _near(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def descend(requests: DataFrame, records: Sequence[DataFrame]) -> DataFrame:
    """`requests` (digest of a root, its height, rank of a leaf, ...) with `path`, the siblings from the leaf up.

    A sibling is (left, digest); the digest is null where a node is the only child.
    """
    found = requests.withColumn("path", F.array().cast("array<struct<left:boolean,digest:string>>"))
    for height in range(len(records), 0, -1):
        here = _near(records[height - 1].select(F.col("digest").alias("_address"), F.col("levels").alias("_levels")))
        digit = F.shiftright("rank", LEVELS * (height - 1)).bitwiseAND((1 << LEVELS) - 1).cast("int")
        siblings = F.expr("""transform(sequence(size(_levels) - 2, 0, -1), k -> named_struct(
            'left', shiftright(_digit, k) % 2 = 1, 'digest', get(_levels[k], shiftright(_digit, k) ^ 1)))""")
        met = F.col("_address").isNotNull()
        found = found.withColumn("_digit", digit).join(
            here, (F.col("digest") == F.col("_address")) & (F.col("height") >= height), "left").withColumns({
                "path": F.when(met, F.concat("path", siblings)).otherwise(F.col("path")),
                "digest": F.when(met, F.expr("_levels[0][_digit]")).otherwise(F.col("digest"))}).drop("_address", "_levels", "_digit")
    return found.withColumn("path", F.reverse("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that `leaf` leads to along `path`."""
    def up(node: Column, step: Column) -> Column:
        other = F.coalesce(step["digest"], F.lit(""))
        return F.sha2(F.when(step["left"], F.concat(other, node)).otherwise(F.concat(node, other)), 256)
    return F.aggregate(path, leaf, up)


def proofs(rows: DataFrame, tree: Column, order: Column, leaf: Column) -> DataFrame:
    """Build the manifest of `rows` and prove every row: row, leaf, subroot, root, path.

    `row` is a struct of all columns of `rows`, whatever their names. Rows with
    an equal `tree` form a tree, in the order of `order` and then `leaf`
    (nulls first); trees are ordered by `tree` (null first). Repeated rows are
    leaves of their own, and interchangeable. An empty table has no root and
    gives no rows. `folded(leaf, path)` is the root.
    """
    placed = stored(_placed(rows.select(F.struct("*").alias("row"), tree.alias("tree"), order.alias("order"), leaf.alias("leaf"))), "ranked")
    subroots, records = grow(placed.select("tree_no", "n", "rank", F.col("leaf").alias("digest")))
    subroots = stored(subroots, "subroots")
    tops = subroots.select(F.lit(0).alias("tree_no"), F.lit(subroots.count()).cast("long").alias("n"), F.col("tree_no").alias("rank"), "digest")
    root, top_records = grow(tops)
    top = root.first()
    if top is None:
        return placed.select("row", "leaf", F.lit("").alias("subroot"), F.lit("").alias("root"),
                             F.array().cast("array<struct<left:boolean,digest:string>>").alias("path"))
    asked = subroots.select("tree_no", F.col("height").alias("tree_height"), F.col("digest").alias("subroot"), F.col("tree_no").alias("rank"),
                            F.lit(top["digest"]).alias("digest"), F.lit(top["height"]).alias("height"))
    above = stored(descend(asked, top_records), "subroots").select("tree_no", "subroot", F.col("tree_height").alias("height"), F.col("path").alias("_above"))
    found = descend(placed.select("row", "leaf", "tree_no", "rank").join(_near(above), "tree_no").withColumn("digest", F.col("subroot")), records)
    return found.select("row", "leaf", "subroot", F.lit(top["digest"]).alias("root"), F.concat("path", "_above").alias("path"))
