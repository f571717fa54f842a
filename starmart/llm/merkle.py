"""A manifest that proves each row of a dataset: a Merkle tree for each group of rows, and one over their roots.

A row's leaf is the hash of its values. In each group the leaves stand in order of
the key; every two neighbours, at the end even one alone, are hashed to their
parent, until one node is left. The roots of the groups, in order of the group, are
hashed in the same way to the root of the dataset. With the hashes beside its way up,
each row can be checked against the root without reading any other row.

Spark hashes blocks of BLOCK neighbours at once: the first row below a node holds the
node's hash, so its sibling is always a fixed number of rows away. The roots of the
blocks are then the leaves of the next pass, so that no task sees more than a block.

Null values and empty ones have different leaves. Rows without a group are a group of
their own, before all others; rows without a key stand after the others of their
group; rows of equal key stand in order of their leaves. Without rows, the result is empty.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.operators.ordering import BUCKET, with_order_bucket

#: Levels of a tree that are hashed in one pass, and the rows that one block holds for it.
LEVELS = 12
BLOCK = 1 << LEVELS


def row_hash(values: Sequence[Column]) -> Column:
    """SHA-256 of values, each written as its length in bytes, a colon and its text, or as `-` where it is null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the hashes beside its way up."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(steps: Column) -> Column:
    """The hashes beside a leaf's way up, from the leaf to the root, in one text."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), "")


def build_manifest(rows: DataFrame, key: str, group: str, values: Sequence[str],
                   carry: Mapping[str, Column] | None = None) -> DataFrame:
    """(key, leaf, subroot, root, steps) of each row, and the columns of `carry`, which are computed from `rows`.

    `key` is a number. The languages, sources or other groups are sorted in one task, their rows are not.
    """
    carry = carry or {}
    leaves = rows.select(
        F.col(key).alias("_key"), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("_tree"),
        row_hash([F.col(v) for v in values]).alias("_hash"), F.struct(F.lit(0).alias("_"), *(
            column.alias(name) for name, column in carry.items())).alias("_carried"))
    trees, subroots = _prove(_numbered(stored(leaves, "manifest-leaves")))
    in_order = Window.orderBy("_tree")
    top = subroots.select(F.col("_tree").alias("_name"), F.lit("").alias("_tree"), "_hash",
                          (F.row_number().over(in_order) - 1).cast("long").alias("_position"),
                          F.count("*").over(Window.partitionBy()).alias("_nodes"))
    upper = _prove(stored(top, "manifest-subroots"))[0].select(
        F.col("_name").alias("_tree"), F.col("_hash").alias("_subroot"), F.col("_root").alias("_top"),
        F.col("_steps").alias("_upper"))
    return trees.join(upper, "_tree").select(
        F.col("_key").alias(key), F.col("_hash").alias("leaf"), F.col("_subroot").alias("subroot"),
        F.col("_top").alias("root"), F.concat("_steps", "_upper").alias("steps"),
        *(F.col("_carried")[name].alias(name) for name in carry))


def _numbered(leaves: DataFrame) -> DataFrame:
    """The leaves with their position in their tree, from 0, and the number of leaves there.

    Each tree is sorted in ranges of the key; rows without a key are dealt over ranges by their hash.
    """
    ranged = with_order_bucket(leaves, F.col("_key")).withColumn(
        "_part", F.when(F.col("_key").isNull(), F.substring("_hash", 1, 2)).otherwise(""))
    range_ = ["_tree", BUCKET, "_part"]
    in_tree = Window.partitionBy("_tree")
    sizes = ranged.groupBy(*range_).agg(F.count("*").alias("_size")).select(
        *range_, F.sum("_size").over(in_tree).alias("_nodes"),
        (F.sum("_size").over(in_tree.orderBy(BUCKET, "_part")) - F.col("_size")).alias("_before"))
    in_range = Window.partitionBy(*range_).orderBy(F.col("_key").asc_nulls_last(), "_hash")
    numbered = ranged.withColumn("_row", F.row_number().over(in_range)).join(sizes, range_)
    return stored(numbered.select(*leaves.columns, (F.col("_before") + F.col("_row") - 1).alias("_position"), "_nodes"),
                  "manifest-positions")


def _prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The leaves with the root of their tree and the steps towards it; and (_tree, _hash) of all roots."""
    passes = [leaves]
    largest = leaves.agg(F.max("_nodes")).first()[0] or 0
    while largest > 1:
        blocks = _hash_blocks(passes[-1]).where(f"_position % {BLOCK} = 0")
        passes.append(stored(blocks.select("_tree", F.col("_block").alias("_position"), F.col("_root").alias("_hash"),
                                           F.ceil(F.col("_nodes") / BLOCK).alias("_nodes")), "manifest-blocks"))
        largest = -(-largest // BLOCK)
    no_steps = F.array().cast("array<struct<before: string, after: string>>")
    proved = passes[-1].withColumns({"_root": F.col("_hash"), "_steps": no_steps})
    for lower in reversed(passes[:-1]):
        upper = proved.select("_tree", F.col("_position").alias("_block"), F.col("_root").alias("_top"),
                              F.col("_steps").alias("_upper"))
        joined = _hash_blocks(lower).join(upper, ["_tree", "_block"])
        proved = joined.select(*lower.columns, F.col("_top").alias("_root"), F.concat("_steps", "_upper").alias("_steps"))
    return proved, passes[-1].select("_tree", "_hash")


def _hash_blocks(nodes: DataFrame) -> DataFrame:
    """The nodes with the root of their block and the steps towards it."""
    block = nodes.withColumn("_block", F.expr(f"_position div {BLOCK}"))
    in_order = Window.partitionBy("_tree", "_block").orderBy("_position")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    block = block.withColumn("_node", F.col("_hash"))
    for level in range(LEVELS):
        stride = 1 << level
        first = F.expr(f"_position % {stride} = 0 and _nodes > {stride}")
        second = F.expr(f"_position div {stride} % 2 = 1")
        block = block.withColumns({
            "_before": F.when(second, F.lag("_node", stride).over(in_order)),
            "_after": F.when(~second, F.lead("_node", stride).over(in_order))})
        step = F.struct(*(F.coalesce(F.col(f"_{side}"), F.lit("")).alias(side) for side in ("before", "after")))
        block = block.withColumn(f"_step{level}", F.when(first, step)).withColumn(
            "_node", F.when(first & ~second, F.sha2(F.concat("_node", f"_step{level}.after"), 256)).otherwise(F.col("_node")))
    # The first row below a node knows the node's siblings; the rows after it take them over.
    steps = F.array(*(F.last(f"_step{level}", ignorenulls=True).over(so_far) for level in range(LEVELS)))
    return block.select(*nodes.columns, "_block", F.first("_node").over(so_far).alias("_root"),
                        F.filter(steps, lambda step: step.isNotNull()).alias("_steps"))
