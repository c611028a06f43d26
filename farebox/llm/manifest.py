"""Merkle manifest: one root hash for a dataset, with a short proof for each of its rows.

Rows are hashed as leaves. Every 16 consecutive nodes of a level form a run, and
the hash of their joined hex digests is their parent. Each group of rows has a
tree of its own, and the groups' roots form one more tree above.

Aligned blocks of 256 nodes keep a level as one string of hex digests. Parents are
hashes of its fixed-width substrings, and the siblings of a node are the substrings
beside it. The blocks' roots are the nodes of the next, much smaller round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.stored import stored

#: Nodes under one parent, nodes in one block, and hex digits in one digest.
RUN, BLOCK, DIGEST = 16, 256, 64


def joined_hash(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts' UTF-8 bytes, one after another."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_hash(*values: Column) -> Column:
    """Hash of a row: each value as its byte count, a colon and its text, or as `-` where it is null."""
    texts = [value.cast("string") for value in values]
    return joined_hash(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the siblings on its path. It is the manifest's root only for the leaf listed there."""
    return F.aggregate(path, leaf, lambda node, step: joined_hash(step["before"], node, step["after"]))


def _looked_up(rows: DataFrame, table: DataFrame, group: list[str], own: str, key: str) -> DataFrame:
    """Add a table's columns to the rows of the same group, nulls equal, whose `own` is the table's `key`."""
    named = table.withColumnsRenamed({c: f"{c} there" for c in (*group, key)})
    same = [F.col(c).eqNullSafe(F.col(f"{c} there")) for c in group]
    return rows.join(named, [*same, F.col(own) == F.col(f"{key} there")]).drop(*(f"{c} there" for c in (*group, key)))


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add place (from 0, ascending by order within the group) and size (rows in the group).

    Rows are dealt by ranges of group and order, so a group of any size spreads
    over many tasks. Each task numbers its rows, and a small table of row counts
    per task and group says where a task's numbers begin.
    """
    keys = [*group, *order]
    rows = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id()), "manifest")
    rows = rows.withColumn("task", F.shiftright("row", 33))
    parts = rows.groupBy(*group, "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    parts = parts.withColumns({"size": F.sum("n").over(whole), "before": F.sum("n").over(whole.orderBy("task")) - F.col("n")})
    placed = _looked_up(rows, parts, group, "task", "task").withColumn("place", F.col("before") + F.col("row") - F.col("first"))
    return placed.drop("row", "task", "first", "n", "before")


def _parents(level: Column) -> Column:
    starts = F.sequence(F.lit(1), F.length(level), F.lit(RUN * DIGEST))
    return F.array_join(F.transform(starts, lambda at: joined_hash(F.substring(level, at, F.lit(RUN * DIGEST)))), "")


def _siblings(level: Column, number: Column) -> Column:
    """What stands before and after a node within its run."""
    inside = number % RUN
    return F.struct(
        F.substring(level, (number - inside) * DIGEST + 1, inside * DIGEST).alias("before"),
        F.substring(level, (number + 1) * DIGEST + 1, (RUN - 1 - inside) * DIGEST).alias("after"),
    )


def _rounds(nodes: DataFrame, group: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """Fold nodes (group, place, size, digest, also) into one root per group.

    Returns the blocks of every round, lowest first, and the roots. A level is
    hashed only while its group has several nodes in it.
    """
    rounds, size = [], None
    while size is None or size > 1:
        members = F.array_sort(F.collect_list(F.struct("place", "digest", "also")))
        blocks = nodes.groupBy(*group, "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(members.alias("members"))
        blocks = blocks.withColumn("level", F.array_join(F.transform("members", lambda m: m["digest"]), ""))
        blocks = blocks.withColumn("upper", F.when(F.col("size") > 1, _parents(F.col("level"))))
        blocks = blocks.withColumn("top", F.coalesce(F.when(F.col("size") > RUN, _parents(F.col("upper"))), "upper", "level"))
        blocks = stored(blocks, "manifest")
        rounds.append(blocks)
        size = -(-(blocks.agg(F.max("size")).first()[0] or 0) // BLOCK)
        fewer = F.ceil(F.col("size") / BLOCK).alias("size")
        nodes = blocks.select(*group, F.col("block").alias("place"), fewer, F.col("top").alias("digest"), F.lit(None).cast("string").alias("also"))
    return rounds, nodes.select(*group, "digest")


def _with_path(node: Column, number: Column) -> Column:
    """A block's member with its siblings in the block's levels, followed by the path of the block itself."""
    size = F.col("size")
    low, high = _siblings(F.col("level"), number), _siblings(F.col("upper"), F.floor(number / RUN).cast("int"))
    steps = F.when(size > RUN, F.array(low, high)).when(size > 1, F.array(low)).otherwise(F.slice("path", 1, 0))
    return F.struct(*(node[c].alias(c) for c in ("place", "digest", "also")), F.concat(steps, "path").alias("path"))


def _paths(rounds: list[DataFrame], group: list[str], above: DataFrame, known: list[str]) -> DataFrame:
    """Give each node of the lowest round its siblings up to the root, from its group's row in `above` (known, path)."""
    above = above.withColumn("place", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        met = _looked_up(blocks, above.drop("digest", "also"), group, "block", "place")
        above = met.select(*group, *known, F.inline(F.transform("members", _with_path)))
    return above


def dataset_manifest(rows: DataFrame, columns: list[str], group: str, order: str, also: Column | None = None) -> DataFrame:
    """Hash a dataset and return one row per row of it.

    Columns: the group and order columns under their names, leaf, subroot (the
    group's root), root (of the whole dataset), path (the siblings before and after
    the leaf and each node above it) and also, a value of the caller's choice that
    is carried along. Leaves ascend by `order` within their group and groups by
    their value, nulls first. Nulls are hashed apart from empty texts. Rows with
    equal order values are placed by their hash, and repeated rows are leaves of
    their own. Further columns are ignored, and an empty table gives no rows.
    """
    carried = F.struct(F.col(order).alias("key"), (F.lit(None) if also is None else also).alias("value"))
    leaves = rows.select(F.col(group).alias("part"), F.col(order).alias("key"), leaf_hash(*(F.col(c) for c in columns)).alias("digest"), carried.alias("also"))
    rounds, subroots = _rounds(numbered(leaves, ["part"], ["key", "digest"]), ["part"])

    groups = numbered(subroots.withColumn("also", F.struct("part")), [], ["part"])
    upper, root = _rounds(groups, [])
    none = F.array().cast("array<struct<before: string, after: string>>")
    top = _paths(upper, [], root.select(F.col("digest").alias("root"), none.alias("path")), ["root"])
    known = top.select(F.col("also.part").alias("part"), F.col("digest").alias("subroot"), "root", "path")
    proofs = _paths(rounds, ["part"], known, ["subroot", "root"])
    return proofs.select(
        F.col("also.key").alias(order), F.col("part").alias(group), F.col("digest").alias("leaf"), "subroot", "root", "path", F.col("also.value").alias("also")
    )
