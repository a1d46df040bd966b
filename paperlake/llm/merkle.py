"""A Merkle manifest of a table: one root hash, and a proof of membership for every row.

The digests of a group's rows, in order, are hashed together by twos, level by
level, until one is left; the groups' last digests are hashed together in the
same way into the root.

Only every ``LEVELS`` levels are stored.  A proof needs the levels between them
too, so these are computed again, one aligned subtree at a time, from the stored
nodes below: its nodes give their siblings and are then forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlake.llm.store import written
from paperlake.session import bound_arrow_batches

LEVELS = 8


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: ``-`` for each null, else the value's size in UTF-8 bytes, ``:`` and the value."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def _parents(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[i:i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]


def _height(nodes: int, step: int) -> int:
    """Levels above this many nodes of a tree, up to the next stored one."""
    return min((nodes - 1).bit_length(), step)


def _placed(rows: DataFrame, order: list[str], keep: list[str]) -> DataFrame:
    """Store ``rows`` with each one's place ``at`` in its tree and the tree's ``size``.

    Ranges of rows are sorted and counted by themselves, so that a tree can be
    much larger than a task.
    """
    by = ["tree", *order, "digest"]
    rows = written(rows.repartitionByRange(*by).sortWithinPartitions(*by).select(
        "tree", "digest", *keep, F.monotonically_increasing_id().alias("row")), "leaves")
    part = F.shiftright("row", 33).alias("part")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"))
    return rows.withColumn("part", part).join(ranges, ["tree", "part"]).select(
        "tree", (F.col("row") + F.col("shift")).alias("at"), "size", "digest", *keep)


def _blocks(nodes: DataFrame, step: int, keep: list[str] = ()) -> DataFrame:
    """The nodes of each aligned subtree, in order: at most two to the power of ``step``."""
    return nodes.groupBy("tree", F.shiftright("at", step).alias("at")).agg(
        F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("at", "digest", *keep))).alias("nodes"))


def _fold(batches: Iterator[pa.RecordBatch], step: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tops = []
        for nodes, size in zip(batch.column(3).to_pylist(), batch.column(2).to_pylist()):
            for _ in range(_height(size, step)):
                nodes = _parents(nodes)
            tops.append(nodes[0])
        sizes = [-(-n // (1 << step)) for n in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(tops, pa.string())],
                                         names=["tree", "at", "size", "digest"])


def _stored_levels(leaves: DataFrame, step: int) -> list[DataFrame]:
    """The leaves and every ``step``-th level above; the last one has a node for each tree."""
    levels, most = [leaves], leaves.agg(F.max("size")).first()[0] or 1
    while len(levels) == 1 or most > 1:
        blocks = _blocks(levels[-1], step).withColumn("nodes", F.col("nodes.digest"))
        levels.append(written(blocks.mapInArrow(lambda b: _fold(b, step), "tree string, at bigint, size bigint, digest string"), "nodes"))
        most = -(-most // (1 << step))
    return levels


def _siblings(batches: Iterator[pa.RecordBatch], step: int) -> Iterator[pa.RecordBatch]:
    """The steps from every node of a subtree to the root; ``above`` holds those from the subtree's top."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            nodes, above = row.column(1).flatten().field("digest").to_pylist(), row.column(4).to_pylist()[0]
            steps, level = [], nodes
            for _ in range(_height(row.column(3)[0].as_py(), step)):
                steps.append([(level[i - 1], "") if i % 2 else ("", level[i + 1] if i + 1 < len(level) else "")
                              for i in range(len(level))])
                level = _parents(level)
            ways = [s for i in range(len(nodes)) for s in (
                *(sides[i >> j] for j, sides in enumerate(steps)), *((s["before"], s["after"]) for s in above))]
            length = len(steps) + len(above)
            pairs = pa.StructArray.from_arrays([pa.array([s[k] for s in ways], pa.string()) for k in (0, 1)],
                                               names=["before", "after"])
            paths = pa.ListArray.from_arrays(pa.array(range(0, len(ways) + 1, length) if length else [0] * (len(nodes) + 1),
                                                      pa.int32()), pairs)
            yield pa.RecordBatch.from_arrays(
                [row.column(0), row.column(1), row.column(2), pa.ListArray.from_arrays(pa.array([0, len(nodes)], pa.int32()), paths)],
                names=["tree", "nodes", "subroot", "paths"])


def _paths(levels: list[DataFrame], tops: DataFrame, step: int, keep: list[str]) -> DataFrame:
    """Extend the paths of the trees' tops down to their leaves."""
    for k in range(len(levels) - 2, -1, -1):
        blocks = _blocks(levels[k], step, keep if k == 0 else [])
        rows = blocks.join(tops.withColumnRenamed("path", "above"), ["tree", "at"]).select(
            "tree", "nodes", "subroot", "size", "above")
        nodes = rows.schema["nodes"].dataType.simpleString()
        found = rows.mapInArrow(lambda b: _siblings(b, step), f"tree string, nodes {nodes}, subroot string, "
                                           "paths array<array<struct<before: string, after: string>>>")
        tops = found.select("tree", "subroot", F.explode(F.arrays_zip("nodes", "paths")).alias("x")).select(
            "tree", "subroot", "x.nodes.*", F.col("x.paths").alias("path"))
    return tops


def membership_proofs(rows: DataFrame, group_col: str, order_col: str, digest_col: str,
                      keep: list[str] = (), levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``rows``; returns ``digest_col, subroot, root, path`` and the columns ``keep``.

    ``path`` leads from a row's digest to the root.  Each step is ``(before,
    after)``, the sibling on either side, or empty text: the next digest is the
    SHA-256 of ``before``, the current one and ``after``, all in hexadecimal.

    Every ``levels``-th level of a tree is stored.

    Groups follow each other by their UTF-8 bytes, a null group first.  Rows of a
    group are ordered by ``order_col``, nulls first, and equal ones by their
    digest, so repeated rows are leaves of their own.  A group's only row is its
    subroot, and the only group's subroot is the root.  An empty table has no
    proofs.  The text of a row takes part in its digest only, however long it is.
    """
    bound_arrow_batches(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    own = rows.select(tree.alias("tree"), F.col(order_col).alias("_order"), F.col(digest_col).alias("digest"),
                      *[F.col(c).alias(f"_{k}") for k, c in enumerate(keep)])
    kept = [f"_{k}" for k in range(len(keep))]
    nodes = _stored_levels(_placed(own, ["_order"], kept), levels)
    subroots = nodes[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    upper = _stored_levels(_placed(subroots, ["group"], ["group"]), levels)
    root = upper[-1].first()
    no_steps = F.array().cast("array<struct<before: string, after: string>>")
    tops = _paths(upper, upper[-1].select("tree", "at", F.lit(None).cast("string").alias("subroot"),
                                          no_steps.alias("path")), levels, ["group"])
    tops = tops.select(F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("at"),
                       F.col("digest").alias("subroot"), "path")
    return _paths(nodes, tops, levels, kept).select(
        *[F.col(k).alias(c) for k, c in zip(kept, keep)], F.col("digest").alias(digest_col), "subroot",
        F.lit(root and root["digest"]).cast("string").alias("root"), "path")


def folded(digest: Column, path: Column) -> Column:
    """The root that a digest leads to along ``path``: the manifest's own if the row is unchanged."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
