"""A prefix tree of conversations: which openings they share, and how many tokens storing each opening once would save.

A node is a distinct sequence of first turns, named by a 128-bit hash. Totals over whole subtrees come from a centroid
decomposition: the tree is cut into components of bounded size, each is added up by its centroids in one task, and the
totals of components move up a tree that is smaller by that bound.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The most nodes of a component. The tree of components has at most three nodes for so many turns, and fits one task.
COMPONENT = 1 << 16
ROOT = bytes(16)
WORD = r"[^\x20\x09-\x0D]+"


def subtree_sums(parents: list[int], values: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """For each node of a forest, the sum of the values in its subtree. Parents (-1: none) come before their children.

    Each component is split at its centroid, below which no branch has more than half of its nodes. What lies below the
    centroid is summed once and added along the path from there to the component's top.
    """
    totals, size, piece = list(values), [1] * len(parents), list(range(len(parents)))
    trees: dict[int, list[int]] = {}
    for v, p in enumerate(parents):
        piece[v] = v if p < 0 else piece[p]
        trees.setdefault(piece[v], []).append(v)
    left = list(trees.values())
    while left:
        nodes = left.pop()
        if len(nodes) == 1:
            continue
        top = nodes[0]
        for v in nodes:
            size[v] = 1
        for v in reversed(nodes[1:]):
            size[parents[v]] += size[v]
        centroid = next(v for v in reversed(nodes) if 2 * size[v] >= len(nodes))
        parts: dict[int, list[int]] = {}
        for v in nodes:
            piece[v] = v if v in (top, centroid) or parents[v] == centroid else piece[parents[v]]
            parts.setdefault(piece[v], []).append(v)
        above = parts.pop(top) if top != centroid else []
        parts.pop(centroid)
        moved = [sum(column) for column in zip(*(values[v] for part in parts.values() for v in part), strict=True)] or [0] * len(values[0])
        totals[centroid] = tuple(a + b for a, b in zip(totals[centroid], moved, strict=True))
        moved = [a + b for a, b in zip(moved, values[centroid], strict=True)]
        v = centroid
        while v != top:
            v = parents[v]
            totals[v] = tuple(a + b for a, b in zip(totals[v], moved, strict=True))
        left += [part for part in (above, *parts.values()) if part]
    return totals


def _add_up(nodes: DataFrame, *group: Column) -> DataFrame:
    """Replace `leaves` and `saved` by their sums over the subtree within the component, and find parents' `conv_id` there."""
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("depth", kind="stable", ignore_index=True)
        place = {node: i for i, node in enumerate(rows["node"])}
        parents = [-1 if top else place[p] for p, top in zip(rows["parent"], rows["node"] == rows["component"], strict=True)]
        sums = subtree_sums(parents, list(zip(rows["leaves"].tolist(), rows["saved"].tolist(), strict=True)))
        rows["leaves"], rows["saved"] = [s[0] for s in sums], [s[1] for s in sums]
        ids = rows["conv_id"].tolist()
        rows["parent_conv_id"] = pd.array([ids[p] if p >= 0 else None for p in parents], dtype="Int64")
        return rows

    nodes = nodes.select("node", "parent", "component", "depth", "conv_id", "n_convs", "leaves", "saved")
    return nodes.groupBy(*group).applyInPandas(add, "node binary, parent binary, component binary, depth bigint, conv_id bigint, "
                                              "n_convs bigint, leaves bigint, saved bigint, parent_conv_id bigint")


def _paths(turns: DataFrame) -> DataFrame:
    """One row per turn: its node, the node before it, the words of its text and the turns from here to the end."""
    in_order, by_depth = Window.partitionBy("conv_id").orderBy("turn", "role", "text"), Window.partitionBy("conv_id").orderBy("depth")
    placed = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = placed.withColumn("depth", F.row_number().over(in_order).cast("bigint"))
    hashed = placed.select("conv_id", "depth", F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("words"),
                           *[F.xxhash64(F.lit(k), "depth", "role", "text").alias(f"h{k}") for k in (1, 2)])
    # Each turn's hash holds its place, so that all hashes so far, in any order, name the sequence.
    node = F.unhex(F.concat(*[F.lpad(F.hex(F.bit_xor(h).over(by_depth)), 16, "0") for h in ("h1", "h2")]))
    return (hashed.withColumn("node", node)
            .select("conv_id", "depth", "words", "node", F.coalesce(F.lag("node").over(by_depth), F.lit(ROOT)).alias("parent"),
                    (F.count("*").over(Window.partitionBy("conv_id")) - F.col("depth") + 1).alias("left")))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, component: int = COMPONENT) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree, and the node at which each conversation ends.

    `turns` has conv_id, turn, role and text; turns are read by `turn`, NULL first, and ties by role and text. NULL roles and
    texts are empty. `conversations` may list further conv_ids, which have no turns and end at the root.

    Nodes have node (a 16-byte name), conv_id (the smallest that starts like this), depth, parent_conv_id (of the node
    before; NULL at the root), n_convs, n_children, n_leaves (sequences in the subtree that nothing continues) and
    saved_tokens (words that the subtree's turns repeat). No conversations give no nodes. Intermediate tables stay in a new folder under
    the checkpoint folder.
    """
    spark = turns.sparkSession
    folder = f"{spark.sparkContext.getCheckpointDir()}/conversations-{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    paths = stored(_paths(turns), "paths")
    ids = paths.select("conv_id")
    ids = (ids.union(conversations.select("conv_id")) if conversations is not None else ids).distinct()
    ends = stored(ids.join(paths.where("left = 1").select("conv_id", "node"), "conv_id", "left")
                  .select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node")), "ends")

    # The turns below a node fall from turn to turn. Nodes of a path with the same multiple of `component` below them form a
    # component: a whole subtree where that is 0, else a chain, as two such children would need more than their parent has.
    crowded = paths.groupBy("node").agg(F.sum("left").alias("below")).where(F.col("below") >= component).select("node", F.expr(f"below div {component}").alias("level"))
    levels = paths.join(crowded, "node", "left").withColumn("level", F.coalesce("level", F.lit(0)))
    tops = F.first("node").over(Window.partitionBy("conv_id", "level").orderBy("depth"))
    own = levels.withColumn("component", tops).groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("component").alias("component"), F.first("level").alias("level"), F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("words").alias("words"), F.sum("left").alias("below"))
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").join(paths.agg(F.count("*").alias("turns")))
    nodes = stored(own.unionByName(root.select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(ROOT).alias("component"), F.lit(-1).cast("bigint").alias("level"),
        F.lit(0).cast("bigint").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("bigint").alias("words"), (F.col("turns") + F.col("n_convs")).alias("below")))
        .withColumns({"leaves": (F.col("below") == F.col("n_convs")).cast("bigint"), "saved": (F.col("n_convs") - 1) * F.col("words")}), "nodes")

    groups = F.pmod(F.xxhash64("component"), F.lit(nodes.count() // component + spark.sparkContext.defaultParallelism))
    subtrees = stored(_add_up(nodes.where("level = 0"), groups), "subtrees")
    upper = stored(_with_branches(nodes.where("level != 0"), subtrees.where("node = component")), "upper")
    chains = upper.groupBy("component").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.min("depth").alias("depth"),
                                             F.min_by("parent", "depth").alias("below_node"))
    chains = (chains.join(upper.select(F.col("node").alias("below_node"), F.col("component").alias("parent")), "below_node", "left")
              .select(F.col("component").alias("node"), "parent", F.lit(ROOT).alias("component"), "depth", F.lit(0).alias("conv_id"), F.lit(0).alias("n_convs"), "leaves", "saved"))
    whole = _add_up(chains).select("node", "leaves", "saved").join(upper.select("node", "parent"), "node")
    joined = subtrees.unionByName(_add_up(_with_branches(upper, whole), groups))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    # Only the first node of a component still lacks its parent, which is among the few upper nodes.
    before = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("upper_conv_id"))
    return joined.join(before, "parent", "left").join(children, "node", "left").select(
        "node", "conv_id", "depth", F.coalesce("parent_conv_id", "upper_conv_id").alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens")), ends


def _with_branches(nodes: DataFrame, branches: DataFrame) -> DataFrame:
    """Add the totals of the components that hang from nodes to those nodes' own values."""
    sums = branches.groupBy(F.col("parent").alias("node")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    return nodes.join(sums, "node", "left").withColumns({
        "leaves": F.col("leaves") + F.coalesce("more_leaves", F.lit(0)), "saved": F.col("saved") + F.coalesce("more_saved", F.lit(0))}).drop("more_leaves", "more_saved")


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conv_ids that end at each node, ascending, in decimal and comma-joined: node and ends_sha256.

    Such a digest can only be made in order, so one task reads the sorted ids of a node; it keeps none of them.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            table = batch.to_pandas()
            for name, ids in table.groupby("node", sort=False)["conv_id"]:
                text = ",".join(map(str, ids.tolist()))
                if name == node:
                    state.update(f",{text}".encode())
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = name, hashlib.sha256(text.encode())
            yield _digest_rows(done)
        yield _digest_rows([(node, state.hexdigest())] if node is not None else [])

    return ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, "node binary, ends_sha256 string")


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"])
