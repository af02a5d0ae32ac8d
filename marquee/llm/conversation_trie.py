"""The prefix trie of a set of conversations: what they share, and what sharing would save.

A node stands for a sequence of turns that some conversation starts with. Its key holds its depth
and 128 bits of hash, which are the exclusive or of the hashes of its turns at their places. So the
keys along a conversation are running totals, and a very long one can be cut into pieces.

Totals over subtrees are rolled up in bands of ``HEIGHT`` levels. Within a band, each node adds its
values to its ancestors there. The roots of the bands then form a tree of their own, ``HEIGHT`` times
lower, which is rolled up in the same way, and their totals are added to the band above. A trie of
depth d takes log(d) rounds, and no node meets more than ``HEIGHT`` ancestors in one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import pinned

HEIGHT = 8


def _every(unit: int) -> Column:
    """Whether a node's depth is a multiple of ``unit``."""
    return F.col("node.depth") % unit == 0


def _node(depth: Column, a: Column, b: Column) -> Column:
    return F.struct(depth.cast("long").alias("depth"), a.alias("a"), b.alias("b")).alias("node")


def _before(rows: DataFrame, total: Column, name: str) -> DataFrame:
    """Add to ``rows`` (part, conv_id) what ``total`` came to in the earlier parts of the conversation.

    Only conversations that span a boundary between parts have any, so the list to broadcast is no
    longer than the number of partitions.
    """
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part", "conv_id").agg(total.alias(name))
    summed = (F.sum if name == "turns_before" else F.bit_xor)(name).over(earlier)
    parts = parts.withColumn(name, summed).where(F.col(name).isNotNull())
    return rows.join(F.broadcast(parts), ["part", "conv_id"], "left")


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``place``, their number in the conversation from 1 on.

    They are ordered by turn, null first, and then by role and text. Null roles and texts become
    empty. Rows without a conv_id are left out. The rows are sorted into ranges, so a conversation of
    any length is numbered piece by piece; ``part`` is the range of a row.
    """
    order = ["turn", "role", "text"]
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = pinned(rows.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()))
    within = F.row_number().over(Window.partitionBy("part", "conv_id").orderBy(*order))
    return _before(rows, F.count("*"), "turns_before").select(
        "part", "conv_id", *order, (within + F.coalesce("turns_before", F.lit(0))).alias("place"))


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation and depth, from the root on: conv_id, node, and chars of its last text."""
    content = [F.xxhash64(F.lit(seed), "place", "role", "text") for seed in (1, 2)]
    rows = number_turns(turns).select("part", "conv_id", "place", content[0].alias("a"), content[1].alias("b"),
                                      F.length("text").cast("long").alias("chars"))
    rows = pinned(rows)
    so_far = Window.partitionBy("part", "conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    keys = {}
    for c in ("a", "b"):
        rows = _before(rows, F.bit_xor(c), f"{c}_before")
        keys[c] = F.bit_xor(c).over(so_far).bitwiseXOR(F.coalesce(f"{c}_before", F.lit(0)))
    paths = rows.select("conv_id", _node(F.col("place"), keys["a"], keys["b"]), "chars")
    ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"))
    none = F.lit(0).cast("long")
    roots = ids.union(rows.select("conv_id")).distinct().select("conv_id", _node(none, none, none), none.alias("chars"))
    return pinned(paths.unionByName(roots))


def _ancestors(paths: DataFrame, unit: int) -> DataFrame:
    """Per node below the root: ``above``, its ancestors in its band, from the band's root down.

    Only depths that are multiples of ``unit`` count. The root of a band is also the lowest node of the
    band above, and it is listed there.
    """
    level = F.col("node.depth") / unit
    bands = F.sequence(F.greatest(F.ceil(level / HEIGHT) - 1, F.lit(0)), F.floor(level / HEIGHT))
    higher = Window.partitionBy("conv_id", "band").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    rows = paths.where(_every(unit)).select("conv_id", "node", F.explode(bands).alias("band"))
    return rows.withColumn("above", F.collect_list("node").over(higher)).where(F.size("above") > 0) \
        .groupBy("node").agg(F.any_value("above").alias("above"))


def _summed(*parts: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).groupBy("node").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _subtree_sums(paths: DataFrame, own: DataFrame, ancestors: DataFrame, unit: int = 1) -> DataFrame:
    """``own`` (node, n_leaves, saved_tokens) summed over the subtree of each node."""
    def raised(values: DataFrame, lowest: bool) -> DataFrame:
        rows = values.join(ancestors.where(_every(unit * HEIGHT) == lowest), "node")
        return rows.select(F.explode("above").alias("node"), "n_leaves", "saved_tokens")

    in_band = pinned(_summed(own, raised(own, lowest=False)))
    band_roots = in_band.where(_every(unit * HEIGHT))
    if band_roots.where("node.depth > 0").isEmpty():
        return in_band
    higher = unit * HEIGHT
    complete = _subtree_sums(paths, band_roots, pinned(_ancestors(paths, higher)), higher)
    return _summed(in_band, raised(complete, lowest=True))


def id_digests(members: DataFrame) -> DataFrame:
    """Per node of ``members`` (node, conv_id): ids_sha256, of its decimal conv_ids in ascending order,
    joined by commas.

    Sorted ranges of rows are joined to pieces of text first, so the task that digests a node with very
    many conversations reads few rows, one after the other.
    """
    fields = ["depth", "a", "b"]

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*[batch.column(c).to_pylist() for c in (*fields, "conv_id")], strict=True)
            pieces = [(*key, [row[3] for row in same]) for key, same in groupby(rows, lambda row: row[:3])]
            yield pa.RecordBatch.from_pylist(
                [{"depth": d, "a": a, "b": b, "first": ids[0], "ids": ",".join(map(str, ids))} for d, a, b, ids in pieces],
                pa.schema([(c, pa.int64()) for c in (*fields, "first")] + [("ids", pa.string())]))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*[batch.column(c).to_pylist() for c in (*fields, "ids")], strict=True)

        schema = pa.schema([(c, pa.int64()) for c in fields] + [("ids_sha256", pa.string())])
        done = []
        for key, pieces in groupby(rows(), lambda row: row[:3]):
            found = hashlib.sha256(next(pieces)[3].encode())
            for piece in pieces:
                found.update(b"," + piece[3].encode())
            done.append(dict(zip(schema.names, (*key, found.hexdigest()), strict=True)))
            if len(done) == 10_000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        yield pa.RecordBatch.from_pylist(done, schema)

    keys = "depth long, a long, b long"
    pieces = members.select("node.*", "conv_id").repartitionByRange(*fields, "conv_id") \
        .sortWithinPartitions(*fields, "conv_id").mapInArrow(join_ids, f"{keys}, first long, ids string")
    found = pieces.repartition(*fields).sortWithinPartitions(*fields, "first") \
        .mapInArrow(digest, f"{keys}, ids_sha256 string")
    return found.select(_node(*[F.col(c) for c in fields]), "ids_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix trie of the conversations in ``turns`` (conv_id, turn, role, text).

    Conversations are sequences of (role, text), ordered and cleaned as ``number_turns`` does;
    ``conversations`` (conv_id) adds those without turns. A node's members are the conversations that
    start with its sequence; the root's are all of them. Columns: conv_id, its smallest member; depth;
    parent_conv_id, null for the root; n_convs, its members; n_children; n_leaves, the nodes without
    children in its subtree, itself included; saved_tokens, the characters of text that need not be
    processed again if each node of the subtree is shared; ends_sha256, the digest of the members that
    end there. Without any conversation there are no nodes. Other columns are ignored.
    """
    paths = _paths(turns, turns.select("conv_id") if conversations is None else conversations)
    ancestors = pinned(_ancestors(paths, 1))
    parents = ancestors.select("node", F.element_at("above", -1).alias("parent"))
    nodes = paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                      F.max("chars").alias("chars"))
    children = parents.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = pinned(nodes.join(children, "node", "left").join(parents, "node", "left")
                   .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))
    own = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    ends = id_digests(paths.groupBy("conv_id").agg(F.max("node").alias("node")))
    parent = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parent, "parent", "left").join(_subtree_sums(paths, own, ancestors), "node") \
        .join(ends, "node", "left").select(
            "conv_id", "node.depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ids_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
