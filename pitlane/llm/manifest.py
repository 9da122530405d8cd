"""A Merkle manifest of a dataset: one digest for the whole, and a proof for every document.

Each document is a leaf. The leaves of a group (such as a source) stand in id order and form a tree: runs of
``arity`` neighbours become their joint digest until one node is left. The nodes that are left, in the order of
their groups, form one more tree above. A document's proof is the digests beside its way to the root; with them
anyone can show that a document belongs to the dataset and is unchanged.

A tree grows level by level. Every node is joined with its siblings by their computed places (``at`` XOR 1 in a
binary tree, offsets of the slot otherwise), then the nodes in slot zero emit the parents. Proofs go the other
way: each level hands what stands above it to its children. All keys are places in a tree, so a group with a
third of all documents spreads like any other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.text import stored

ARITY = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "array<struct<left:string,right:string>>"


def joint_digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, in lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text; a null as a dash."""
    texts = [F.col(f"`{c}`").cast("string") for c in fields]
    return joint_digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


@dataclass(frozen=True)
class Manifest:
    """Levels of the trees from the leaves up, and what stands above each tree."""

    root: str | None  # null for a dataset without documents
    levels: list[DataFrame]
    tops: DataFrame  # tree, subroot, path from the subroot to the root
    fields: tuple[str, ...]
    arity: int


def _in_order(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with the place ``at`` of each in its tree and the tree's size ``n``.

    The rows are sorted by range. What is summed up over the ranges is one count for each range and tree.
    """
    lines = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("line")),
                   "manifest-order")
    tree = Window.partitionBy("t")
    parts = lines.groupBy(F.col("tree").alias("t"), F.col("part").alias("p")).agg(
        F.min("line").alias("first"), F.count("*").alias("here"))
    parts = parts.select("t", "p", "first", F.sum("here").over(tree).alias("n"),
                         (F.sum("here").over(tree.orderBy("p")) - F.col("here")).alias("before"))
    return (lines.join(parts, F.col("tree").eqNullSafe(F.col("t")) & (F.col("part") == F.col("p")))
            .select(*leaves.columns, (F.col("line") - F.col("first") + F.col("before")).alias("at"), "n"))


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with the joined digests of the siblings to the ``left`` and to the ``right`` of each."""
    slot = F.col("at") % arity
    found = nodes
    for k in range(1, arity):
        place = F.col("at").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("at") - slot + (slot + k) % arity
        other = nodes.select(F.col("tree").alias("t"), F.col("at").alias("i"), F.col("node").alias(f"sibling_{k}"))
        found = found.join(other, F.col("tree").eqNullSafe(F.col("t")) & (place == F.col("i")), "left").drop("t", "i")
    siblings = F.array(*[f"sibling_{k}" for k in range(1, arity)])
    in_slot = lambda j: F.coalesce(F.get(siblings, ((j - slot + arity) % arity - 1).cast("int")), F.lit(""))
    side = lambda slots, inside: F.concat(*[F.when(inside(j), in_slot(j)).otherwise("") for j in slots])
    return found.select(*nodes.columns, side(range(arity - 1), lambda j: slot > j).alias("left"),
                        side(range(1, arity), lambda j: slot < j).alias("right"))


def _grow(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """The levels of all trees, leaves first: tree, at, n (nodes of the tree on this level), node, left, right."""
    levels = [stored(_with_siblings(leaves, arity), "manifest-level")]
    largest = levels[0].agg(F.max("n")).first()[0] or 0
    while largest > 1:
        parents = levels[-1].where((F.col("n") > 1) & (F.col("at") % arity == 0)).select(
            "tree", F.floor(F.col("at") / arity).alias("at"), F.ceil(F.col("n") / arity).alias("n"),
            joint_digest(F.col("node"), F.col("right")).alias("node"))
        levels.append(stored(_with_siblings(parents, arity), "manifest-level"))
        largest = math.ceil(largest / arity)
    return levels


def _with_paths(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """The leaves with ``subroot`` and the ``path`` from each to the root: siblings left and right, step by step."""
    top = tops.select(F.col("tree").alias("t"), F.lit(-1).cast("long").alias("i"), F.col("subroot"), F.col("path").alias("above"))
    above = top
    for level in reversed(levels):
        alone = F.col("n") == 1
        parent = F.when(alone, -1).otherwise(F.floor(F.col("at") / arity))
        own = F.array(F.struct("left", "right"))
        found = (level.join(above, F.col("tree").eqNullSafe(F.col("t")) & (parent == F.col("i")))
                 .withColumn("path", F.when(alone, F.col("above")).otherwise(F.concat(own, F.col("above")))))
        above = found.select("t", F.col("at").alias("i"), "subroot", F.col("path").alias("above")).union(top)
    return found.drop("t", "i", "above")


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, id_col: str = "doc_id",
                   group_col: str = "source", arity: int = ARITY) -> Manifest:
    """The manifest of a table: leaves over ``fields``, a tree for each value of ``group_col``, and a tree of trees.

    Rows that repeat an id stand in the order of their digests. A null group is a group of its own and the
    first; null ids come first in their group. Other columns of the table don't count.
    """
    leaves = stored(docs.select(F.col(group_col).alias("tree"), F.col(id_col).alias("id"),
                                leaf_digest(fields).alias("node")), "manifest-leaves")
    levels = _grow(_in_order(leaves, ["id", "node"]), arity)
    subroots = [x.where("n = 1").select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "node") for x in levels]
    for x in subroots[1:]:
        subroots[0] = subroots[0].union(x)
    upper = _grow(_in_order(subroots[0], ["name"]), arity)
    root = upper[-1].select("node").first()
    start = docs.sparkSession.range(1).select(F.lit(0).alias("tree"), F.lit("").alias("subroot"),
                                              F.array().cast(STEP).alias("path"))
    tops = stored(_with_paths(upper, start, arity).select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "path"),
                  "manifest-tops")
    return Manifest(root and root[0], levels, tops, fields, arity)


def verify_documents(manifest: Manifest, received: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, leaf, subroot, root, path, folded_root, verified) of every document of the manifest.

    ``folded_root`` is the root that the received document gives with the siblings of the manifest. A document
    is verified if that is the manifest's root, which holds only if none of its fields has changed. One that was
    not received has no ``folded_root`` and is not verified. Where an id repeats, a document meets the received
    row that equals it, or else any row with its id.
    """
    digests = stored(received.select(F.col(id_col).alias("i"), leaf_digest(manifest.fields).alias("d")), "received-leaves")
    same_id = F.col("id").eqNullSafe(F.col("i"))
    leaves = (manifest.levels[0]
              .join(digests.distinct().withColumnRenamed("d", "equal"), same_id & (F.col("node") == F.col("equal")), "left").drop("i")
              .join(digests.groupBy("i").agg(F.min("d").alias("any")), same_id, "left").drop("i")
              .withColumn("received", F.coalesce("equal", "any")).drop("equal", "any"))
    folded = F.aggregate("path", F.col("received"), lambda digest, step: joint_digest(step["left"], digest, step["right"]))
    root = F.lit(manifest.root).cast("string")
    return (_with_paths([leaves, *manifest.levels[1:]], manifest.tops, manifest.arity)
            .select(F.col("id").alias("doc_id"), F.col("node").alias("leaf"), "subroot", root.alias("root"), "path",
                    folded.alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))


def proof_digest(path: str = "path") -> Column:
    """Digest of a proof: all siblings from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
