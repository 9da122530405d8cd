"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its word shingles. One hash of each shingle gives both a bin and a value; the smallest
value of each bin is the signature. Empty bins borrow from others, tried in an order that is the same for every
document (optimal densification), so short texts compare as well as long ones. Bands of bins are bucket keys.

Two bounds rule out most pairs before their sets are fetched. The shingles of a document that no other candidate has
can't be common to any pair. And a bitmap that holds the parity of a set's shingles in each of its bits differs from
another's in at most as many bits as the sets differ in shingles.

In a bucket each document is compared with one centre only, the one with the fewest shingles of its own, since that
is closest to what the others have in common. Such a star has as many edges as members. Members that it leaves apart
from the bucket's largest component meet more and more of the others, until all are joined or nothing is left to
compare. So a bucket of near copies costs a few comparisons for each member, and no link is lost. Every link is
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.components import connected_components
from pitlane.llm.passages import word_units
from pitlane.llm.repeats import gram_hashes
from pitlane.llm.text import stored
from pitlane.session import ship_library

SHINGLE_WORDS = 4
SIMILARITY = 80  # least share of the union that is common, in percent
BAND_BINS = 4
BANDS = 32  # two sets at the limit miss each other in all bands once in twenty million pairs
BINS = BAND_BINS * BANDS
# Members that each member outside of its bucket's largest component meets at first, and how many times as many in each next round.
FIRST_PARTNERS, MORE_PARTNERS = 8, 16

PARITY_WORDS = 16  # of 64 bits


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case and all else as it is."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def first_of_runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new)


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, A-Z in lower case; of fewer words all make one shingle."""
    words = word_units(lower_ascii(text or ""))
    if not len(words):
        return words
    size = min(len(words), shingle_words)
    hashes = np.sort(mixed(gram_hashes(words, size) + np.uint64(size)))  # np.unique takes several times as long
    return hashes[first_of_runs(hashes)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values for each set that isn't empty."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    hashes = np.concatenate(sets)
    place = owner * BINS + (hashes >> np.uint64(57)).astype(np.int64)
    first = first_of_runs(place)  # sets are sorted, so places are too, and the first in a bin is its smallest
    found = place[first]
    signature, filled = np.zeros(len(sets) * BINS, np.uint64), np.zeros(len(sets) * BINS, bool)
    signature[found], filled[found] = hashes[first], True
    empty, attempt = np.nonzero(~filled)[0], 0
    while len(empty):
        attempt += 1
        lender = mixed((empty % BINS + attempt * BINS).astype(np.uint64)) % np.uint64(BINS)
        lender = empty - empty % BINS + lender.astype(np.int64)
        signature[empty] = signature[lender]
        empty = empty[~filled[lender]]
    return signature.reshape(-1, BINS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One bucket key for each band of each signature."""
    bands = signature.reshape(len(signature), BANDS, BAND_BINS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for k in range(BAND_BINS):
        keys = mixed(keys ^ bands[:, :, k]) + np.uint64(k)
    return keys.view(np.int64)


def _node(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def sketches(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, node, keys) of every row; equal sets have one node. Without words node and keys are null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                sets = [shingle_set(t.as_py(), shingle_words) for t in part.column(1)]
                full = [s for s in sets if len(s)]
                keys = iter(band_keys(signatures(full)) if full else [])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                     pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "node", "keys"])

    ship_library(docs.sparkSession)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, n_shingles long, node long, keys array<long>"))


def parities(shingles: np.ndarray) -> np.ndarray:
    """One bit for each of ``PARITY_WORDS`` * 64 classes of hashes: whether it holds an odd number of them."""
    bits = PARITY_WORDS * 64
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def full_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(node, shingles, parity): the whole set of every text with words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 500):
                sets = [s for t in b.column(0)[at:at + 500] if len(s := shingle_set(t.as_py(), shingle_words))]
                yield pa.RecordBatch.from_arrays([pa.array(map(_node, sets), pa.int64()),
                                                  pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                                                  pa.array([parities(s) for s in sets], pa.list_(pa.int64()))],
                                                 ["node", "shingles", "parity"])

    return docs.select("text").mapInArrow(run, "node long, shingles array<long>, parity array<long>")


def _similar(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar enough."""
    side = lambda c: sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return (pairs.join(side("a"), "a").join(side("b"), "b").where(100 * common >= similarity * union).select("a", "b"))


def _in_others(sets: DataFrame) -> DataFrame:
    """(x, n, shared) of each node: the size of its set, and how many of its shingles other nodes have too."""
    once = (sets.select(F.col("node").alias("x"), F.explode("shingles").alias("shingle"))
            .groupBy("shingle").agg(F.count("*").alias("nodes"), F.min("x").alias("x")).where("nodes = 1")
            .groupBy("x").agg(F.count("*").alias("own")))
    sizes = sets.select("node", F.size("shingles").alias("n")).join(once, F.col("node") == F.col("x"), "left")
    return sizes.select(F.col("node").alias("x"), "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("shared"))


def _links(members: DataFrame, nodes: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Confirmed links that join all nodes which similar pairs of bucket members join.

    ``members`` has key, node, n and shared, one row for each bucket of a node; ``nodes`` has all keys of each node.
    """
    def possible(a: str, b: str) -> Column:
        common = F.least(F.col(f"{a}shared"), F.col(f"{b}shared"))
        return 100 * common >= similarity * (F.col(f"{a}n") + F.col(f"{b}n") - common)

    def close(a: str, b: str) -> Column:
        both = F.col(f"{a}n") + F.col(f"{b}n")
        differ = sum(F.bit_count(F.col(f"{a}parity")[i].bitwiseXOR(F.col(f"{b}parity")[i])) for i in range(PARITY_WORDS))
        return 100 * (both - differ) >= similarity * (both + differ)

    marks = stored(sets.select("node", "parity").join(nodes.select("node", "keys"), "node").withColumnRenamed("node", "x"),
                   "minhash-marks")
    centre = members.groupBy(F.col("key").alias("k")).agg(
        F.min(F.struct((F.col("n") - F.col("shared")).alias("own"), "node", "n", "shared")).alias("centre"))
    stars = (members.join(centre, F.col("key") == F.col("k"))
             .where((F.col("node") != F.col("centre.node")) & possible("", "centre."))
             .select(F.greatest("node", "centre.node").alias("a"), F.least("node", "centre.node").alias("b")).distinct())
    links = stored(_similar(stars, sets, similarity), "minhash-links")
    partners = FIRST_PARTNERS
    while True:
        components = connected_components(links).withColumnRenamed("node", "x")
        placed = members.join(components, F.col("node") == F.col("x"), "left").select(
            *members.columns, F.coalesce("component", "node").alias("component"))
        shares = placed.groupBy("key", "component").agg(F.count("*").alias("share"))
        buckets = (shares.groupBy(F.col("key").alias("k")).agg(
            F.sum("share").alias("size"), F.max(F.struct("share", "component")).alias("largest"))
            .where(F.col("size") > F.col("largest.share")))
        open_members = stored(placed.join(buckets, F.col("key") == F.col("k")).select(
            *placed.columns, "size", (F.col("component") != F.col("largest.component")).alias("apart")), "minhash-open")
        largest = open_members.agg(F.max("size")).first()[0]
        if not largest:
            return links
        # A share of each bucket that depends on the member only, so that it grows from round to round.
        chosen = F.pmod(F.xxhash64("key", "node"), F.col("size")) < partners
        marked = open_members.where(F.col("apart") | chosen).join(marks, F.col("node") == F.col("x"))
        apart = marked.where("apart").select("key", F.struct("*").alias("one"))
        pairs = (apart.join(marked.where(chosen), "key")
                 .where((F.col("one.component") != F.col("component")) & possible("one.", "") & close("one.", ""))
                 .where(F.array_intersect("one.keys", "keys")[0] == F.col("key"))  # once, however many buckets they share
                 .select(F.greatest("one.node", "node").alias("a"), F.least("one.node", "node").alias("b")).distinct())
        links = links.union(stored(_similar(pairs, sets, similarity), "minhash-links"))
        if partners >= largest:
            return links
        partners *= MORE_PARTNERS


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row.

    ``component_id`` is the smallest document id that links reach; the document with that id is ``kept``. Documents
    with equal sets are one node, so many copies cost no more than one. Texts without words link with nothing. Rows
    that repeat an id stay, as do rows without one, which only belong to the documents whose set they share.
    """
    marks = stored(sketches(docs, shingle_words), "minhash-sketches")
    nodes = stored(marks.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first"), F.first("keys").alias("keys"))
        .where("first is not null"), "minhash-nodes")
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    several = keyed.groupBy(F.col("key").alias("k")).agg(F.count("*").alias("size")).where("size > 1")
    members = stored(keyed.join(several, F.col("key") == F.col("k")).select("key", "node"), "minhash-members")

    wanted = members.select("node").distinct()
    texts = nodes.join(wanted, "node", "left_semi").select(F.col("first").alias("d"))
    sets = stored(full_sets(docs.join(texts, F.col("doc_id") == F.col("d"), "left_semi").select("text"), shingle_words)
                  .join(wanted, "node", "left_semi").dropDuplicates(["node"]), "minhash-sets")
    linkable = _in_others(sets).where(100 * F.col("shared") >= similarity * F.col("n"))
    members = stored(members.join(linkable, F.col("node") == F.col("x")).drop("x"), "minhash-linkable")
    joined = connected_components(_links(members, nodes, sets, similarity)).withColumnRenamed("node", "x")
    classes = nodes.join(joined, F.col("node") == F.col("x"), "left").select(
        F.col("node").alias("x"), "first", F.coalesce("component", "node").alias("component"))
    least = classes.groupBy(F.col("component").alias("c")).agg(F.min("first").alias("component_id"))
    named = classes.join(least, F.col("component") == F.col("c")).select("x", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return marks.join(named, F.col("node") == F.col("x"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
