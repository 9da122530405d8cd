"""Near-duplicate documents by SimHash, found with fuzzy keys from the binary Golay code.

Fingerprints of 64 bits link when at most two bits differ. They are cut into three segments, so linked
fingerprints agree fully in at least one (two errors cannot touch all three). The next segment is hashed
fuzzily: the Golay code splits all 23-bit words into balls of radius three around its 4096 codewords, and a
segment's keys are the indices of the codewords that it or a one-bit change of it decodes to (one to six of
them). Segments with at most two differing bits always share such an index. An exact segment with one fuzzy
index is a key of about 33 bits; fingerprints that share a key are joined and their distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.components import connected_components
from pitlane.llm.text import stored
from pitlane.session import ship_library

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Fingerprints under one key that are compared pair by pair; fuller keys are linked through shared midpoints.
MAX_COMPARED = 32

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GOLAY_POLYNOMIAL = 0xAE3  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
HASHES_AT_ONCE = 255 * 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set where it is set in over half the XXH64 hashes of the word shingles."""
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = [e - 1 for e in accumulate(len(t) + 1 for t in tokens)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    ends = ends[shingle_words - 1:] or ends[-1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), HASHES_AT_ONCE):
        spans = zip(starts[at:at + HASHES_AT_ONCE], ends[at:at + HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], ">u8")
        # Each byte of eight 64-bit lanes counts one bit; 255 rows fit before a byte is full.
        lanes = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
        ones += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, fp) of every row; fp is the fingerprint as a signed long. Null and empty texts have fingerprint zero."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = [fingerprint(t.as_py(), shingle_words) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    ship_library(docs.sparkSession)
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(run, "doc_id long, fp long")


def _parity(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the code's polynomial: zero for codewords, else one value per error pattern."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
    return rest


def _error_patterns() -> np.ndarray:
    """The error of at most three bits behind each of the 2048 remainders."""
    bits = 1 << np.arange(23)
    two = (bits[:, None] | bits).ravel()
    patterns = np.unique(np.concatenate([[0], two, (two[:, None] | bits).ravel()]))
    table = np.zeros(2048, np.int64)
    table[_parity(patterns)] = patterns
    return table


ERRORS = _error_patterns()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords that each word and its 23 one-bit changes decode to, 24 columns with repeats."""
    near = words[:, None] ^ np.concatenate([[0], 1 << np.arange(23)])
    return (near ^ ERRORS[_parity(near)]) >> 11


def fuzzy_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs: the keys of each fingerprint, each one once."""
    bits = fps.view(np.uint64)
    parts = [(bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    rows, keys = [], []
    for k in range(3):
        index = np.sort(nearby_codewords(parts[(k + 1) % 3]), axis=1)
        new = np.ones(index.shape, bool)
        new[:, 1:] = index[:, 1:] != index[:, :-1]
        row, col = np.nonzero(new)
        rows.append(row)
        keys.append((k << 34) | (parts[k][row] << 12) | index[row, col])
    return np.concatenate(rows), np.concatenate(keys)


def similar_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints differ in one or two bits.

    ``prints`` has one row per distinct fingerprint: (fp, node). Every such pair is linked directly or through
    others in between that are as close, so the components are exact. Keys with up to ``MAX_COMPARED``
    fingerprints are joined pair by pair. In fuller ones each fingerprint meets the others at the values one bit
    away: those that share a value differ in at most two bits, and hang on the smallest node there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fp = b.column(0).to_numpy(zero_copy_only=False)
            node = b.column(1).to_numpy(zero_copy_only=False)
            row, key = fuzzy_keys(fp)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(fp[row]), pa.array(node[row])],
                                             ["key", "fp", "node"])

    keyed = prints.select("fp", "node").mapInArrow(run, "key long, fp long, node long")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").withColumnRenamed("key", "k")
    members = stored(keyed.join(shared, F.col("key") == F.col("k")).select("key", "n", "fp", "node"), "simhash-keys")

    few = members.where(F.col("n") <= MAX_COMPARED)
    other = few.select("key", F.col("fp").alias("fp2"), F.col("node").alias("node2"))
    pairs = (few.join(other, "key").where(F.col("node") < F.col("node2"))
             .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) <= MAX_DISTANCE)
             .select(F.col("node").alias("a"), F.col("node2").alias("b")))
    many = members.where(F.col("n") > MAX_COMPARED).select("fp", "node").distinct()
    flips = [F.lit(0)] + [F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)]
    met = many.select("node", F.explode(F.array(*[F.col("fp").bitwiseXOR(f.cast("long")) for f in flips])).alias("at"))
    hubs = met.groupBy("at").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    stars = met.join(hubs, "at").where(F.col("node") > F.col("b")).select(F.col("node").alias("a"), "b")
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, fp, component_id) of every row: the smallest document id reachable over near-duplicate links.

    Copies share a fingerprint and are one node, so a text that fills a third of the corpus costs one row after
    the first grouping. Texts without words share fingerprint zero and link like any other. Rows that repeat an
    id stay; a null id is never the smallest of a group unless the group has no other.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "simhash-fingerprints")
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("node"))
    linked = connected_components(similar_fingerprints(nodes.where("node is not null")))
    classes = (nodes.join(linked.withColumnRenamed("node", "n"), F.col("node") == F.col("n"), "left")
               .select(F.col("fp").alias("f"), F.coalesce("component", "node").alias("component_id")))
    return prints.join(classes, F.col("fp") == F.col("f"), "left").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents table with one document, the one with the smallest id, of each near-duplicate group.

    Of rows that repeat an id one stays. Rows without an id cannot be named as copies and stay.
    """
    groups = stored(near_duplicates(docs, shingle_words).where("doc_id is not null"), "near-duplicates")
    copies = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("id")).distinct(), "copies")
    repeated = stored(groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("id"))
                      .agg(F.count("*").alias("n")).where("n > 1").select("id"), "repeated-ids")
    kept = docs.join(copies, docs["doc_id"] == copies["id"], "left_anti")
    if repeated.isEmpty():
        return kept
    same = docs["doc_id"] == repeated["id"]
    return kept.join(repeated, same, "left_anti").union(
        kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id"]))
