"""Aligning the tokens of two tokenizers over the same texts.

Both token lists of a text are reduced to the byte offsets where tokens end. The shorter list drives: for each of
its ends an exponential and then a binary search (galloping) finds the rank in the longer one. Offsets that stand
in both lists cut the tokens into groups, and the difference between two ranks is the range of longer-list tokens
that one token overlaps.

Neither tokenizer joins a word with the space after it, so a text is cut there and each distinct piece of a block
of documents is tokenized and aligned once, all pieces side by side. How many documents link two tokens is summed up per block before it
is shuffled, and each block gets back the counts of its own pairs only.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.text import stored
from pitlane.session import ship_library

# A space between two characters that aren't white space: no token of either kind crosses the place before it.
SEAM = re.compile(r" (?<=\S )(?=\S)")
BLOCK_BYTES = 8_000_000
PIECES_AT_ONCE = 20_000

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
DOC = pa.struct([("doc_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("groups", pa.string()), ("n_pieces", pa.int64())])
PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int64())])
BLOCK_SCHEMA = ("block long, docs array<struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups:string,"
                "n_pieces:long>>, pieces binary, sizes binary, links binary, pairs array<struct<a:int,b:int,docs:long>>")


def ranks(values: np.ndarray, longer: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each value, the place in the ascending list ``longer`` of the first entry that isn't smaller.

    The search for each value begins at its ``start``, doubles its steps until it has passed the value, and then
    halves what lies between. No value may be larger than the last entry.
    """
    low, high, step = start.copy(), start.copy(), 1
    going = np.nonzero(longer[high] < values)[0]
    while len(going):
        low[going] = high[going] + 1
        high[going] = np.minimum(high[going] + step, len(longer) - 1)
        step *= 2
        going = going[longer[high[going]] < values[going]]
    going = np.nonzero(low < high)[0]
    while len(going):
        middle = (low[going] + high[going]) // 2
        smaller = longer[middle] < values[going]
        low[going] = np.where(smaller, middle + 1, low[going])
        high[going] = np.where(smaller, high[going], middle)
        going = going[low[going] < high[going]]
    return low


def _runs(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as ``size`` says, in turn."""
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first, size)


@dataclass(frozen=True)
class Tokens:
    """One tokenizer's tokens of many pieces of text in turn."""

    ids: np.ndarray
    lengths: np.ndarray  # bytes of each token
    counts: np.ndarray  # tokens of each piece

    @cached_property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.lengths)

    @cached_property
    def piece(self) -> np.ndarray:
        """The piece of each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def begins(self) -> np.ndarray:
        """The first token of each piece."""
        return np.cumsum(self.counts) - self.counts


def align(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(last_a, last_b, link_a, link_b) of two token lists over the same pieces.

    ``last_a`` and ``last_b`` tell which tokens end a group; each link is a pair of tokens whose bytes overlap.
    In each piece the tokenizer with fewer tokens drives the search.
    """
    last, links = (np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)), ([], [])
    for drives, one, other, x, y in ((a.counts <= b.counts, a, b, 0, 1), (a.counts > b.counts, b, a, 1, 0)):
        own = np.nonzero(drives[one.piece])[0]
        start = other.begins[one.piece[own]]
        rank = ranks(one.ends[own], other.ends, start)
        common = other.ends[rank] == one.ends[own]
        last[x][own[common]] = last[y][rank[common]] = True
        # A token overlaps what lies between the rank of the end before it and that of its own.
        first = np.maximum(start, np.append(0, rank[:-1] + common[:-1])[:len(rank)])
        links[x].append(np.repeat(own, rank - first + 1))
        links[y].append(_runs(first, rank - first + 1))
    return *last, np.concatenate(links[0]), np.concatenate(links[1])


@lru_cache(1)
class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a piece tokenizer with byte fallback (B), with the bytes of each token."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        # Byte-level tokens write printable Latin-1 bytes as themselves and all others as characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        self.bytes_a = {i: bytes(byte_of[c] for c in token) for token, i in self.a.get_vocab(with_added_tokens=False).items()
                        if all(c in byte_of for c in token)}
        self.bytes_b = {i: bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))}
        self.sizes = [np.array([len(of.get(i, b"")) for i in range(max(of) + 1)]) for of in (self.bytes_a, self.bytes_b)]
        # Ids as text, with the sign that follows an id inside its group and at the end of its part of the group.
        self.written = [np.array([[f"{i},", f"{i}{sign}"] for i in range(max(of) + 1)], object)
                        for of, sign in ((self.bytes_a, "|"), (self.bytes_b, ";"))]

    def tokens(self, pieces: list[str]) -> tuple[np.ndarray, Tokens, Tokens]:
        """Whether both tokenizers spell each piece, and their tokens of those that they do, each with a space before it."""
        spaced = [" " + p for p in pieces]
        ids = [[x.ids for x in self.a.encode_batch(spaced, add_special_tokens=False)], self.b.encode(pieces, num_threads=1)]
        counts = [np.fromiter(map(len, lists), np.int64, len(lists)) for lists in ids]
        flat = [np.fromiter(chain.from_iterable(lists), np.int64, n.sum()) for lists, n in zip(ids, counts)]
        length = np.fromiter((len(p.encode("utf-8", "surrogatepass")) for p in spaced), np.int64, len(spaced))
        spelled = np.array([_sums(size[x], n) == length for size, x, n in zip(self.sizes, flat, counts)]).all(axis=0)
        spell = lambda of, x: b"".join(map(of.get, x, repeat(b"")))
        whole = "".join(spaced).encode("utf-8", "surrogatepass")
        if not spelled.all() or any(spell(of, x.tolist()) != whole for of, x in zip((self.bytes_a, self.bytes_b), flat)):
            spelled = np.array([spell(self.bytes_a, a) == p.encode("utf-8", "surrogatepass") == spell(self.bytes_b, b)
                                for p, a, b in zip(spaced, *ids)], bool)
        both = []
        for x, n, size in zip(flat, counts, self.sizes):
            x = x[np.repeat(spelled, n)]
            both.append(Tokens(x, size[x], n * spelled))
        return spelled, *both

    def write_groups(self, a: Tokens, b: Tokens, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
        """The groups of each piece as text: ``a1,a2|b1;a3|b2,b3;``."""
        ends_a, ends_b = np.nonzero(last_a)[0] + 1, np.append(0, np.nonzero(last_b)[0] + 1)
        parts = np.empty(len(a.ids) + len(b.ids), object)
        parts[np.arange(len(a.ids)) + ends_b[np.cumsum(last_a) - last_a]] = self.written[0][a.ids, last_a.astype(int)]
        parts[np.arange(len(b.ids)) + ends_a[np.cumsum(last_b) - last_b]] = self.written[1][b.ids, last_b.astype(int)]
        parts, ends = parts.tolist(), np.cumsum(a.counts + b.counts).tolist()
        return ["".join(parts[s:e]) for s, e in zip([0, *ends], ends)]


def _pack(x: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(3).compress(np.ascontiguousarray(x, np.int32).tobytes())


def _unpack(x: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(x.as_py()), np.int32)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of the given sizes."""
    total, ends = np.concatenate([[0], np.cumsum(values)]), np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _aligned(pair: TokenizerPair, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray]:
    """Of each piece: whether it is spelled, its four counts and its groups as text; and the linked ids of all in turn."""
    spelled, a, b = pair.tokens(pieces)
    last_a, last_b, link_a, link_b = align(a, b)
    count = lambda piece: np.bincount(piece, minlength=len(pieces))
    stats = np.stack([a.counts, b.counts, count(a.piece[last_a]), count(a.piece[link_a])], axis=1)
    order = np.argsort(a.piece[link_a], kind="stable")
    return spelled, stats, pair.write_groups(a, b, last_a, last_b), (a.ids[link_a] << 32 | b.ids[link_b])[order]


def _block(pair: TokenizerPair, number: int, ids: pa.Array, texts: pa.Array, summary: Callable[[str], str]) -> pa.RecordBatch:
    """One row for a block of documents: each one's counts, its pieces, and how many documents link each token pair."""
    index: defaultdict[str, int] = defaultdict()
    index.default_factory = index.__len__
    pieces_of = [np.fromiter(map(index.__getitem__, SEAM.split(t.as_py())), np.int32) if t.as_py() else np.zeros(0, np.int32)
                 for t in texts]
    pieces = list(index)
    found = [_aligned(pair, pieces[at:at + PIECES_AT_ONCE]) for at in range(0, max(1, len(pieces)), PIECES_AT_ONCE)]
    spelled, stats, groups, linked = zip(*found)
    spelled, stats, groups = np.concatenate(spelled), np.concatenate(stats), [*chain.from_iterable(groups)]
    first_link = np.cumsum(stats[:, 3]) - stats[:, 3]
    codes, which = np.unique(np.concatenate(linked), return_inverse=True)

    docs, in_docs = [], np.zeros(len(codes), np.int64)
    for i, (doc_id, own) in enumerate(zip(ids.to_pylist(), pieces_of)):
        if not spelled[own].all():
            own = pieces_of[i] = own[:0]
        in_docs[which[_runs(first_link[own], stats[own, 3])]] += 1  # once for each pair, however often it stands there
        text = "".join(map(groups.__getitem__, own.tolist()))[:-1]
        docs.append(dict(zip(["doc_id", *COUNTS, "groups", "n_pieces"],
                             [doc_id, *stats[own].sum(axis=0).tolist(), summary(text), len(own)])))
    pairs = pa.StructArray.from_arrays([pa.array((codes >> 32).astype(np.int32)), pa.array((codes & 0xFFFFFFFF).astype(np.int32)),
                                        pa.array(in_docs)], fields=list(PAIR))
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), pa.array([docs], pa.list_(DOC)), pa.array([_pack(np.concatenate(pieces_of))], pa.binary()),
         pa.array([_pack(stats[:, 3])], pa.binary()), pa.array([_pack(which)], pa.binary()),
         pa.ListArray.from_arrays([0, len(pairs)], pairs)], ["block", "docs", "pieces", "sizes", "links", "pairs"])


def _scored(block: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of a block with the counts of their links summed up."""
    docs = block["docs"].combine_chunks().flatten()
    pieces, sizes, links = (_unpack(block[c][0]) for c in ("pieces", "sizes", "links"))
    at = counts["at"].to_numpy()
    sums = []
    for column in ("is_best", "n"):
        value = np.zeros(len(at), np.int64)
        value[at] = counts[column].to_numpy()
        of_piece = _sums(value[links], sizes)
        sums.append(pa.array(_sums(of_piece[pieces], docs.field("n_pieces").to_numpy(zero_copy_only=False))))
    return pa.table([docs.field("doc_id"), *map(docs.field, COUNTS), *sums, docs.field("groups")],
                    ["doc_id", *COUNTS, "n_best", "count_sum", "groups"])


def align_tokenizers(docs: DataFrame, byte_level: bytes, pieces: bytes, summary: Callable[[str], str] = str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every document.

    ``byte_level`` is the JSON file of tokenizer A and ``pieces`` the model file of B; both get the text with a
    space before it. ``groups`` lists the token ids of each group as ``a1,a2|b1;a3|b2,b3``; ``summary`` says what
    to keep of that text, such as a digest, before it is moved. A link counts the documents of the table that link
    the same two ids: ``count_sum`` adds this up, and ``n_best`` is the number of links that are the most common
    ones of their A id.

    Texts that are null, empty or changed by a tokenizer have no tokens: all numbers are zero and ``groups`` is the
    summary of an empty text. Rows that repeat an id count one by one, and null ids stay.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(byte_level, pieces)
        number = TaskContext.get().partitionId() << 32
        for b in batches:
            size = np.cumsum([len(t) if t else 0 for t in b.column(1).to_pylist()])
            at = 0
            while at < b.num_rows:
                end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + BLOCK_BYTES)))
                yield _block(pair, number, b.column(0)[at:end], b.column(1)[at:end], summary)
                number, at = number + 1, end

    ship_library(docs.sparkSession)
    blocks = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, BLOCK_SCHEMA), "token-blocks")
    linked = blocks.select(F.col("block").alias("to"), F.posexplode("pairs").alias("at", "pair")).select("to", "at", "pair.*")
    counts = stored(linked.groupBy("a", "b").agg(F.sum("docs").alias("n")), "token-pairs")
    best = counts.groupBy(F.col("a").alias("best_a")).agg(F.max("n").alias("most"))
    counts = counts.join(best, F.col("a") == F.col("best_a")).select("a", "b", "n", (F.col("n") == F.col("most")).cast("int").alias("is_best"))
    counted = linked.join(counts, ["a", "b"]).select("to", "at", "n", "is_best")
    return (blocks.select("block", "docs", "pieces", "sizes", "links").groupBy("block").cogroup(counted.groupBy("to"))
            .applyInArrow(_scored, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"))
