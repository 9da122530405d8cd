"""Finding windows of text that occur more than once in a corpus, without comparing documents with each other.

A window is a fixed number of units (bytes or words). Each window belongs to an anchor, the smallest hash among
the shorter grams inside it, so equal windows have equal anchors wherever they stand. Neighbouring windows mostly
share one, and a run of them is a segment. The work then takes three steps:

1. Anchors are gathered by hash, packed into arrays, and those that occur once are dropped.
2. Documents cut out the segments of the anchors that are left.
3. Segments are gathered by anchor, and a resolver decides which of their windows are repeats.

What is gathered in one place depends on the number of groups, which grows with the text. A passage that very many
documents share doesn't fill its group either: each batch of texts sends an anchor once, and of equal segments only
the copies that can matter to other batches. What it can settle by itself it passes on as it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.session import ship_library

MULTIPLIER = 0x9E3779B97F4A7C15
BYTES_PER_GROUP = 12_000_000
SEGMENT_GROUPS = 6  # groups of segments for each group of anchors
BYTES_AT_ONCE = 24_000_000


@dataclass(frozen=True)
class Repeats:
    """How texts are cut into units, and the lengths of windows and of the grams that anchor them."""

    units: Callable[[str | None], np.ndarray]  # one number per unit
    window: int
    gram: int
    open_copies: Callable[[np.ndarray, np.ndarray], np.ndarray]
    """Which copies to send, from the segment and document of each copy in a batch; all others are repeats as a whole."""

    @property
    def most(self) -> int:
        """Windows that one gram can anchor, the limit of a segment."""
        return self.window - self.gram + 1


def spread(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(MULTIPLIER)
    return values ^ (values >> np.uint64(29))


def gram_hashes(values: np.ndarray, gram: int) -> np.ndarray:
    """One hash for each run of ``gram`` values, built from runs of doubling length."""
    step, factor = values.astype(np.uint64), MULTIPLIER
    done, size, length = None, 0, 1
    while True:
        if gram & length:
            done = step if done is None else done[:len(done) - length] * np.uint64(factor) + step[size:size + len(done) - length]
            size += length
        if length * 2 > gram:
            return spread(done)
        step = step[:-length] * np.uint64(factor) + step[length:]
        factor, length = factor * factor % 2**64, length * 2


def segments(values: np.ndarray, kind: Repeats) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first window, number of windows, whether the anchor's gram recurs inside) of each segment of a text."""
    if len(values) < kind.window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    grams = gram_hashes(values, kind.gram)
    least, length = grams, 1
    while length * 2 <= kind.most:
        least = np.minimum(least[:-length], least[length:])
        length *= 2
    rest = kind.most - length
    least = np.minimum(least[:len(least) - rest], least[rest:])
    new = np.ones(len(least), bool)
    new[1:] = least[1:] != least[:-1]
    first = np.nonzero(new)[0]
    count = np.diff(first, append=len(least))
    # A gram that leaves the window while the anchor stays must stand there again.
    stays = (grams[:len(least)] == least) & ~np.append(new[1:], True)
    recurs = np.logical_or.reduceat(stays, first)
    if count.max() > kind.most:  # a gram that repeats at once: cut the run
        parts = -(-count // kind.most)
        offset = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * kind.most
        count = np.minimum(kind.most, np.repeat(count, parts) - offset)
        first, recurs = np.repeat(first, parts) + offset, np.repeat(recurs, parts)
    return least[first], first, count, recurs


def _pack(x: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(1).compress(np.ascontiguousarray(x).tobytes())


def _unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    parts = [np.frombuffer(zstandard.ZstdDecompressor().decompress(x.as_py()), kind) for x in column]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _group_of(number: int, groups: int) -> int:
    return int(spread(np.array([number], np.int64).view(np.uint64))[0] % np.uint64(groups))


def _by_group(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(group, rows) with rows in their order."""
    order = np.argsort(group, kind="stable")
    cuts = np.nonzero(np.diff(group[order], prepend=group[order[:1]] - 1))[0]
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        yield int(group[order[a]]), order[a:b]


def packed_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, packed): texts compressed for the way to the executor that needs them; null stays null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(1).compress
        for b in batches:
            data = [None if t is None else pack(t) for t in b.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(data, pa.binary())], ["doc_id", "packed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, packed binary")


def unpacked(column: pa.Array) -> Iterator[str | None]:
    """The texts of a column of ``packed_texts``."""
    unpack = zstandard.ZstdDecompressor().decompress
    return (None if t is None else unpack(t).decode("utf-8") for t in column.to_pylist())


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that one holds about ``BYTES_AT_ONCE`` of text, or one text."""
    for b in batches:
        size = np.cumsum([len(t) if t else 0 for t in b.column(1).to_pylist()])
        at = 0
        while at < b.num_rows:
            base = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, base + BYTES_AT_ONCE)))
            yield b.slice(at, end - at)
            at = end


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether this is the one place that stands for all."""
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    twice, one = np.zeros(len(keys), bool), np.ones(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    one[order[1:][same]] = False
    return twice, one


def _row(schema: list[str], *values) -> pa.RecordBatch:
    """A batch of one row: the number of a group and packed arrays."""
    kinds = [pa.int64(), *[pa.binary()] * (len(schema) - 1)]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], schema)


def repeated_spans(docs: DataFrame, packed: DataFrame, kind: Repeats, cut: Callable[[str, np.ndarray, np.ndarray], list[bytes]],
                   resolve: Callable[[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray],
                                     Iterator[tuple[int, int, int]]]) -> DataFrame:
    """(doc_id, spans) where ``spans`` packs (first, end) units, one row or more for each document with repeats.

    ``docs`` has doc_id and text, ``packed`` is its ``packed_texts``. ``cut`` returns the segments that start at the given windows and hold the given
    numbers of them. ``resolve`` gets the distinct segments, whether each is the only one with its anchor (so that no
    other holds any of its windows) and, for each copy, the segment's number, the document and the place. It yields
    (document, first unit, end) of repeats.
    """
    ship_library(docs.sparkSession)
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, n_bytes // BYTES_PER_GROUP)
    anchor_fields, spans_schema = ["part", "anchors", "docs", "firsts"], "doc_id long, spans binary"

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _chunks(batches):
            found = [segments(kind.units(t.as_py()), kind) for t in b.column(1)]
            key, first, _, recurs = (np.concatenate(f) for f in zip(*found))
            ids = b.column(0).to_numpy(zero_copy_only=False)
            doc, first = np.repeat(ids, [len(f[0]) for f in found]), first.astype(np.int32)
            twice, one = _repeated(key)
            # Segments with a partner in this batch; one whose gram recurs may repeat itself.
            known = twice | recurs
            yield _row(anchor_fields, groups + _group_of(ids[0], groups), None, _pack(doc[known]), _pack(first[known]))
            # The others are for the groups to find; below zero, a place only stands there as a partner.
            key, doc, first = key[one], doc[one], np.where(known, ~first, first)[one]
            for g, rows in _by_group((key % np.uint64(groups)).astype(np.int64)):
                # Within a group 32 bits tell anchors apart; a chance match only costs a look at the text.
                yield _row(anchor_fields, g, _pack((key[rows] >> np.uint64(32)).astype(np.uint32)),
                           _pack(doc[rows]), _pack(first[rows]))

    def shared(t: pa.Table) -> pa.Table:
        doc, first = _unpack(t["docs"], np.int64), _unpack(t["firsts"], np.int32)
        if t["anchors"].null_count:
            order = np.argsort(doc, kind="stable")
            doc, first = doc[order], first[order]
            starts = np.nonzero(np.diff(doc, prepend=doc[:1] - 1))[0]
        else:
            # One row for each place, as a document's places are spread over more groups the larger the input is.
            found = _repeated(_unpack(t["anchors"], np.uint32))[0] & (first >= 0)
            doc, first = doc[found], first[found]
            starts = np.arange(len(doc))
        offsets = (np.append(starts, len(doc)) * first.itemsize).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(first)])
        return pa.table({"doc_id": doc[starts], "firsts": packed})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null and doc_id is not null")
    candidates = (texts.mapInArrow(anchors, "part long, anchors binary, docs binary, firsts binary")
                  .groupBy("part").applyInArrow(shared, "doc_id long, firsts binary")
                  .groupBy("doc_id").agg(F.collect_list("firsts").alias("firsts")))

    piece_fields = ["part", "docs", "firsts", "ends", "which", "anchors", "sizes", "pieces"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _chunks(b.filter(b.column(2).is_valid()) for b in batches):
            keys, ids, places, lengths, found = [], [], [], [], []
            for doc, text, firsts in zip(b.column(0), unpacked(b.column(1)), b.column(2)):
                key, first, count, _ = segments(kind.units(text), kind)
                at = np.searchsorted(first, np.unique(np.frombuffer(b"".join(firsts.as_py()), np.int32)))
                at = at[at < len(first)]  # another row with this id may have a longer text
                keys.append(key[at])
                places.append(first[at])
                lengths.append(count[at] + kind.window - 1)
                ids.append(np.full(len(at), doc.as_py()))
                found += cut(text, first[at], count[at])
            key, doc, place = np.concatenate(keys), np.concatenate(ids), np.concatenate(places)
            settled = np.zeros(len(key), bool)
            part = spread(key) % np.uint64(groups * SEGMENT_GROUPS)
            for g, rows in _by_group(part.astype(np.int64)):
                distinct: dict[bytes, int] = {}
                which = np.array([distinct.setdefault(found[i], len(distinct)) for i in rows.tolist()], np.int32)
                anchor = np.zeros(len(distinct), np.uint32)
                anchor[which] = key[rows] >> np.uint64(32)
                sent = kind.open_copies(which, doc[rows])
                settled[rows[~sent]] = True
                rows = rows[sent]
                yield _row(piece_fields, g, _pack(doc[rows]), _pack(place[rows]), None, _pack(which[sent]), _pack(anchor),
                           _pack(np.array([len(p) for p in distinct], np.int32)),
                           zstandard.ZstdCompressor(3).compress(b"".join(distinct)))
            if settled.any():
                doc, place, end = doc[settled], place[settled], (place + np.concatenate(lengths))[settled]
                # Neighbours overlap or touch, so a copied document becomes one span.
                new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (place[1:] > end[:-1]) | (place[1:] < place[:-1])])
                last = np.append(new[1:], True)
                yield _row(piece_fields, groups * SEGMENT_GROUPS + _group_of(doc[0], groups), _pack(doc[new]), _pack(place[new]),
                           _pack(end[last]), None, None, None, None)

    def repeats(t: pa.Table) -> Iterator[tuple[int, int, int]]:
        doc, place = _unpack(t["docs"], np.int64), _unpack(t["firsts"], np.int64)
        if not t["ends"].null_count:
            yield from zip(doc.tolist(), place.tolist(), _unpack(t["ends"], np.int64).tolist())
            return
        unpack = zstandard.ZstdDecompressor().decompress
        distinct: dict[bytes, int] = {}
        which, numbers = [], []
        for sizes, pieces, copies in zip(t["sizes"], t["pieces"], t["which"]):
            size, data = np.frombuffer(unpack(sizes.as_py()), np.int32), unpack(pieces.as_py())
            here = np.array([distinct.setdefault(data[e - s:e], len(distinct))
                             for s, e in zip(size.tolist(), np.cumsum(size).tolist())])
            numbers.append(here)
            which.append(here[np.frombuffer(unpack(copies.as_py()), np.int32)])
        anchor = np.zeros(len(distinct), np.uint32)
        anchor[np.concatenate(numbers)] = _unpack(t["anchors"], np.uint32)
        yield from resolve(list(distinct), ~_repeated(anchor)[0], np.concatenate(which), doc, place)

    def resolved(t: pa.Table) -> pa.Table:
        found: dict[int, list[tuple[int, int]]] = {}
        for d, first, end in repeats(t):
            found.setdefault(int(d), []).append((first, end))
        return pa.table({"doc_id": pa.array(found.keys(), pa.int64()),
                         "spans": pa.array([np.array(s, np.int32).tobytes() for s in found.values()], pa.binary())})

    # An outer join, as an inner one would filter the texts first and need a shuffle of its own for them.
    return (packed.join(candidates, "doc_id", "left")
            .mapInArrow(pieces, "part long, docs binary, firsts binary, ends binary, which binary, "
                        "anchors binary, sizes binary, pieces binary")
            .groupBy("part").applyInArrow(resolved, spans_schema))


def with_spans(docs: DataFrame, kind: Repeats, cut: Callable, resolve: Callable) -> DataFrame:
    """(doc_id, packed, spans): every packed text with the list of its ``repeated_spans``, null if it has none.

    The texts meet first the places of their segments and later their spans. Both joins take them from one shuffle.
    """
    packed = packed_texts(docs)
    lists = (repeated_spans(docs, packed, kind, cut, resolve).groupBy("doc_id").agg(F.collect_list("spans").alias("spans"))
             .withColumnRenamed("doc_id", "d"))
    return packed.join(lists, F.col("doc_id") == F.col("d"), "left").select("doc_id", "packed", "spans")


def covered(n_units: int, packed: list[bytes] | None) -> np.ndarray:
    """True for each unit inside a span."""
    edges = np.zeros(n_units + 1, np.int32)
    if packed:
        span = np.frombuffer(b"".join(packed), np.int32).reshape(-1, 2)
        np.add.at(edges, span[:, 0], 1)
        np.add.at(edges, span[:, 1], -1)
    return np.cumsum(edges[:-1]) > 0
