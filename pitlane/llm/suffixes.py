"""Removing long byte strings that an earlier document already has, with Burrows-Wheeler intervals.

Segments that may repeat are gathered by anchor and joined into one text. Its suffix array gives the
Burrows-Wheeler transform. Starting from all suffixes, intervals are extended backwards by one letter at a time,
breadth first: intervals met at step n border on suffixes that share exactly n letters with them, so common
prefixes appear in increasing length. The search stops at the wanted length; suffixes without a border between
them share at least that many bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitlane.llm.repeats import Repeats, covered, unpacked, with_spans
from pitlane.session import ship_library

MATCH_BYTES = 50


def encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def byte_units(text: str | None) -> np.ndarray:
    return np.frombuffer(encoded(text), np.uint8)


def first_owners(which: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """True for the copies in the document with the smallest id; every later document loses its copy."""
    least = np.full(which.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, which, docs)
    return docs == least[which]


BYTES = Repeats(byte_units, MATCH_BYTES, 24, first_owners)


def suffix_array(letters: np.ndarray) -> np.ndarray:
    """Order of the suffixes of ``letters`` (values below 256).

    The first eight letters are compared at once. After that the compared length doubles each time, and only
    suffixes that are still equal are sorted again.
    """
    n = len(letters)
    padded = np.concatenate([letters, np.zeros(8, letters.dtype)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k:n + k]
    order = np.argsort(key)
    place, key, known = np.arange(n), key[order], 8
    suffix, rank = order, np.zeros(n + 1, np.int64)
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[suffix] = place[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))] + 1
        equal = ~(new & np.append(new[1:], True))
        place, suffix = place[equal], suffix[equal]
        if not len(place):
            return order
        key = rank[suffix] * (n + 1) + rank[np.minimum(suffix + known, n)]
        again = np.argsort(key)
        key, suffix = key[again], suffix[again]
        order[place] = suffix
        known *= 2


def prefix_borders(letters: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """True where a suffix, in sorted order, shares fewer than ``length`` letters with the one before it."""
    n = len(letters)
    last = letters[order - 1].astype(np.int16)  # the letter before each suffix; the whole text has none
    last[order == 0] = -1
    by_letter = np.argsort(last, kind="stable")
    back = np.empty(n, np.int32)  # place of the suffix that is one letter longer
    back[by_letter] = np.arange(n)
    same = np.diff(last[by_letter]) == 0
    following, previous = np.full(n, n, np.int32), np.full(n, -1, np.int32)
    following[by_letter[:-1][same]] = by_letter[1:][same]
    previous[by_letter[1:][same]] = by_letter[:-1][same]

    border = np.zeros(n + 1, bool)
    # Strings of one letter.
    starts = np.nonzero(np.concatenate([[True], np.diff(letters[order]) != 0]))[0]
    stops = np.append(starts[1:], n)
    border[starts] = border[n] = True
    for _ in range(1, length):
        if not len(starts):
            break
        size = stops - starts
        inside = np.arange(size.sum(), dtype=np.int32) + np.repeat((starts - (np.cumsum(size) - size)).astype(np.int32), size)
        inside_start, inside_stop = np.repeat(starts, size), np.repeat(stops, size)
        letter = last[inside] >= 0
        first = back[inside[letter & (previous[inside] < inside_start)]]
        end = back[inside[letter & (following[inside] >= inside_stop)]] + 1
        # Intervals of one step do not overlap, so sorting pairs their ends.
        first.sort()
        end.sort()
        new = ~border[end]
        starts, stops = first[new], end[new]
        border[stops] = True
    return border[:n]


def _owned_before(pieces: list[bytes], owner: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(piece, first byte, end) of the bytes under windows that a piece with a smaller owner holds too."""
    data = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)  # no UTF-8 text has byte 255
    letters = np.where(data == 255, 0, data + 1).astype(np.uint8)
    order = suffix_array(letters)
    group = np.cumsum(prefix_borders(letters, order, MATCH_BYTES)) - 1
    sizes = np.array([len(p) + 1 for p in pieces])
    starts = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(pieces)), sizes)
    least = np.full(group[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, owner[piece[order]])
    earliest = np.empty(len(letters), np.int64)
    earliest[order] = least[group]

    lost = earliest < owner[piece]
    lost[starts[:, None] + sizes[:, None] - 1 - np.arange(MATCH_BYTES)] = False
    edge = np.diff(np.concatenate([[0], lost, [0]]).astype(np.int8))
    for a, b in zip(np.nonzero(edge == 1)[0].tolist(), np.nonzero(edge == -1)[0].tolist()):
        p = int(piece[a])
        yield p, a - int(starts[p]), b - int(starts[p]) + MATCH_BYTES - 1


def earlier_copies(distinct: list[bytes], alone: np.ndarray, which: np.ndarray, docs: np.ndarray,
                   places: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(document, first byte, end) of the bytes under windows that also start in a document with a smaller id."""
    owner = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(owner, which, docs)
    # The first owner of a piece loses what others had before; every later document loses all of it.
    runs: dict[int, list[tuple[int, int]]] = {}
    if not alone.all():
        several = np.nonzero(~alone)[0]
        for p, a, b in _owned_before([distinct[p] for p in several.tolist()], owner[several]):
            runs.setdefault(int(several[p]), []).append((a, b))
    for p, doc, place, first in zip(which.tolist(), docs.tolist(), places.tolist(), owner[which].tolist()):
        if doc > first:
            yield doc, place, place + len(distinct[p])
        else:
            for a, b in runs.get(p, ()):
                yield doc, place + a, place + b


def _cut(text: str, first: np.ndarray, count: np.ndarray) -> list[bytes]:
    data = encoded(text)
    return [data[a:a + n + MATCH_BYTES - 1] for a, n in zip(first.tolist(), count.tolist())]


def remove_earlier_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every document.

    A byte goes if a string of ``MATCH_BYTES`` bytes over it also starts in a document with a smaller id. Null
    and shorter texts keep everything; rows that repeat an id count as one document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, spans in zip(unpacked(b.column(1)), b.column(2)):
                data = np.frombuffer(encoded(text), np.uint8)
                gone = covered(len(data), spans.as_py())
                n_spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), n_spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(3)),
                 pa.array([r[3] for r in rows], pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    ship_library(docs.sparkSession)
    return with_spans(docs, BYTES, _cut, earlier_copies).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
