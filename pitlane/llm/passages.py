"""Removing repeated passages of words by relative Lempel-Ziv parsing.

Segments that may repeat are gathered by anchor; together they are the reference blocks. Each segment is factored
greedily against all the others: from a word on, the longest run that also stands elsewhere in a block is one
factor. Factors of at least the wanted number of words are duplicate spans. A repeat may also begin inside a
factor and run past its end, so parsing resumes early enough to see every window that crosses the boundary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitlane.llm.repeats import MULTIPLIER, Repeats, covered, gram_hashes, unpacked, with_spans
from pitlane.session import ship_library

MATCH_WORDS = 35
INVERSE = pow(MULTIPLIER, -1, 2**64)


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def powers(factor: int, count: int) -> np.ndarray:
    """The first powers of a 64-bit number, from 1 on."""
    found = np.full(count, factor, np.uint64)
    found[0] = 1
    return np.cumprod(found, out=found)


def word_units(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial in its bytes, from running sums over the whole text."""
    words = split_words(text)
    if not words:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(data == ord(" "))
    starts = np.concatenate([[0], ends[:-1] + 1])
    sums = powers(MULTIPLIER, len(data))
    sums *= data + np.uint64(1)
    np.cumsum(sums, out=sums)
    before = sums[starts - 1]
    before[0] = 0
    return (sums[ends - 1] - before) * powers(INVERSE, len(data))[starts]


def first_two(which: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """True for two copies of each segment, enough to show that it is repeated."""
    order = np.argsort(which, kind="stable")
    sent = np.ones(len(which), bool)
    sent[order[2:][which[order[2:]] == which[order[:-2]]]] = False
    return sent


WORDS = Repeats(word_units, MATCH_WORDS, 8, first_two)


def factor_blocks(distinct: list[bytes], alone: np.ndarray, which: np.ndarray, docs: np.ndarray,
                  places: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(document, first word, end) of the factors of at least ``MATCH_WORDS`` words.

    A segment with several copies is one factor as a whole. The others are parsed, against all that share an anchor.
    """
    copied = np.bincount(which, minlength=len(distinct)) > 1
    for p, doc, place in zip(*(x[copied[which]].tolist() for x in (which, docs, places))):
        yield doc, place, place + distinct[p].count(b" ")
    blocks = np.nonzero(~(copied & alone))[0]
    if not len(blocks):
        return
    copy = np.zeros(len(distinct), np.int64)
    copy[which] = np.arange(len(which))
    copied, docs, places = copied[blocks], docs[copy[blocks]], places[copy[blocks]]
    split = [distinct[p].split() for p in blocks.tolist()]

    index: dict[bytes, int] = {}
    words = np.array([index.setdefault(w, len(index)) for p in split for w in p], np.int64)
    ends = np.cumsum([len(p) for p in split])
    starts = ends - [len(p) for p in split]
    # For each window, the next one with the same words, in a circle; one that stands alone meets itself.
    n = len(words) - MATCH_WORDS + 1
    key = gram_hashes(words + 1, MATCH_WORDS)
    whole = np.arange(n) + MATCH_WORDS <= np.repeat(ends, ends - starts)[:n]
    order = np.nonzero(whole)[0]
    order = order[np.argsort(key[order], kind="stable")]
    new = np.concatenate([[True], np.diff(key[order]) != 0]) if len(order) else np.zeros(0, bool)
    group = np.cumsum(new) - 1
    head = np.nonzero(new)[0]
    other = np.arange(n)
    following = np.append(order[1:], order[:1])
    tail = np.append(head[1:], len(order)) - 1
    following[tail] = order[head]
    other[order] = following
    elsewhere = np.nonzero((other != np.arange(n)) & ~np.repeat(copied, ends - starts)[:n])[0]

    bound = np.repeat(ends, ends - starts).tolist()
    text, twin = words.tolist(), other.tolist()
    segment = np.searchsorted(ends, elsewhere, side="right").tolist()
    resume, last = 0, -1
    for at, s in zip(elsewhere.tolist(), segment):
        if s == last and at < resume:
            continue
        # The longest of this factor, from the window's twin on.
        a, b = at, twin[at]
        if text[a:a + MATCH_WORDS] != text[b:b + MATCH_WORDS]:
            continue
        a, b, stop_a, stop_b = a + MATCH_WORDS, b + MATCH_WORDS, bound[at], bound[b]
        while a < stop_a and b < stop_b and text[a] == text[b]:
            a, b = a + 1, b + 1
        yield int(docs[s]), int(places[s]) + at - int(starts[s]), int(places[s]) + a - int(starts[s])
        # Windows that begin in this factor and cross its end are still to be seen.
        resume, last = a - MATCH_WORDS + 1, s


def _cut(text: str, first: np.ndarray, count: np.ndarray) -> list[bytes]:
    words = split_words(text)
    return [b" ".join(words[a:a + n + MATCH_WORDS - 1]) + b" " for a, n in zip(first.tolist(), count.tolist())]


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) of every document.

    A word goes if a window of ``MATCH_WORDS`` words over it stands anywhere else too, the same document
    included; the first copy goes with the others. Null and shorter texts keep everything.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, spans in zip(unpacked(b.column(1)), b.column(2)):
                words = split_words(text)
                gone = covered(len(words), spans.as_py())
                kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
                rows.append((len(words), int(gone.sum()), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    ship_library(docs.sparkSession)
    return with_spans(docs, WORDS, _cut, factor_blocks).mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept_sha256 string")
