"""Finding benchmark passages in documents, word for word or reworded, by latent semantic retrieval.

Benchmark items and the passages of all documents give TF-IDF rows over the benchmark's vocabulary. A randomised
SVD finds the directions that carry most of their weight: tasks multiply their passages into a random test matrix
and back, Spark adds up the products, and their sum is orthonormalised. Every document is then cut into overlapping windows of 16, 32 and 64
words, which are projected onto those directions and compared with the items by cosine. Candidates are checked
word by word: the longest common subsequence must cover most of the item, or a good part of it and all of its
answer. Items of a few words are found by looking for all of their words in a row.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.text import stored
from pitlane.session import ship_library

WORD = re.compile(r"[^\W_]+")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces, so each of their letters counts as a word.
UNSPACED = ("\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
            "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
WORD_OR_LETTER = re.compile(rf"[^\W_{UNSPACED}]+|(?=\w)[{UNSPACED}]")
DIRECTIONS = 96
PASSAGE = 32  # words of a document that make up one TF-IDF row
TERMS_PER_SLICE = 1000
ITEMS_AT_ONCE = 5000
SHORT_ITEM_WORDS = 7  # items up to this length must be copied whole
STEP = 8
WINDOWS = (16, 32, 64)
MIN_COSINE = 0.45
MIN_COVERED = 0.5  # share of an item's latent weight that a window must reach
COPIED_SHARE = 0.8
REWORDED_SHARE = 0.65
ANSWER_WORDS = 4
COMMON_SHARE = 0.1  # terms in more documents than this say little; they only count for items with few others
DISTINCT_TERMS = 5
WORDS_AT_ONCE = 200_000
FOUND = "doc_id long, item_id long, cosine double, word_share double, item_words long"
# Documents go for a short item only if it has this many words and stands in few of them.
TELLING_WORDS = 4
RARE_SHARE = 0.001


def tokens(text: str | None) -> list[str]:
    lowered = (text or "").lower()
    unspaced = not lowered.isascii() and HAS_UNSPACED.search(lowered)
    return (WORD_OR_LETTER if unspaced else WORD).findall(lowered)


@dataclass
class Retriever:
    """Latent vectors of terms and of benchmark passages, grouped by the window that fits them."""

    items: list[tuple[int, list[int], list[int]]]  # item id, term of each word, terms of the answer
    vocabulary: dict[str, int]
    terms: np.ndarray  # one row per term and one of zeros for other words
    passages: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # window -> (index of item, unit vectors, lengths)
    short: dict[int, dict[bytes, list[int]]]  # number of words -> packed terms -> item ids


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one big-integer step per word of ``b``."""
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        if match := row & where.get(x, 0):
            row = (row + match | row & ~match) & full
    return len(a) - row.bit_count()


def _projected_gram(terms: np.ndarray, row: np.ndarray, weight: np.ndarray, test: np.ndarray) -> np.ndarray:
    """Sum of a'(a R) over TF-IDF rows a of unit length, given by the term and the row of each word, in order of rows."""
    out = np.zeros_like(test)
    counts = np.nonzero(weight[terms])[0]
    terms, row = terms[counts], row[counts]
    if not len(terms):
        return out
    starts = np.nonzero(np.diff(row, prepend=-1))[0]
    weighted = test * weight[:, None]
    back = np.add.reduceat(weighted[terms], starts) / np.add.reduceat(weight[terms] ** 2, starts)[:, None]
    of_word = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(terms)))
    order = np.argsort(terms, kind="stable")
    firsts = np.nonzero(np.diff(terms[order], prepend=-1))[0]
    found = terms[order[firsts]]
    out[found] = np.add.reduceat(back[of_word[order]], firsts) * weight[found, None]
    return out


def _passages(texts: Iterator[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(terms, number of the passage of each) of texts of packed terms, about ``WORDS_AT_ONCE`` at a time."""
    parts, rows, n, first = [], [], 0, 0
    for packed in texts:
        ids = np.frombuffer(packed, np.int32)
        for lo in range(0, len(ids), WORDS_AT_ONCE):
            parts.append(ids[lo:lo + WORDS_AT_ONCE])
            rows.append(first + np.arange(len(parts[-1])) // PASSAGE)
            first, n = int(rows[-1][-1]) + 1, n + len(parts[-1])
            if n >= WORDS_AT_ONCE:
                yield np.concatenate(parts), np.concatenate(rows)
                parts, rows, n, first = [], [], 0, 0
    if parts:
        yield np.concatenate(parts), np.concatenate(rows)


def corpus_gram(numbered: DataFrame, weight: np.ndarray, test: np.ndarray) -> np.ndarray:
    """``_projected_gram`` over the passages of all documents; words without a term weigh nothing."""
    weight, test = np.append(weight, 0.0), np.vstack([test, np.zeros(test.shape[1])])
    width = test.shape[1] * TERMS_PER_SLICE

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(test)
        for terms, row in _passages(t.as_py() for b in batches for t in b.column(0)):
            total += _projected_gram(terms, row, weight, test)
        flat, task = total.ravel(), TaskContext.get().partitionId()
        for k, lo in enumerate(range(0, len(flat), width)):
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([task]), pa.array([flat[lo:lo + width].tobytes()], pa.binary())],
                                             ["slice", "task", "sum"])

    def added(t: pa.Table) -> pa.Table:
        # In a fixed order, as sums of floats depend on it.
        parts = t.sort_by("task")["sum"]
        total = sum(np.frombuffer(x.as_py()) for x in parts)
        return pa.table({"slice": t["slice"][:1], "sum": pa.array([total.tobytes()], pa.binary())})

    sums = numbered.select("terms").mapInArrow(multiplied, "slice long, task long, sum binary").groupBy("slice").applyInArrow(
        added, "slice long, sum binary").collect()
    flat = np.concatenate([np.frombuffer(r["sum"]) for r in sorted(sums, key=lambda r: r["slice"])] or [np.zeros(test.size)])
    return flat.reshape(test.shape)[:-1]


def read_items(items: list[tuple[int, str, str | None]]) -> tuple[list, dict[str, int]]:
    """Benchmark items as words, without those that have none, and the number of each of their terms."""
    worded = [(i, tokens(text), tokens(answer)) for i, text, answer in items]
    worded = [x for x in worded if x[1]]
    return worded, {w: k for k, w in enumerate(sorted({w for _, text, answer in worded for w in text + answer}))}


def number_terms(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """(doc_id, terms): the number of each word of each text, packed; words of no item share the number after the last."""
    get, other = vocabulary.get, len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            packed = [np.array(list(map(get, words, repeat(other, len(words)))), np.int32).tobytes()
                      for words in (tokens(t.as_py()) for t in b.column(1))]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(packed, pa.binary())], ["doc_id", "terms"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, terms binary")


def build_retriever(numbered: DataFrame, worded: list, vocabulary: dict[str, int]) -> Retriever:
    """Index one block of benchmark items; term weights and directions come from all documents."""
    short: dict[int, dict[bytes, list[int]]] = {}
    for i, text, _ in worded:
        if len(text) <= SHORT_ITEM_WORDS:
            packed = np.array([vocabulary[w] for w in text], np.int32).tobytes()
            short.setdefault(len(text), {}).setdefault(packed, []).append(i)
    worded = [x for x in worded if len(x[1]) > SHORT_ITEM_WORDS]
    if not worded:
        return Retriever([], vocabulary, np.zeros((len(vocabulary) + 1, 1), np.float32), {}, short)

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, seen = 0, np.zeros(len(vocabulary) + 1, np.int64)
        for b in batches:
            for terms in b.column(0):
                seen[np.unique(np.frombuffer(terms.as_py(), np.int32))] += 1
            n += b.num_rows
        seen[-1] = n
        at = np.nonzero(seen)[0]
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["term", "docs"])

    counts = np.zeros(len(vocabulary) + 1)
    for r in numbered.select("terms").mapInArrow(presence, "term long, docs long").groupBy("term").agg(
            F.sum("docs").alias("docs")).collect():
        counts[r.term] = r.docs
    n_docs = max(1.0, counts[-1])
    item_rows = [np.array([vocabulary[w] for w in text]) for _, text, _ in worded]
    common = counts[:-1] > COMMON_SHARE * n_docs
    for row in item_rows:
        if len(np.unique(row[~common[row]])) < DISTINCT_TERMS:
            common[row] = False
    weight = np.where(common, 0, np.log((n_docs + 1) / (counts[:-1] + 0.5)) + 0.1)

    test = np.random.default_rng(7).standard_normal((len(vocabulary), DIRECTIONS))

    # Items count as much as the documents' passages, so that the directions tell them apart.
    corpus = corpus_gram(numbered, weight, test)
    own = _projected_gram(np.concatenate(item_rows), np.repeat(np.arange(len(item_rows)), [len(r) for r in item_rows]), weight, test)
    scale = np.linalg.norm(own) / (np.linalg.norm(corpus) + 1e-9)
    basis = np.linalg.qr(own + 0.3 * scale * corpus)[0]
    vectors = np.vstack([basis * weight[:, None], np.zeros(basis.shape[1])]).astype(np.float32)

    passages: dict[int, list[tuple[int, np.ndarray]]] = {w: [] for w in WINDOWS}
    for k, row in enumerate(item_rows):
        parts = math.ceil(len(row) / WINDOWS[-1])
        for part in np.array_split(row, parts):
            v = vectors[part].sum(axis=0)
            passages[next(w for w in WINDOWS if w >= len(part))].append((k, v))
    return Retriever([(i, [vocabulary[w] for w in text], [vocabulary[w] for w in answer or text[-ANSWER_WORDS:]])
                      for i, text, answer in worded], vocabulary, vectors,
                     {w: _unit_vectors(found) for w, found in passages.items() if found}, short)


def _unit_vectors(found: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = np.array([v for _, v in found], np.float32)
    length = np.linalg.norm(vectors, axis=1) + 1e-9
    return np.array([k for k, _ in found]), vectors / length[:, None], length


def _check(item: tuple[int, list[int], list[int]], around: list[int]) -> float:
    """Share of the item's words found in order, or 0 if it is too small for a copy or a rewording."""
    _, terms, answer = item
    share = common_subsequence(terms, around) / len(terms)
    reworded = share >= REWORDED_SHARE and common_subsequence(answer, around) == len(answer)
    return share if share >= COPIED_SHARE or reworded else 0.0


def find_copies(texts: list[bytes], index: Retriever) -> Iterator[tuple[int, int, float, float, int]]:
    """What ``search`` yields, for the short items that stand word for word in texts of packed terms."""
    first = {}
    for n, items in index.short.items():
        first[n] = np.zeros(len(index.vocabulary) + 1, bool)
        first[n][[np.frombuffer(packed, np.int32)[0] for packed in items]] = True
    for at, packed in enumerate(texts if first else ()):
        ids = np.frombuffer(packed, np.int32)
        for n, starts in first.items():
            places = np.nonzero(starts[ids[:max(0, len(ids) - n + 1)]])[0]
            runs = {packed[4 * p:4 * (p + n)] for p in places.tolist()}
            for item_id in {i for run in runs for i in index.short[n].get(run, ())}:
                yield at, item_id, 1.0, 1.0, n


def search(texts: list[bytes], index: Retriever) -> Iterator[tuple[int, int, float, float, int]]:
    """(position of text, item id, cosine, share of words, words of the item) for every longer benchmark item found in texts of packed terms."""
    if not index.passages:
        return
    other = len(index.vocabulary)
    at = 0
    while at < len(texts):
        first, n, starts, parts = at, 0, [], []
        while at < len(texts) and n < WORDS_AT_ONCE:
            starts.append(n)
            ids = np.frombuffer(texts[at], np.int32)
            # Windows must not reach into the next text.
            parts += [ids, np.full(WINDOWS[-1] + -len(ids) % STEP, other, np.int32)]
            n += len(ids) + len(parts[-1])
            at += 1
        ids = np.concatenate(parts)
        place = np.nonzero(index.terms[:, 0][ids])[0]
        blocks = np.zeros((len(ids) // STEP, index.terms.shape[1]), np.float32)
        if len(place):
            head = np.nonzero(np.diff(place // STEP, prepend=-1))[0]
            for lo in range(0, len(head), 20_000):
                part = head[lo:lo + 20_000]
                end = head[lo + 20_000] if lo + 20_000 < len(head) else len(place)
                blocks[place[part] // STEP] = np.add.reduceat(index.terms[ids[place[part[0]:end]]], part - part[0])
        summed, width, best = blocks, STEP, {}
        for window in WINDOWS:
            while width < window:
                summed = summed[:-(width // STEP)] + summed[width // STEP:]
                width *= 2
            if window not in index.passages:
                continue
            owner, vectors, length = index.passages[window]
            stride = max(1, window // 4 // STEP)
            tried = summed[::stride]
            size = np.linalg.norm(tried, axis=1) + 1e-9
            per_go = max(1, 4_000_000 // len(owner))
            for lo in range(0, len(tried), per_go):
                reach = tried[lo:lo + per_go] @ vectors.T
                near = reach >= np.maximum(MIN_COSINE * size[lo:lo + per_go, None], MIN_COVERED * length)
                for w, k in zip(*np.nonzero(near)):
                    item = index.items[owner[k]]
                    begin = int(lo + w) * stride * STEP
                    doc = bisect_right(starts, begin) - 1
                    found = best.get((doc, item[0]), (0.0, 0.0, 0))
                    if found[1] == 1:
                        continue
                    pad = len(item[1]) if len(item[1]) > window else window // 4
                    stop = starts[doc + 1] if doc + 1 < len(starts) else len(ids)
                    # Words outside the vocabulary are all different, so they match nothing.
                    around = ids[max(starts[doc], begin - pad):min(stop, begin + window + pad)]
                    share = _check(item, around[around != other].tolist())
                    if share > found[1]:
                        best[doc, item[0]] = (float(reach[w, k] / size[lo + w]), share, len(item[1]))
        for (doc, item_id), found in best.items():
            yield first + doc, item_id, *found


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, answer_col: str | None = None) -> DataFrame:
    """(doc_id, item_id, cosine, word_share, item_words): one row for each benchmark item found in each document.

    ``benchmark`` has item_id and text, and may name a column with the answer; else an item's last words stand for
    it. Items are searched in blocks of ``ITEMS_AT_ONCE``, so any number fits. Items of up to
    ``SHORT_ITEM_WORDS`` words are found only as whole copies, word after word. Null texts match nothing.
    """
    ship_library(docs.sparkSession)
    items = benchmark.where("text is not null and item_id is not null").select(
        "item_id", "text", (F.col(answer_col) if answer_col else F.lit(None).cast("string")).alias("answer")).distinct()
    blocks = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    found = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).orderBy("item_id", "text")
        worded, vocabulary = read_items([tuple(r) for r in block.collect()])
        if not worded:
            continue
        numbered = stored(number_terms(docs, vocabulary), "numbered-terms")
        index = build_retriever(numbered, worded, vocabulary)
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for b in batches:
                texts = b.column(1).to_pylist()
                hits = [*search(texts, shared.value), *find_copies(texts, shared.value)]
                where = pa.array([h[0] for h in hits], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(where), *(pa.array([h[i] for h in hits], kind) for i, kind in
                                                ((1, pa.int64()), (2, pa.float64()), (3, pa.float64()), (4, pa.int64())))],
                    ["doc_id", "item_id", "cosine", "word_share", "item_words"])

        hits = numbered.mapInArrow(run, FOUND)
        found = hits if found is None else found.union(hits)
    return docs.sparkSession.createDataFrame([], FOUND) if found is None else found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents table without documents that hold a benchmark item.

    Short items are often everyday phrases. One of up to ``SHORT_ITEM_WORDS`` words counts only if it has
    ``TELLING_WORDS`` or more and stands in a single document or in at most ``RARE_SHARE`` of all. Documents without
    an id or text stay; rows that repeat an id go together.
    """
    found = stored(find_benchmark_passages(docs, benchmark), "benchmark-passages")
    short = found.where(F.col("item_words") <= SHORT_ITEM_WORDS)
    rare = max(1, int(RARE_SHARE * docs.count()))
    holders = short.where(F.col("item_words") >= TELLING_WORDS).select("doc_id", "item_id", "item_words").distinct()
    telling = holders.groupBy("item_id", "item_words").agg(F.count("*").alias("n")).where(F.col("n") <= rare)
    leaked = found.where(F.col("item_words") > SHORT_ITEM_WORDS).select("doc_id").union(
        holders.join(telling, ["item_id", "item_words"]).select("doc_id"))
    leaked = stored(leaked.distinct(), "contaminated").withColumnRenamed("doc_id", "leaked")
    return docs.join(leaked, docs["doc_id"] == leaked["leaked"], "left_anti")
