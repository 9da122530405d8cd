"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds whole words and word beginnings that are far more common in documents labelled toxic. It is
kept as a trie, and a Levenshtein automaton runs over the trie: its states are sets of (trie node, edits
spent), made deterministic as words need them. A word is read once, letter by letter, and most words leave
the automaton after two or three letters. Hits are then weighed in their context: terms inside quotation
marks count apart from direct ones, and the densest stretch of a text counts by itself.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.text import stored
from pitlane.session import ship_library

WORD = re.compile(r"[^\W_]+")
QUOTED = re.compile(r'"[^"\n]{1,400}"|“[^”\n]{1,400}”|«[^»\n]{1,400}»|„[^“\n]{1,400}“')
TRAINING_DOCS = 6000
STEM_LETTERS = 4
MIN_TOXIC_DOCS = 3
MIN_LOG_ODDS = 2.5
MIN_SURPRISE = 24.0  # likelihood ratio statistic against an even spread over all documents: one in a million by chance
EDIT_LETTERS = 5  # words of at least this length may be misspelled by one edit
STEM_EDIT_LETTERS = 6  # and so may beginnings of this length, before their last letter
CONTEXT_WORDS = 40
TOXIC_SCORE = 0.7
REMEMBERED_WORDS = 200_000


class FuzzyTrie:
    """Finds the lexicon entry a word matches: a whole word within one edit, or an entry ending in ``*`` as its beginning or all of it."""

    def __init__(self, weights: dict[str, float]):
        self.nodes: list[dict[str, int]] = [{}]
        self.ends: dict[int, tuple[float, int]] = {}
        self.stems: dict[int, tuple[float, int]] = {}
        for term, weight in weights.items():
            stem, node = term.endswith("*"), 0
            for letter in term.rstrip("*"):
                if letter not in self.nodes[node]:
                    self.nodes[node][letter] = len(self.nodes)
                    self.nodes.append({})
                node = self.nodes[node][letter]
            edits = int(len(term) > STEM_EDIT_LETTERS if stem else len(term) >= EDIT_LETTERS)
            (self.stems if stem else self.ends)[node] = (weight, edits)
        self.start = self._skip({(0, 0)})
        self.steps: dict[tuple[frozenset, str], tuple[frozenset, list[tuple[bool, float]]]] = {}
        self.known: dict[str, tuple[float, bool] | None] = {}

    def _skip(self, states: set[tuple[int, int]]) -> frozenset:
        """Add the states reached when the word lacks the next letter of a term."""
        return frozenset(states | {(child, 1) for node, e in states if e == 0 for child in self.nodes[node].values()})

    def _step(self, states: frozenset, letter: str) -> tuple[frozenset, list[tuple[bool, float]]]:
        """The states after a letter, and the beginnings that end with it."""
        moved, begun = set(), []
        for node, edits in states:
            if letter in self.nodes[node]:
                child = self.nodes[node][letter]
                moved.add((child, edits))
                if child in self.stems and edits <= self.stems[child][1]:
                    begun.append((edits == 0, self.stems[child][0]))
            if edits == 0:
                moved.add((node, 1))
                moved.update((child, 1) for child in self.nodes[node].values())
        return self._skip(moved), begun

    def find(self, word: str) -> tuple[float, bool] | None:
        """(weight, exact) of the entry that fits best, or None."""
        if word in self.known:
            return self.known[word]
        states, found = self.start, []
        for letter in word:
            key = (states, letter)
            if key not in self.steps:
                self.steps[key] = self._step(states, letter)
            states, begun = self.steps[key]
            found += begun
            if not states:
                break
        else:
            found += [(e == 0, self.ends[n][0]) for n, e in states if n in self.ends and e <= self.ends[n][1]]
        best = max(found, default=None)
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        self.known[word] = best and (best[1], best[0])
        return self.known[word]


def context_features(text: str | None, lexicon: FuzzyTrie) -> list[float]:
    """Logarithms of: exact, misspelled and quoted hits, the hits of the densest stretch, and hits per hundred words."""
    lowered = (text or "").lower()
    vocabulary = WORD.findall(lowered)
    hits = {w: hit for w in set(vocabulary) if (hit := lexicon.find(w))}
    if not hits:
        return [0.0] * 5
    quotes = [m.span() for m in QUOTED.finditer(lowered)]
    exact = fuzzy = quoted = 0.0
    direct, q = [], 0
    for i, m in enumerate(WORD.finditer(lowered)):
        if m[0] not in hits:
            continue
        weight, same = hits[m[0]]
        while q < len(quotes) and quotes[q][1] <= m.start():
            q += 1
        if q < len(quotes) and quotes[q][0] <= m.start():
            quoted += weight
            continue
        direct.append((i, weight))
        exact, fuzzy = exact + weight * same, fuzzy + weight * (not same)
    densest = first = 0
    inside = 0.0
    for i, weight in direct:
        inside += weight
        while direct[first][0] <= i - CONTEXT_WORDS:
            inside -= direct[first][1]
            first += 1
        densest = max(densest, inside)
    return [math.log1p(x) for x in (exact, fuzzy, quoted, densest, 100 * (exact + fuzzy) / len(vocabulary))]


@dataclass
class ToxicityModel:
    """Lexicon weights and the logistic regression over context features."""

    lexicon: dict[str, float]
    weights: list[float]
    bias: float
    _trie: FuzzyTrie | None = field(default=None, repr=False)

    def score(self, text: str | None) -> float:
        if self._trie is None:
            self._trie = FuzzyTrie(self.lexicon)
        z = self.bias + sum(w * x for w, x in zip(self.weights, context_features(text, self._trie)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch: documents and toxic documents that hold each word and each word beginning."""
    for b in batches:
        docs, toxic = Counter(), Counter()
        for text, label in zip(b.column(0), b.column(1)):
            terms = set()
            for w in set(WORD.findall((text.as_py() or "").lower())):
                terms.add(w)
                terms.update(w[:n] + "*" for n in range(STEM_LETTERS, min(len(w), 12) + 1))
            docs.update(terms)
            if label.as_py():
                toxic.update(terms)
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs.keys(), pa.string()), pa.array(docs.values(), pa.int64()),
             pa.array([toxic[t] for t in docs], pa.int64())], ["term", "docs", "toxic"])


def choose_lexicon(counts: list[tuple[str, int, int]], n_docs: int, n_toxic: int) -> dict[str, float]:
    """Terms with the strongest evidence, weighted by log odds.

    A term stays out if a chosen beginning matches it. A beginning also needs evidence besides the chosen terms that
    start with it, or it would only repeat them.
    """
    def log_odds(docs: int, toxic: int) -> float:
        return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((docs - toxic + 0.5) / (n_docs - n_toxic + 1))

    scored = []
    for term, docs, toxic in counts:
        # A whole word explains a text better than the beginnings it shares with nothing else.
        evidence = toxic * log_odds(docs, toxic) * (1 if term.endswith("*") else 1.1)
        scored.append((evidence, len(term), term, docs, toxic))
    chosen: dict[str, float] = {}
    clean_known, toxic_known = Counter(), Counter()
    for _, _, term, docs, toxic in sorted(scored, reverse=True):
        bare = term.rstrip("*")
        starts = [bare[:n] for n in range(1, len(bare) + 1)]
        if any(s + "*" in chosen for s in starts):
            continue
        if term.endswith("*"):
            more, clean = toxic - toxic_known[bare], max(0, docs - toxic - clean_known[bare])
            if more < MIN_TOXIC_DOCS or log_odds(more + clean, more) < MIN_LOG_ODDS:
                continue
        chosen[term] = log_odds(docs, toxic)
        clean_known.update(dict.fromkeys(starts, docs - toxic))
        toxic_known.update(dict.fromkeys(starts, toxic))
    return chosen


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.5) -> tuple[list[float], float]:
    """Newton steps for a logistic regression with a small ridge penalty."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    w, penalty = np.zeros(x1.shape[1]), np.diag([ridge] * x.shape[1] + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        slope = x1.T @ (p - y) + penalty @ w
        w -= np.linalg.solve((x1 * (p * (1 - p) + 1e-9)[:, None]).T @ x1 + penalty, slope)
    return w[:-1].tolist(), float(w[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                   max_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts of ``docs``.

    At most ``max_docs`` labelled documents are used, half of them toxic if there are as many, those with the smallest
    hash of their id; scores still follow the share of toxic labels. ``usable`` limits which. Documents without a label or text are left out. Without labels every score is even.
    """
    spark = docs.sparkSession
    ship_library(spark)
    labelled = labels.where("toxic is not null and doc_id is not null")
    labelled = labelled.where(usable) if usable is not None else labelled
    labelled = labelled.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    all_docs, all_toxic = labelled.agg(F.count("*"), F.count_if(F.col("toxic") != 0)).first()
    all_clean = all_docs - all_toxic
    take_toxic = min(all_toxic, max(max_docs // 2, max_docs - all_clean))
    take_clean = min(all_clean, max_docs - take_toxic)
    order = F.xxhash64("doc_id"), "doc_id"
    picked = (labelled.where("toxic <> 0").orderBy(*order).limit(take_toxic)
              .union(labelled.where("toxic = 0").orderBy(*order).limit(take_clean)))
    sample = stored(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")
                    .select("text", "toxic"), "toxicity-sample")
    n_docs, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n_docs:
        return ToxicityModel({}, [0.0] * 5, 0.0)
    counts = (sample.mapInArrow(_term_counts, "term string, docs long, toxic long").groupBy("term")
              .agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
              .where(F.col("toxic") >= MIN_TOXIC_DOCS))
    odds = (F.log((F.col("toxic") + 0.5) / (n_toxic + 1))
            - F.log((F.col("docs") - F.col("toxic") + 0.5) / (n_docs - n_toxic + 1)))
    share, clean = (n_toxic + 0.5) / (n_docs + 1), F.col("docs") - F.col("toxic")
    surprise = 2 * (F.col("toxic") * F.log(F.col("toxic") / (F.col("docs") * share))
                    + F.when(clean > 0, clean * F.log(clean / (F.col("docs") * (1 - share)))).otherwise(0.0))
    telling = counts.where((odds >= MIN_LOG_ODDS) & (surprise >= MIN_SURPRISE))
    lexicon = choose_lexicon([tuple(r) for r in telling.collect()], n_docs, n_toxic)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = FuzzyTrie(lexicon)
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([context_features(t.as_py(), trie) for t in b.column(0)], pa.list_(pa.float64())),
                 b.column(1)], ["x", "toxic"])

    rows = sample.mapInArrow(features, "x array<double>, toxic int").collect()
    weights, bias = _fit_logistic(np.array([r.x for r in rows]), np.array([r.toxic for r in rows], float))
    if take_toxic and take_clean:
        bias += math.log(all_toxic / all_clean) - math.log(take_toxic / take_clean)
    return ToxicityModel(lexicon, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep_below: float | None = None) -> DataFrame:
    """Score whole texts: (doc_id, score), or with ``keep_below`` the rows of ``docs`` that score less, unchanged.

    Null and empty texts score as a text without any listed term.
    """
    ship_library(docs.sparkSession)
    at, ids = docs.columns.index("text"), docs.columns.index("doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = pa.array([model.score(t.as_py()) for t in b.column(at)], pa.float64())
            if keep_below is None:
                yield pa.RecordBatch.from_arrays([b.column(ids), scores], ["doc_id", "score"])
            else:
                yield b.filter(pa.array(scores.to_numpy() < keep_below))

    return docs.mapInArrow(run, "doc_id long, score double" if keep_below is None else docs.schema)
