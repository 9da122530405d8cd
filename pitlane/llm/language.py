"""Language identification with bit-sliced Bloom filters over character n-grams.

One table of bit masks holds a Bloom filter for every language: bit L of each slot belongs to language L. One
lookup per hash function, joined by AND, returns all languages that contain an n-gram. A text's n-grams are
counted per language, each count is corrected for the filter's false positives, and the highest count wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.text import stored
from pitlane.session import ship_library

UNKNOWN = "und"
DOCS_PER_LANGUAGE = 1500
GRAMS_PER_LANGUAGE = 20_000
SLOT_BITS = 19
HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
BYTES_AT_ONCE = 1 << 20


def grams(text: str) -> np.ndarray:
    """Every 4-byte window of the lower-cased text between two spaces, as numbers."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "surrogatepass") + b" ", np.uint8)
    if len(data) < 4:
        data = np.pad(data, (0, 4 - len(data)), constant_values=32)
    wide = data.astype(np.uint32)
    return wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24


def slots(found: np.ndarray) -> list[np.ndarray]:
    return [(found * np.uint32(h)) >> np.uint32(32 - SLOT_BITS) for h in HASHES]


@dataclass
class LanguageFilters:
    """The languages, a table of 64 languages per plane, and each language's false-positive rate."""

    languages: list[str]
    planes: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def build(cls, profiles: dict[str, np.ndarray]) -> LanguageFilters:
        names = sorted(profiles)
        planes = np.zeros((len(names) + 63 >> 6, 1 << SLOT_BITS), np.uint64)
        fill = []
        for i, name in enumerate(names):
            mine = np.zeros(1 << SLOT_BITS, bool)
            for s in slots(profiles[name]):
                mine[s] = True
            planes[i >> 6][mine] |= np.uint64(1 << (i & 63))
            fill.append(mine.mean())
        return cls(names, planes, np.array(fill) ** len(HASHES))

    def counts(self, text: str) -> np.ndarray:
        """N-grams of the text that each language contains, less those expected by chance."""
        every, total = grams(text), np.zeros(len(self.languages))
        for at in range(0, len(every), BYTES_AT_ONCE):
            part = slots(every[at:at + BYTES_AT_ONCE])
            for p, plane in enumerate(self.planes):
                masks = plane[part[0]] & plane[part[1]] & plane[part[2]]
                masks = masks[masks != 0]
                for i in range(64 * p, min(64 * p + 64, len(self.languages))):
                    total[i] += np.count_nonzero(masks & np.uint64(1 << (i & 63)))
        return np.maximum(0, (total - len(every) * self.false_rate) / (1 - self.false_rate))

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        counts = self.counts(text)
        best = int(counts.argmax())
        return self.languages[best], float((counts[best] + 1e-3) / (counts.sum() + 1e-3 * len(counts)))


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        by_language: dict[str, list[np.ndarray]] = {}
        for text, lang in zip(b.column(0), b.column(1)):
            by_language.setdefault(lang.as_py(), []).append(grams(text.as_py()))
        for lang, found in by_language.items():
            gram, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram)), pa.array(gram.astype(np.int64)),
                                              pa.array(n.astype(np.int64))], ["lang", "gram", "n"])


def learn_languages(docs: DataFrame, usable: Column | None = None, docs_per_language: int = DOCS_PER_LANGUAGE,
                    grams_per_language: int = GRAMS_PER_LANGUAGE) -> LanguageFilters:
    """Learn every language named in ``docs`` (doc_id, text, lang).

    Each language is described by its ``grams_per_language`` most frequent n-grams, and learned from at most ``docs_per_language`` documents, those with the smallest hash of their
    id; only documents whose hash can be among those are ranked. An n-gram belongs to a language where it is at least half as frequent as in the language that uses it most.
    """
    ship_library(docs.sparkSession)
    known = docs.where("text is not null and lang is not null")
    known = known.where(usable) if usable is not None else known
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # One row a language, as in the filters themselves. Twice the wanted number is below the limit on average.
    limits = known.groupBy(F.col("lang").alias("of")).agg((2.0 * docs_per_language / F.count("*") - 0.5).alias("limit"))
    low = known.select("doc_id", "lang").join(F.broadcast(limits), F.col("lang") == F.col("of")).where(
        F.xxhash64("doc_id") / F.lit(2.0 ** 64) <= F.col("limit"))
    picked = stored(low.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
                    .where(F.col("place") <= docs_per_language).select("doc_id").distinct(), "language-sample")
    counts = (known.join(picked, "doc_id").select("text", "lang")
              .mapInArrow(_gram_counts, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("share"), "gram"))
    own = (counts.withColumn("share", share)
           .where(F.col("n") > 1).withColumn("most", F.max("share").over(Window.partitionBy("gram")))
           .where(F.col("share") >= F.col("most") / 2).withColumn("rank", rank)
           .where(F.col("rank") <= grams_per_language))
    profiles = own.groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()
    return LanguageFilters.build({r.lang: np.array(r.grams, np.int64).astype(np.uint32) for r in profiles})


def identify_language(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text; ``und`` with score 0 where the text is null or has no letter."""
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [shared.value.predict(t.as_py()) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([x[0] for x in found], pa.string()),
                                              pa.array([x[1] for x in found], pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(run, "doc_id long, lang_pred string, score double")
