"""Mixing sources of a corpus to target weights.

The mix takes a multiple of the corpus's words, shared among sources by weight. No source gives more than
``max_epochs`` times its size; what it cannot give goes to the others by weight. A source's documents are put
in a random order that depends only on (seed, document id). The mix takes whole epochs of a source first and
then the head of that order, cut at the exact word where the source's budget is reached.

No document moves: the order is cut into hash ranges, prefix sums of the range totals find the range that
holds the cut, and only that range is sorted. What is joined back to the documents is one row per source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.text import stored, words

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0
DOCS_PER_RANGE = 20_000


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = MIX_SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Word budget of each source: (source, source_size, target).

    ``sizes`` has one row per source (source, source_size). Sources take the weights in turn, in code point
    order with null last. A source's target is the smaller of its weighted share and its cap; the share per
    unit of weight is raised until the targets meet the total. Each step reads two sums, and sources that
    reached their cap stay there, so it ends after at most one step per source (usually a handful).
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(w) for w in weights]),
                        ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    ranked = stored(sizes.select("source", "source_size", turn.alias("weight"),
                                 (F.col("source_size") * max_epochs).alias("cap")), "mix-sources")
    total, weight, caps = ranked.agg(F.sum("source_size"), F.sum("weight"), F.sum("cap")).first()
    budget = min(share * (total or 0), caps or 0.0)
    unit, full = (budget / weight if weight else 0.0), -1
    while True:
        capped = F.col("weight") * F.lit(unit) >= F.col("cap")
        n, taken, open_weight = ranked.agg(
            F.count(F.when(capped, 1)), F.coalesce(F.sum(F.when(capped, F.col("cap"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0.0))).first()
        if n == full or not open_weight:
            break
        full, unit = n, (budget - taken) / open_weight
    return ranked.select("source", "source_size",
                         F.least(F.col("cap"), F.col("weight") * F.lit(float(unit))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = MIX_SHARE,
                max_epochs: float = MAX_EPOCHS, seed: int = 17, id_col: str = "doc_id",
                source_col: str = "source", size: Column | None = None) -> DataFrame:
    """Columns (doc, size, source_size, target, taken) for every row; ``doc`` holds the input row as a struct.

    ``taken`` is the number of the document's words in the mix, repeats counted: 0 leaves it out, more than
    its size repeats it. The one document at each source's cut is taken in part. ``size`` defaults to the
    words of column ``text``. A null text counts as empty; a null source is a source of its own; rows that
    repeat an id are cut alike; an empty table gives an empty mix.
    """
    size = word_count(F.col("text")) if size is None else size
    keyed = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"), size.alias("size"),
                        F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"), F.col(id_col).alias("id"))
    narrow = stored(keyed.select("source", "size", "key", "id"), "mix-sizes")
    by_source = narrow.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    targets = source_targets(by_source.select("source", "source_size"), weights, share, max_epochs)

    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(targets.withColumn("epochs", epochs.cast("long")).withColumn(
        "rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")), "mix-plan")

    # Ranges of the random order, by the leading bits of the key.
    n_docs = narrow.count()
    bits = max(4, math.ceil(math.log2(max(1, n_docs) / DOCS_PER_RANGE + 1)))
    in_range = F.shiftright("key", 64 - bits)
    totals = narrow.groupBy("source", in_range.alias("range")).agg(F.sum("size").alias("range_size"))
    before = F.sum("range_size").over(Window.partitionBy("source").orderBy("range")) - F.col("range_size")
    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    ranges = totals.select(F.col("source").alias("s"), "range", "range_size", before.alias("before"))
    cut_range = (ranges.join(plan, F.col("s").eqNullSafe(F.col("source")))
                 .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("range_size")))
                 .select("s", "range", "before", "rest"))
    # The document in which the rest of the budget runs out.
    place = Window.partitionBy("source").orderBy("key", "id")
    cut = (narrow.join(cut_range,
                       F.col("source").eqNullSafe(F.col("s")) & (in_range == F.col("range")))
           .withColumn("upto", F.col("before") + F.sum("size").over(place.rowsBetween(Window.unboundedPreceding, 0)))
           .where(F.col("upto") >= F.col("rest")).groupBy("s")
           .agg(F.min(F.struct("upto", "key", "id", "size", "rest")).alias("at")))
    last = cut.select("s", F.col("at.key").alias("cut_key"), F.col("at.id").alias("cut_id"),
                      (F.col("at.size") - F.col("at.upto") + F.col("at.rest")).alias("part"))
    budgets = stored(plan.join(last, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
                     .withColumnRenamed("source", "s"), "mix-budgets")

    place_of = F.struct(F.col("key"), F.col("id"))
    cut_at = F.struct(F.col("cut_key").alias("key"), F.col("cut_id").alias("id"))
    extra = (F.when(F.col("cut_key").isNull(), 0).when(place_of < cut_at, F.col("size"))
             .when(place_of == cut_at, F.col("part")).otherwise(0))
    return (keyed.join(budgets, F.col("source").eqNullSafe(F.col("s")), "left")
            .select("doc", "size", "source_size", "target", (F.col("epochs") * F.col("size") + extra).alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """The documents in the mix with ``mix_size`` (their words) and ``mix_taken`` (words the mix takes, repeats counted).

    Columns of ``docs`` with these names are replaced.
    """
    mixed = mix_sources(docs, weights).where("taken > 0")
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("mix_size", "mix_taken")]
    return mixed.select(*own, F.col("size").alias("mix_size"), F.col("taken").alias("mix_taken"))
