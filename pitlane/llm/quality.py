"""Quality rules for documents and for the hosts they come from.

Every document is measured and checked against base rules. Hosts are then judged by how many of their
documents fail: the failure rate of a host is shrunk towards that of all hosts with a beta prior fitted to
them, so a host with few documents needs much stronger evidence than a large one. A host whose shrunk rate
passes the limit takes its remaining documents with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.text import SPACE_CONTROLS, stored, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_RATE = 0.6
MAX_LIKENESS = 1 / 3  # the prior never counts less than two documents


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a run of three words found twice or more in the array, the first one included.

    Runs are compared by 64-bit hash. Most texts repeat none and end at the distinct count; for the others the
    runs are sorted by (hash, position), so the cost never grows with the square of a text's length.
    """
    runs = F.transform(F.sequence(F.lit(0), F.size(tokens) - 3),
                       lambda i: F.xxhash64(tokens[i], tokens[i + 1], tokens[i + 2]))
    ordered = lambda r: F.array_sort(F.transform(r, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = lambda s: F.array_sort(F.transform(
        F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])),
        lambda x: x["i"]))
    covered = lambda p: F.aggregate(
        F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))),
        F.lit(0), lambda a, b: a + b)
    bound = lambda value, then: F.transform(F.array(value), then)[0]
    return F.when(F.size(tokens) < 4, 0).otherwise(
        bound(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(
            bound(ordered(r), lambda s: bound(repeated(s), covered)))))


def document_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      host_col: str = "source") -> DataFrame:
    """One row per document: doc_id, host, counts and whether the base rules fail.

    A null text counts as empty, and an empty text fails for its length.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spaces = " " + SPACE_CONTROLS
    tokens = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).cast("string").alias("host"),
                         text.alias("text")).withColumn("words", words(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, spaces, "")) > 0)
    measured = tokens.select(
        "doc_id", "host", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", spaces, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"), repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return measured.select(
        "doc_id", "host", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", failed.alias("base_failed"))


def host_verdicts(measures: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: host, n_docs, n_failed, fail_rate (shrunk) and host_failed.

    The beta prior comes from the hosts by the method of moments. Their rates differ by chance too, most of all those of
    hosts with few documents, so the spread that chance explains is taken off first. What remains gives the likeness of
    documents of one host: 0 if hosts do not differ, and then each has the rate of all. Documents without a host are
    judged as one host.
    """
    hosts = measures.groupBy("host").agg(F.count("*").alias("n_docs"),
                                         F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    n, failed = F.col("n_docs").cast("double"), F.col("n_failed").cast("double")
    fleet = hosts.agg((F.sum(failed) / F.sum(n)).alias("mean"), F.sum(n).alias("docs"), F.count("*").alias("hosts"),
                      (F.sum(n * n) / F.sum(n)).alias("usual"), F.sum(failed * failed / n).alias("squares"))
    chance = F.col("hosts") - 1
    seen = F.try_divide(F.col("squares") - F.col("docs") * F.col("mean") ** 2, F.col("mean") * (1 - F.col("mean")))
    likeness = F.try_divide(seen - chance, F.col("docs") - F.col("usual") - chance)
    prior = fleet.select("mean", F.greatest(F.lit(0.0), F.least(F.lit(MAX_LIKENESS), F.coalesce(likeness, F.lit(0.0))))
                         .alias("likeness"))
    other = 1 - F.col("likeness")
    shrunk = (failed * F.col("likeness") + F.col("mean") * other) / (n * F.col("likeness") + other)
    # The prior is one row, joined to the few numbers of each host.
    return (hosts.join(F.broadcast(prior)).select("host", "n_docs", "n_failed", shrunk.alias("fail_rate"))
            .withColumn("host_failed", F.col("fail_rate") > max_rate))


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                        max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Measures of every document, the rates of its host, and ``kept``: it passes the base rules and so does its host."""
    measures = stored(document_measures(docs, id_col, text_col, host_col), "quality-measures")
    hosts = host_verdicts(measures, max_host_rate).withColumnRenamed("host", "h")
    return (measures.join(hosts, F.col("host").eqNullSafe(F.col("h")), "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
            .select(*measures.columns, "fail_rate", "host_failed", "kept"))
