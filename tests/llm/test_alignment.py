"""Tokenizer alignment against whole-text tokenizing and comparison of every token with every other."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from pitlane.llm import alignment

ODD = [None, "", " ", "  two  spaces ", "tab\t and\n line \n\n", "a b   c", "日本語の文 です。", "naïve café — “quoted” 🙂👍🏽",
       "it's we'll 1234567 x=y_z; <|endoftext|> <s> </s> <0x0A>", "low▁line", "\x1c sep \x1f\x00", "word " * 3000, "é ﬁ ½",
       "x" * 5000, "same text twice", "same text twice", "trailing space ", "　wide　 space", "\r\n", "don 't  stop"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def whole_text(pair: alignment.TokenizerPair, text: str | None):
    """Groups as text, their number and all links, from the tokens of the whole text."""
    a = pair.a.encode(" " + text, add_special_tokens=False).ids if text else []
    b = pair.b.encode(text) if text else []
    spans = []
    for ids, of in ((a, pair.bytes_a), (b, pair.bytes_b)):
        ends = list(accumulate(len(of[i]) for i in ids))
        if text and b"".join(of[i] for i in ids) != (" " + text).encode():
            return [], [], [], []
        spans.append(list(zip([0, *ends], ends)))
    common = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
    groups = ["|".join(",".join(str(i) for i, (_, e) in zip(ids, span) if lo < e <= hi) for ids, span in zip((a, b), spans))
              for lo, hi in zip([0, *common], common)]
    links = [(x, y) for x, (s, e) in zip(a, spans[0]) for y, (t, u) in zip(b, spans[1]) if s < u and t < e]
    return a, b, groups, links


def test_every_column_equals_brute_force(spark, files):
    rng = random.Random(5)
    vocabulary = ["the", "thé", "of", "un-", "12.5", "tokenizer,", "\n", "", "(x)", "é"]
    texts = ODD + [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(60)]
    texts = [t for t in texts if len(t or "") < 6000] + ["ab cd " * 200]
    pair = alignment.TokenizerPair(*files)
    found = {i: whole_text(pair, t) for i, t in enumerate(texts)}
    docs_with = Counter(p for f in found.values() for p in set(f[3]))
    best = defaultdict(int)
    for (a, _), n in docs_with.items():
        best[a] = max(best[a], n)
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, at string, block int")
    got = alignment.align_tokenizers(rows.repartition(3), *files).collect()
    assert len(got) == len(texts)
    for r in got:
        a, b, groups, links = found[r.doc_id]
        assert tuple(r)[1:] == (len(a), len(b), len(groups), len(links), sum(docs_with[p] == best[p[0]] for p in links),
                                sum(docs_with[p] for p in links), ";".join(groups)), texts[r.doc_id]


def test_empty_table_and_rows_without_ids(spark, files):
    schema = "doc_id long, text string"
    assert alignment.align_tokenizers(spark.createDataFrame([], schema), *files).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], schema)
    got = alignment.align_tokenizers(rows, *files, str.upper).select("doc_id", "n_a", "count_sum").collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in got) == [(0, 2, 4), (0, 2, 4), (1, 0, 0)]


def test_ranks_equal_a_plain_search():
    rng = random.Random(2)
    for _ in range(300):
        longer = sorted(rng.sample(range(500), rng.randint(1, 200)))
        shorter = sorted(rng.sample(range(longer[-1] + 1), rng.randint(1, min(20, longer[-1] + 1))))
        found = alignment.ranks(np.array(shorter), np.array(longer), np.zeros(len(shorter), int))
        assert found.tolist() == [sum(x < v for x in longer) for v in shorter]
