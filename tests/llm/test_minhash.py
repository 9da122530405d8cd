"""MinHash near-duplicates against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from pitlane.llm import minhash, passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, node long, key string, component string"


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def by_hand(texts: dict[int, str | None]) -> dict[int, int]:
    """Smallest id that links reach, from all pairs."""
    sets, parent = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in texts}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgé", k=rng.randint(2, 6)))
    prose = lambda n: [word() for _ in range(n)]
    found = []
    for size in (4, 6, 9, 30, 120, 400):
        base = prose(size)
        for edits in (0, 0, 1, 1, 2, 3, size // 40, size // 25, size // 20):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = word()
            found.append(" ".join(copy))
    # A drifting chain, and one text with many copies of which each has edits of its own.
    chain = prose(150)
    for _ in range(25):
        chain = list(chain)
        for _ in range(2):
            chain[rng.randrange(150)] = word()
        found.append("\n".join(chain))
    base = prose(100)
    for _ in range(120):
        copy = list(base)
        for _ in range(rng.randint(1, 5)):
            copy[rng.randrange(100)] = word()
        found.append("  ".join(copy))
    found += [None, "", " \t", "one", "ONE", "one two", "one\x0btwo", "two one", "a b c", "É x", "é x", "a a a a a a", "a a a a"]
    rng.shuffle(found)
    return dict(enumerate(found))


def test_components_equal_those_of_all_pairs(spark, texts):
    rows = spark.createDataFrame([(i, t, 0, "k", None) for i, t in texts.items()], SCHEMA)
    found = minhash.near_duplicates(rows).collect()
    expected = by_hand(texts)
    assert {r.doc_id: r.component_id for r in found} == expected and len(found) == len(texts)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t)) for i, t in texts.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_empty_table_repeated_and_missing_ids(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(5, "one two three four five"), (5, "six seven eight nine ten"), (None, "one two three four five"),
            (7, "six seven eight nine ten"), (None, "alone")]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 5), (5, 5), (5, 5), (7, 5)]


def test_only_ascii_capitals_become_small():
    text = "AZ az @[ É İ ſ \u212a \x1c"
    assert minhash.lower_ascii(text) == re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_shingle_sets_are_sorted_and_distinct():
    for text in (None, "", " \t", "a", "A a A a A a A", " b\x0ba\n\nc a ", "\x1c \x85 é É", "one two three four " * 3):
        found = minhash.shingle_set(text)
        assert len(found) == len(shingles(text)) and (found[1:] > found[:-1]).all()


def test_a_word_has_one_hash_wherever_it_stands():
    texts = [" the cat\tand the  dog ", "dog", "cat and", "the"]
    hashes = {}
    for text in texts:
        for word, unit in zip(text.split(), passages.word_units(text), strict=True):
            assert hashes.setdefault(word, unit) == unit
    assert len(set(hashes.values())) == len(hashes) == 4


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(4)
    for size in (5, 40, 1000):
        equal = []
        for _ in range(60):
            pool = np.sort(rng.integers(0, 2**63, size * 5 // 4, np.uint64) * np.uint64(2))
            a, b = minhash.signatures([pool[:size], pool[size // 4:]]) if size > 5 else minhash.signatures([pool[:5], pool[1:]])
            equal.append((a == b).mean())
        common = size - size // 4
        expected = common / (size * 5 // 4) if size > 5 else 4 / 6
        assert abs(np.mean(equal) - expected) < 0.05
