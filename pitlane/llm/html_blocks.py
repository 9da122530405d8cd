"""Main text of web pages, chosen block by block with a recurrent network.

A page becomes the sequence of its text blocks. Each block is described by the tags, classes and ids above it and
by its hashed words. A bidirectional LSTM, written in numpy, reads the whole sequence both ways before it labels
any block, so a paragraph in an unnamed container is judged by what surrounds it. The network learns from practice
pages that combine common layouts, with the labels known from how they were built.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.session import ship_library

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9]*)"
                 r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)[^>]*>", re.S)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PART = re.compile(r"[a-z]+")
UNSEEN = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "select", "title", "annotation", "object"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr img br math".split())
# Parts of formulas stand in the line like inline tags, but their texts are kept apart: 1/2 must not become 12.
FORMULA = set("maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
              "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
INLINE |= FORMULA
IN_HEAD = {"html", "head", "base", "link", "meta"}  # besides tags whose text is never shown
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# A new tag of the first kind ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}

PATH_SLOTS, WORD_SLOTS, SHAPE = 160, 48, 5
INPUTS = PATH_SLOTS + WORD_SLOTS + SHAPE
HIDDEN = 20
PAGES_AT_ONCE = 128
BLOCKS_AT_ONCE = 20_000  # pages read together, padded to the longest, have no more unless one page alone does


@lru_cache(100_000)
def _slot(name: str, slots: int) -> int:
    return crc32(name.encode("utf-8", "surrogatepass")) % slots


class Path:
    """The names above a block, as a chain of tags: a tag deep inside a page shares all but its own link with its parent.

    ``slots`` has a bit for each hashed name of the chain and ``last`` is its last tag.
    """

    __slots__ = ("above", "names", "slots", "last")

    def __init__(self, above: Path | None = None, names: tuple[str, ...] = ()) -> None:
        self.above, self.names = above, names
        self.slots, self.last = (above.slots, above.last) if above else (0, "")
        for n in names:
            self.slots |= 1 << _slot(n, PATH_SLOTS)
            self.last = self.last if n[0] == "." else n

    def __iter__(self) -> Iterator[str]:
        """The names from the innermost outwards."""
        at = self
        while at:
            yield from reversed(at.names)
            at = at.above


@dataclass
class Block:
    """A run of text without a block tag inside: the names above it, its text and how much of it is links."""

    path: Path
    text: str
    linked: float


class OpenTags:
    """The tags open at a place of a page. Each step takes the same time however many are open."""

    def __init__(self) -> None:
        self.tags: list[tuple[str, Path]] = []
        self.places: dict[str, list[int]] = {}
        self.blocks: list[int] = []  # places of tags that are not inline
        self.top = Path()

    def open(self, tag: str, names: tuple[str, ...]) -> None:
        self.places.setdefault(tag, []).append(len(self.tags))
        if tag not in INLINE:
            self.blocks.append(len(self.tags))
            self.top = Path(self.top, names)
        self.tags.append((tag, self.top))

    def cut(self, depth: int) -> None:
        """Close all tags from this place on."""
        while len(self.tags) > depth:
            tag, _ = self.tags.pop()
            self.places[tag].pop()
            if tag not in INLINE:
                self.blocks.pop()
        self.top = self.tags[-1][1] if self.tags else Path()

    def end(self, tag: str) -> None:
        """Close the last open tag of this kind. An inline end tag does not reach past the block it is in."""
        places = self.places.get(tag)
        if places and (tag not in INLINE or not self.blocks or places[-1] > self.blocks[-1]):
            self.cut(places[-1])

    def make_room(self, tag: str) -> None:
        """Inline tags and paragraphs left open end where a new block begins."""
        depth = len(self.tags)
        while depth and (self.tags[depth - 1][0] in INLINE or self.tags[depth - 1][0] == "p"
                         or self.tags[depth - 1][0] in ENDS.get(tag, ())):
            depth -= 1
        self.cut(depth)


def page_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in page order, with character references decoded and white space joined."""
    html = html or ""
    opened = OpenTags()
    blocks: list[Block] = []
    pieces: list[tuple[str, bool]] = []
    at, unseen, in_head = 0, "", False

    def close() -> None:
        text = " ".join(unescape("".join(p for p, _ in pieces)).split())
        if text:
            links = sum(len(p) for p, inside in pieces if inside)
            blocks.append(Block(opened.top, text, links / sum(len(p) for p, _ in pieces)))
        pieces.clear()

    def leave_head() -> None:
        """A head without an end tag ends at the first text or tag that cannot stand in it."""
        nonlocal in_head
        in_head = False
        if places := opened.places.get("head"):
            opened.cut(places[0])

    for m in TAG.finditer(html):
        if m.start() > at and not unseen:
            if in_head and not html[at:m.start()].isspace():
                leave_head()
            pieces.append((html[at:m.start()], bool(opened.places.get("a"))))
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if unseen:
            unseen = "" if m[1] and tag == unseen else unseen
            continue
        if tag in UNSEEN:
            unseen = "" if m[1] or m[3].endswith("/") else tag
            continue
        if in_head and not m[1] and tag not in IN_HEAD:
            leave_head()
        if tag in INLINE:
            if tag == "br" or tag in FORMULA:
                pieces.append((" ", False))
        else:
            close()
        if m[1]:
            opened.end(tag)
        elif tag not in EMPTY:
            if tag not in INLINE:
                opened.make_room(tag)
            names = [tag]
            for n in NAMES.findall(m[3]) if m[3] else ():
                names += ["." + x for x in NAME_PART.findall("".join(n).lower())]
            opened.open(tag, tuple(names))
            in_head = in_head or tag == "head"
    if not unseen:
        if in_head and html[at:].strip():
            leave_head()
        pieces.append((html[at:], False))
    close()
    return blocks


def describe(blocks: list[Block]) -> np.ndarray:
    """One input vector per block: hashed path names, shares of hashed words, and its shape."""
    x = np.zeros((len(blocks), INPUTS), np.float32)
    for i, b in enumerate(blocks):
        above = b.path.slots | (1 << _slot("=" + b.path.last, PATH_SLOTS) if b.path.last else 0)
        x[i, :PATH_SLOTS] = np.unpackbits(np.frombuffer(above.to_bytes(PATH_SLOTS // 8, "little"), np.uint8), bitorder="little")
        words = b.text.lower().split()
        found = np.bincount([_slot(w, WORD_SLOTS) for w in words], minlength=WORD_SLOTS)
        x[i, PATH_SLOTS:PATH_SLOTS + WORD_SLOTS] = found / len(words)
        x[i, -SHAPE:] = (np.log1p(len(words)) / 4, b.linked, b.text[-1] in ".!?…\"", len(words) < 4, i / len(blocks))
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BlockLabeller:
    """A bidirectional LSTM with one logistic output per block."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> BlockLabeller:
        w = {}
        for side in "fb":
            w[side + "x"] = rng.normal(0, 0.1, (INPUTS, 4 * HIDDEN))
            w[side + "h"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
            w[side + "0"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
        return cls(w | {"out": rng.normal(0, 0.2, 2 * HIDDEN), "out0": np.zeros(1)})

    def _read(self, x: np.ndarray, real: np.ndarray, side: str, steps: list | None = None) -> np.ndarray:
        """States after each step of sequences (time, page, input); padding leaves a state as it was.

        What training needs of each step is added to ``steps``.
        """
        given = x @ self.weights[side + "x"] + self.weights[side + "0"]
        h = c = np.zeros((x.shape[1], HIDDEN))
        states = np.zeros((*x.shape[:2], HIDDEN))
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            gates = given[t] + h @ self.weights[side + "h"]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
            g, m = np.tanh(gates[:, 3 * HIDDEN:]), real[t][:, None]
            new = f * c + i * g
            if steps is not None:
                steps.append((t, h, c, i, f, o, g, np.tanh(new), m))
            h, c = np.where(m, o * np.tanh(new), h), np.where(m, new, c)
            states[t] = h
        return states

    def label(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._read(x, real, s) for s in "fb"], axis=2)
        return _sigmoid(both @ self.weights["out"] + self.weights["out0"])

    def slopes(self, x: np.ndarray, real: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss, by back-propagation through time."""
        steps: dict[str, list] = {"f": [], "b": []}
        both = np.concatenate([self._read(x, real, s, steps[s]) for s in "fb"], axis=2)
        miss = np.where(real, _sigmoid(both @ self.weights["out"] + self.weights["out0"]) - y, 0) / real.sum()
        out = {"out": np.einsum("tp,tph->h", miss, both), "out0": np.array([miss.sum()])}
        for k, side in enumerate("fb"):
            from_out = miss[..., None] * self.weights["out"][k * HIDDEN:(k + 1) * HIDDEN]
            gates, wh = np.zeros((*x.shape[:2], 4 * HIDDEN)), np.zeros((HIDDEN, 4 * HIDDEN))
            dh = dc = np.zeros((x.shape[1], HIDDEN))
            for t, h, c, i, f, o, g, squashed, m in reversed(steps[side]):
                dh = dh + from_out[t]
                inner = dc + dh * o * (1 - squashed ** 2)
                d = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), dh * squashed * o * (1 - o),
                                    inner * i * (1 - g ** 2)], axis=1) * m
                gates[t], wh = d, wh + h.T @ d
                dh, dc = np.where(m, d @ self.weights[side + "h"].T, dh), np.where(m, inner * f, dc)
            out |= {side + "x": np.einsum("tpi,tpg->ig", x, gates, optimize=True), side + "h": wh,
                    side + "0": gates.sum(axis=(0, 1))}
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    real = np.zeros(x.shape[:2], bool)
    for k, p in enumerate(pages):
        x[:len(p), k], real[:len(p), k] = p, True
    return x, real


# Containers that pages put their article in, and parts around it: (names, cue words, tags of the blocks).
ARTICLES = ["article", "main", "main article", "div .content", "div .post .entry", "div .main .story", "section .article .body",
            "div .page div .text", "div", "article div .content", "div .article", "td"]
AROUND = [
    ("nav ul", "home about news contact login search", "li"), ("div .menu ul", "home products help account", "li"),
    ("header", "welcome site official", "div p h1"), ("div .header .top", "welcome site", "div p"),
    ("footer", "copyright © rights reserved privacy terms", "footer p div"), ("div .footer", "copyright © privacy terms", "p div"),
    ("aside", "related popular latest more", "h3 p li"), ("div .sidebar", "related popular archive tags", "h3 p li"),
    ("div .widget", "recent popular archive tags about", "h3 p li"), ("div .rail .secondary", "more trending most read", "h3 p li"),
    ("div .ad", "advertisement sponsored buy offer", "div p"), ("div .ads .banner .sponsor", "advertisement shop sale", "div p"),
    ("div .cookie .notice .consent", "cookies accept consent settings", "p div button"), ("div .alert .banner", "notice update subscribe", "p"),
    ("div .gdpr .privacy", "we use cookies privacy accept", "p div button"), ("div .modal .popup .overlay", "sign up continue accept close", "p div button"),
    ("form", "email name subscribe send password", "label div button p"), ("div .newsletter .signup form", "email subscribe", "p div"),
    ("section .comments div .comment", "says reply ago wrote", "p div"), ("div .comments .respond ul li", "reply posted says", "p li"),
    ("div .disqus .thread", "says reply wrote agree", "p div"), ("div .discussion .replies", "reply said ago posted", "p div li"),
    ("div .share .social", "share tweet follow print", "li div p"), ("div .breadcrumb", "home archive", "li div"),
]


def practice_page(rng: np.random.Generator) -> tuple[list[Block], list[int]]:
    """Blocks of a made-up page with their labels: an article, parts before and after it, and some inside it."""
    pick = lambda options: options[int(rng.integers(len(options)))]
    letters = list("etaoinshrdlucmfgpbvk")

    def prose(n: int) -> str:
        words = ["".join(rng.choice(letters, int(rng.integers(1, 10)))) for _ in range(n)]
        return " ".join(words) + ("." if rng.random() < 0.9 else "")

    def part(above: tuple[str, ...]) -> list[tuple[Block, int]]:
        names, cues, tags = pick(AROUND)
        out, linked, written = [], rng.random() < 0.5 or "li" in tags, rng.random() < 0.5
        for _ in range(int(rng.integers(1, 9 if "li" in tags or "comment" in names else 4))):
            tag = pick(tags.split())
            text = prose(int(rng.integers(1, 40 if "p" in tags and written else 4)))
            text = text if written else f"{pick(cues.split())} {text}" if rng.random() < 0.6 else pick(cues.split())
            path = (*above, *names.split(), *(() if names.split()[-1] == tag else (tag,)))
            out.append((Block(Path(None, path), text, float(linked)), 0))
        return out

    outside = ("html", "body", *pick([(), (), ("div",), ("div", ".wrapper"), ("div", ".container", "div", ".row")]))
    article = (*outside, *pick(ARTICLES).split())
    rows = [r for _ in range(int(rng.integers(0, 5))) for r in part(outside)]
    if rng.random() < 0.85:
        rows.append((Block(Path(None, (*article, "h1")), prose(int(rng.integers(2, 14))), 0.0), 1))
    for _ in range(int(rng.integers(1, 22))):
        tag = pick(["p"] * 12 + ["h2", "li", "blockquote", "pre"])
        above = (*article, "ul") if tag == "li" else article
        rows.append((Block(Path(None, (*above, tag)), prose(int(np.exp(rng.uniform(0, 5)))), float(rng.random() < 0.03)), 1))
        if rng.random() < 0.04:
            rows += part(article)
    rows += [r for _ in range(int(rng.integers(0, 5))) for r in part(outside)]
    return [b for b, _ in rows], [y for _, y in rows]


@lru_cache(4)
def train_labeller(pages: int = 600, passes: int = 6, seed: int = 11) -> BlockLabeller:
    """Fit the network to practice pages with Adam; the same arguments give the same network."""
    rng = np.random.default_rng(seed)
    made = [practice_page(rng) for _ in range(pages)]
    made = [(describe(b), np.array(y, np.float32)[:, None]) for b, y in made]
    made.sort(key=lambda p: len(p[0]))
    groups = []
    for k in range(0, pages, 30):
        (x, real), (y, _) = _padded([p[0] for p in made[k:k + 30]]), _padded([p[1] for p in made[k:k + 30]])
        groups.append((x, real, y[..., 0]))
    net, step = BlockLabeller.fresh(rng), 0
    mean, square = ({k: np.zeros_like(v) for k, v in net.weights.items()} for _ in range(2))
    for _ in range(passes):
        for k in rng.permutation(len(groups)):
            step += 1
            for name, slope in net.slopes(*groups[k]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope ** 2
                net.weights[name] -= 0.01 * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
    return net


def main_texts(pages: list[str | None], net: BlockLabeller) -> list[str]:
    """The blocks labelled as main text, joined by an empty line; pages of like length are read together."""
    cut = [page_blocks(p) for p in pages]
    out = [""] * len(pages)
    order = sorted((k for k in range(len(pages)) if cut[k]), key=lambda k: len(cut[k]))
    while order:
        # The longest page left decides how many others it is padded with.
        n = max(1, min(PAGES_AT_ONCE, BLOCKS_AT_ONCE // len(cut[order[-1]])))
        group = order[-n:]
        del order[-n:]
        score = net.label(*_padded([describe(cut[k]) for k in group]))
        for column, k in enumerate(group):
            out[k] = "\n\n".join(b.text for b, s in zip(cut[k], score[:, column]) if s >= 0.5)
    return out


def extract_main_text(pages: DataFrame, net: BlockLabeller | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) of every page. Null and empty pages, and pages without an article, have empty text."""
    ship_library(pages.sparkSession)
    net = net or train_labeller()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 4 * PAGES_AT_ONCE):
                part = b.slice(at, 4 * PAGES_AT_ONCE)
                texts = main_texts(part.column(2).to_pylist(), net)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    narrow = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return narrow.mapInArrow(run, "page_id long, url string, text string, n_chars long")
