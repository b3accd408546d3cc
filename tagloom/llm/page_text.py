"""The main text of web pages, by a linear-chain conditional random field over blocks.

A page is cut into leaf blocks: runs of text between block-level tags. Each block is described
by its ancestors' tags and class words, by its length, links and punctuation, and by its place on the page. The field
scores each block as main text or not, and each pair of neighbours; Viterbi's algorithm finds
the best labels for the whole page. It is trained on labelled pages, by default on pages laid
out at random from the parts below, before the job starts.

Comments, scripts and styles are never text. Character references are decoded, white space in a
block becomes one space, and the blocks of the main text are joined by line feeds. A null or
empty page has the text ``''``. Every row gives one result, repeated rows and ids included.
Other columns are ignored.
"""

from __future__ import annotations

import html
import random
import re
from collections import defaultdict
from collections.abc import Container, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.store import by_batch
from tagloom.llm.text import column_values

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|=|[^>=]+)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Tags that don't end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = set("script style noscript template iframe svg".split())
#: Opening one of these ends an open one of the same kind.
SELF_CLOSING = set("p li dt dd tr td th option".split())

#: Ancestor tags and class words, the characters, those inside links, and the text.
Block = tuple[tuple[str, ...], int, int, str]


def blocks(page: str | None, known: Container[str] | None = None) -> list[Block]:
    """The leaf blocks of a page that have text, in order; with ``known``, other marks are left out."""
    page, found = page or "", []
    #: Open tags, each with the marks of all tags around it, and where tags of each name are open.
    stack: list[tuple[str, tuple[str, ...]]] = []
    open_at: defaultdict[str, list[int]] = defaultdict(list)
    parts: list[str] = []
    links, at = 0, 0

    def end_block() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((stack[-1][1] if stack else (), len(text), min(links, len(text)), text))
        parts.clear()
        links = 0

    while at < len(page):
        tag = TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text:
            parts.append(text)
            links += len(text) * bool(open_at["a"])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        closing, name = tag[1], tag[2].lower()
        if name not in INLINE:
            end_block()
        elif name == "br":
            parts.append(" ")
        if name == "svg" and tag[3].endswith("/"):
            continue
        if name in UNREAD and not closing:
            end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif open_at[name] and (closing or name in SELF_CLOSING):
            place = open_at[name][-1]
            if closing or place > max(open_at[outer][-1] if open_at[outer] else -1 for outer in ("ul", "ol", "dl", "table")):
                while len(stack) > place:
                    open_at[stack.pop()[0]].pop()
        if not closing and name not in VOID and name not in UNREAD:
            words = (w for m in NAMES.finditer(tag[3]) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower()) if w) if tag[3] else ()
            around = stack[-1][1] if stack else ()
            new = [mark for mark in dict.fromkeys((f"<{name}>", *words)) if mark not in around and (known is None or mark in known)]
            open_at[name].append(len(stack))
            stack.append((name, (*around, *new) if new else around))
    end_block()
    return found


def features(found: list[Block]) -> list[tuple[str, ...]]:
    """What the field knows of each block of a page.

    Besides a block's own marks and text, these are facts that hold under any class names: whether it
    stands outside the page's article, how much of its kind of block is links, and on which
    side of the longest text it lies.
    """
    letters, linked = defaultdict(int), defaultdict(int)
    longest = max(range(len(found)), key=lambda i: found[i][1] - found[i][2], default=0)
    for marks, length, links, _ in found:
        letters[marks] += length
        linked[marks] += links
    inside = {marks: "<article>" in marks or "<main>" in marks for marks in letters}
    framed, shared = any(inside.values()), {}
    for marks in letters:
        place = ("in" if inside[marks] else "out") if framed else "no"
        shared[marks] = (*marks, f"{place} article", f"kind links {4 * linked[marks] // letters[marks]}")
    described = []
    for i, (marks, length, links, text) in enumerate(found):
        ends = "ends" if text[-1] in ".!?\"'”»:" else "open"
        side = "before" if i < longest else "after" if i > longest else "longest"
        described.append((*shared[marks], side, f"length {min(length.bit_length(), 10)}", f"links {4 * links // length}", ends, "©" if "©" in text else "-"))
    return described


class BlockField:
    """Weights of the field: for each feature and label, and for each pair of neighbouring labels."""

    def __init__(self, pages: Iterable[tuple[list[Block], list[int]]], rounds: int = 150, rate: float = 0.5, ridge: float = 1e-3):
        pages = [(features(blocks_), labels) for blocks_, labels in pages if blocks_]
        self.index = {name: i for i, name in enumerate(sorted({name for described, _ in pages for names in described for name in names}))}
        self.weights, self.steps = np.zeros((len(self.index) + 1, 2)), np.zeros((2, 2))
        longest = max((len(labels) for _, labels in pages), default=0)
        inputs = np.zeros((len(pages), longest, len(self.index) + 1), np.float32)
        truth, there = np.zeros((len(pages), longest, 2)), np.zeros((len(pages), longest, 1))
        for i, (described, labels) in enumerate(pages):
            for t, (names, label) in enumerate(zip(described, labels)):
                inputs[i, t, [self.index[name] for name in names]] = 1
                inputs[i, t, -1] = truth[i, t, label] = there[i, t, 0] = 1
        squares = [np.full_like(self.weights, 1e-6), np.full_like(self.steps, 1e-6)]
        for _ in range(rounds if pages else 0):
            single, double = self._marginals(inputs @ self.weights, there)
            slopes = [
                np.einsum("ptf,ptl->fl", inputs, truth - single) / len(pages) - ridge * self.weights,
                (np.einsum("pta,ptb->ab", truth[:, :-1], truth[:, 1:]) - double) / len(pages) - ridge * self.steps,
            ]
            for values, slope, square in zip((self.weights, self.steps), slopes, squares):
                square += slope**2
                values += rate * slope / np.sqrt(square)
        self.known: dict[tuple[str, ...], np.ndarray] = {}

    def _marginals(self, emitted: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of every block, and the expected number of each pair of neighbours (forward-backward)."""
        emitted = emitted * there
        ahead, back = np.zeros_like(emitted), np.zeros_like(emitted)
        ahead[:, 0] = emitted[:, 0]
        for t in range(1, emitted.shape[1]):
            ahead[:, t] = np.logaddexp(*(ahead[:, t - 1, a, None] + self.steps[a] for a in (0, 1))) + emitted[:, t]
            ahead[:, t] = np.where(there[:, t] > 0, ahead[:, t], ahead[:, t - 1])
        for t in range(emitted.shape[1] - 2, -1, -1):
            after = emitted[:, t + 1] + back[:, t + 1]
            back[:, t] = np.where(there[:, t + 1] > 0, np.logaddexp(*(after[:, b, None] + self.steps[:, b] for b in (0, 1))), 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None, None]
        single = np.exp(ahead + back - total) * there
        joint = ahead[:, :-1, :, None] + self.steps + (emitted + back)[:, 1:, None, :] - total[..., None]
        return single, (np.exp(joint) * there[:, 1:, :, None]).sum(axis=(0, 1))

    def _emitted(self, names: tuple[str, ...]) -> tuple[float, float]:
        if names not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
            self.known[names] = tuple(self.weights[[self.index[n] for n in names if n in self.index] + [-1]].sum(axis=0).tolist())
        return self.known[names]

    def labels(self, blocks_: list[Block]) -> list[int]:
        """The most likely labels of a page's blocks (Viterbi)."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        no, yes, came = 0.0, 0.0, []
        for i, names in enumerate(features(blocks_)):
            e0, e1 = self._emitted(names)
            to_no, to_yes = (yes + s10 > no + s00, yes + s11 > no + s01) if i else (False, True)
            came.append((int(to_no), int(to_yes)))
            no, yes = (max(no + s00, yes + s10) + e0, max(no + s01, yes + s11) + e1) if i else (e0, e1)
        label, path = int(yes > no), []
        for step in reversed(came):
            path.append(label)
            label = step[label]
        return path[::-1]

    def main_text(self, page: str | None) -> str:
        found = blocks(page, self.index)
        return "\n".join(block[3] for block, label in zip(found, self.labels(found)) if label)


#: Parts of the made-up training pages. ``{}`` stands for text; the first list is the main text.
MAIN_PARTS = ["<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}</b> {}</p>", "<p>{} <a href='/x'>{}</a> {}</p>", "<h2>{}</h2><p>{}</p>", "<ul><li>{}</li><li>{}</li></ul>", "<blockquote><p>{}</p></blockquote>", "<pre>{}</pre>", "<table><tr><td>{}</td><td>{}</td></tr></table>", "<h3>{}</h3>", "<figure><figcaption>{}</figcaption></figure>", "<div>{}</div>"]
MAIN_FRAMES = ["<article><h1>{}</h1>%s</article>", "<article>%s</article>", "<main><h1>{}</h1>%s</main>", "<main><article><h1>{}</h1>%s</article></main>", "<div class='content'><h1>{}</h1>%s</div>", "<div id='main-content'>%s</div>", "<div class='post-body entry'><h1>{}</h1>%s</div>", "<section class='article text'><h1>{}</h1>%s</section>"]
OTHER_PARTS = [
    "<div class='ad'>{}</div>", "<div class='ads advert'><p>{}</p></div>", "<aside class='advertisement sponsored promo'>{}</aside>", "<div class='banner'>{}</div>",
    "<aside><h3>{}</h3><p>{}</p></aside>", "<div class='sidebar widget'><h3>{}</h3><p>{}</p></div>", "<aside class='related'><ul><li><a href='/x'>{}</a></li></ul></aside>",
    "<div class='cookie notice'><p>{}</p></div>", "<div class='consent alert'>{}</div>", "<div role='alert' class='notice'>{}</div>", "<dialog>{}</dialog>",
    "<form><label>{}</label><input><button>{}</button></form>", "<form class='newsletter subscribe'><p>{}</p><select><option>{}<option>{}</select></form>", "<form class='search'><label>{}</label><textarea>{}</textarea></form>",
    "<section class='comments' id='comments'><h2>{}</h2><div class='comment'><p>{}</p></div><div class='comment'><p>{}</p></div></section>", "<div class='comment reply'><p>{}</p></div>", "<ol class='comments'><li class='comment'>{}</li></ol>", "<div id='disqus discussion'><p>{}</p></div>",
    "<table class='menu'><tr><td><a href='/x'>{}</a></td><td><a href='/x'>{}</a></td></tr></table>", "<table class='links'><tr><td><a href='/x'>{}</a><td><a href='/x'>{}</a><td><a href='/x'>{}</a></table>",
    "<nav class='breadcrumb'><a href='/x'>{}</a></nav>", "<div class='share social'><a href='/x'>{}</a></div>", "<div class='menu'><ul><li><a href='/x'>{}</a></li><li><a href='/x'>{}</a></li></ul></div>",
]
TOPS = ["<header><p>{}</p></header>", "<header><h1>{}</h1><nav><a href='/x'>{}</a></nav></header>", "<nav><ul><li><a href='/x'>{}</a></li><li><a href='/x'>{}</a></li></ul></nav>", "<div class='header masthead'><div class='logo'>{}</div></div>", "<div id='nav' class='navigation'><a href='/x'>{}</a></div>"]
ENDS = ["<footer>{}</footer>", "<footer><p>&copy; {}</p><a href='/x'>{}</a></footer>", "<div class='footer copyright'>&copy; {}</div>", "<div id='footer'><p>{}</p></div>"]


#: Parts that can be told from main text inside an article without their class words.
PLAIN = ("<aside", "<nav", "<form", "<dialog", "<table")


def labelled_pages(count: int = 600, seed: int = 11, nameless: float = 0.4) -> list[tuple[list[Block], list[int]]]:
    """Made-up pages of varied layout, with a label for each block; main text carries a mark that is then removed.

    A share of pages, ``nameless``, has an article or main element and no class words, so that the field
    also learns to do without them.
    """
    rng, pages = random.Random(seed), []

    def text(mark: str) -> str:
        words = ("".join(rng.choices("aeiourstlnmd", k=rng.randint(2, 9))) for _ in range(int(rng.choice((2, 5, 12, 30, 80)) * rng.uniform(0.5, 1.5)) + 1))
        return mark + " ".join(words).capitalize() + rng.choice((".", ".", ".", ""))

    def filled(part: str, mark: str = "") -> str:
        return re.sub(r"\{\}", lambda _: text(mark), part)

    others = lambda most, kinds=OTHER_PARTS: [filled(part) for part in rng.sample(kinds, rng.randint(0, most))]
    plain = [part for part in OTHER_PARTS if part.startswith(PLAIN)]
    for _ in range(count):
        named = rng.random() >= nameless
        inner = [filled(rng.choice(MAIN_PARTS), "\x01") for _ in range(rng.randint(1, 9))]
        for part in others(2, OTHER_PARTS if named else plain):
            inner.insert(rng.randint(0, len(inner)), part)
        main = filled(rng.choice([frame for frame in MAIN_FRAMES if named or frame.startswith(("<article", "<main"))]), "\x01") % "".join(inner)
        tops, ends = ([filled(part) for part in rng.sample(kinds, rng.randint(0, 2))] for kinds in (TOPS, ENDS))
        page = f"<html><head><title>{text('')}</title></head><body>{''.join([*tops, *others(3), main, *others(3), *ends])}</body></html>"
        marked = blocks(page)
        clean = [(tuple(m for m in marks if named or m[0] == "<"), length, links, found.replace("\x01", "")) for marks, length, links, found in marked]
        pages.append((clean, [int("\x01" in found) for *_, found in marked]))
    return pages


def _extracted(batches, field: BlockField):
    for batch in batches:
        texts = [field.main_text(page) for page in column_values(batch, "html")]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, field: BlockField | None = None) -> DataFrame:
    """(page_id, url, text) for every page; ``field`` defaults to one trained on ``labelled_pages()``."""
    columns = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return by_batch(columns, partial(_extracted, field=field or BlockField(labelled_pages())), "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    texts = extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
