"""Main text of web pages by a tree-shaped graphical model.

A page is a tree of blocks, each of which is main text or not.  A block's tag,
the words in its class and id, its length and its share of linked text speak
for one or the other, and a child mostly is what its parent is; main text
begins at a section of the page more often than at a single paragraph.  Messages go
from the leaves to the root and back, after which every block has its exact
marginal probability given the whole page.  All probabilities are counted on
labelled pages.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.batches import pieces
from revlens.llm.labelled_pages import PAGES

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
                     r"|<[!?][^>]*>", re.S)
_UNSEEN = {"script", "style", "noscript", "template", "title", "textarea", "select", "svg", "iframe"}
_BLOCKS = {"html", "head", "body", "header", "footer", "nav", "main", "article", "section", "aside",
           "div", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table",
           "tr", "td", "th", "thead", "tbody", "caption", "form", "fieldset", "label", "button",
           "blockquote", "pre", "figure", "figcaption", "address", "details", "summary", "dialog",
           "center", "hr"}
# An opening tag ends open ones of these kinds, up to the block that holds them.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}}
_HOLDS = {"ul", "ol", "dl", "table", "body", "div", "article", "section"}
_SECTIONS = {"body", "main", "article", "section", "div", "td", "header", "footer", "nav", "aside",
             "form"}
_OTHER_WORDS = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|"
    r"alert|newsletter|subscribe|signup|login|search|nav\w*|menu|breadcrumbs?|header|masthead|"
    r"footer|copyright|side-?bar|aside|widget|related|recommended|share|sharing|social|tags|"
    r"comments?|replies|respond|disqus|forms?|toolbar|pagination)(?![a-z])", re.I)
_MAIN_WORDS = re.compile(r"(?<![a-z])(?:article|main|content|post|entry|story|text|body)(?![a-z])", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


class Page:
    """Blocks of a page in order, each with its parent, and the pieces of text they hold."""

    def __init__(self, source: str):
        self.tags, self.parents, self.notes = ["page"], [0], [""]
        self.pieces: list[tuple[int, list[str]]] = []
        self.length, self.linked = [0], [0]
        self.open, self.links = [0], 0
        self.has_body = self.bare = False  # bare: the body's tag is left out
        at, unseen = 0, ""
        for found in _MARKUP.finditer(source):
            if found.start() < at:
                continue
            if not unseen:
                self.add_text(source[at:found.start()])
            at = found.end()
            closing, name, notes = found.groups()
            if not name:
                continue
            name = name.lower()
            if unseen:
                unseen = "" if closing and name == unseen else unseen
            elif name in _UNSEEN:
                if not closing and not notes.endswith("/"):
                    # Raw text: what looks like markup inside is none.
                    end = re.compile(f"</{name}", re.I).search(source, at)
                    at, unseen = (end.start(), name) if end else (len(source), name)
            elif name == "a":
                self.links = 0 if closing else 1
            elif name in _BLOCKS:
                self.close(name) if closing else self.start(name, notes)
            elif name == "br":
                self.add_text(" ")
        if not unseen:
            self.add_text(source[at:])

    def imply_body(self) -> None:
        """Open the body where its content starts without its tag."""
        if not self.has_body and self.tags[self.open[-1]] in ("page", "html"):
            self.bare = True
            self.start("body", "")

    def start(self, name: str, notes: str) -> None:
        if name not in ("html", "head", "body"):
            self.imply_body()
        ends = _ENDS.get(name, set()) | {"p"}
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in ends:
                del self.open[depth:]
            elif tag in _HOLDS:
                break
        self.has_body |= name == "body"
        self.parents.append(self.open[-1])
        self.open.append(len(self.tags))
        self.tags.append(name)
        self.notes.append(notes)
        self.length.append(0)
        self.linked.append(0)
        if name == "hr":
            self.pieces.append((self.open.pop(), []))  # text after it is a line of its own

    def close(self, name: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == name:
                del self.open[depth:]
                self.links = 0
                return

    def add_text(self, text: str) -> None:
        if not text:
            return
        if text.strip():
            self.imply_body()
        block = self.open[-1]
        if not self.pieces or self.pieces[-1][0] != block:
            self.pieces.append((block, []))
        self.pieces[-1][1].append(text)
        size = len(text.strip())
        self.length[block] += size
        self.linked[block] += size * self.links

    def signs(self, block: int) -> tuple[str, str, int, bool]:
        """What speaks for or against main text in one block."""
        notes = " ".join(_NAMES.findall(self.notes[block])) if self.notes[block] else ""
        hint = ("other" if _OTHER_WORDS.search(notes) else "main" if _MAIN_WORDS.search(notes)
                else "none") if notes else "none"
        length = self.length[block]
        return (self.tags[block], hint, (length > 0) + (length > 40),
                2 * self.linked[block] > length)


class TreeModel:
    """Counts of labelled blocks as the potentials of a tree of two-valued nodes."""

    def __init__(self, pages: list[str]):
        self.signs = [Counter() for _ in range(4)]
        self.labels = Counter()
        self.steps = Counter()
        for source in pages:
            page = Page(source.replace("TEXT", "many words of a paragraph " * 8)
                        .replace("SHORT", "a few words"))
            labels = [0]
            for block in range(1, len(page.tags)):
                parent, notes = labels[page.parents[block]], page.notes[block].split()
                labels.append(1 if "main" in notes else 0 if "other" in notes else parent)
                self.steps[page.tags[block] in _SECTIONS, parent, labels[-1]] += 1
                self.labels[labels[-1]] += 1
                for counts, sign in zip(self.signs, page.signs(block), strict=True):
                    counts[labels[-1], sign] += 1
        self.child = {section: [self.step(section, 0), self.step(section, 1)]
                      for section in (False, True)}
        self.evidence = functools.lru_cache(maxsize=1 << 14)(self._evidence)

    def step(self, section: bool, parent: int) -> tuple[float, float]:
        """P(child is other) and P(child is main) for one label of the parent."""
        other, main = (self.steps[section, parent, child] + 0.1 for child in (0, 1))
        return other / (other + main), main / (other + main)

    def _evidence(self, signs: tuple) -> tuple[float, float]:
        """P(signs | other) and P(signs | main)."""
        found = [1.0, 1.0]
        for label in (0, 1):
            for counts, sign in zip(self.signs, signs, strict=True):
                found[label] *= (counts[label, sign] + 0.02) / (self.labels[label] + 1)
        return found[0], found[1]

    def marginals(self, page: Page) -> list[float]:
        """P(main) of every block given all of the page, by sum-product messages."""
        n = len(page.tags)
        up = [[1.0, 0.0]] + [list(self.evidence(page.signs(block))) for block in range(1, n)]
        steps = [self.child[tag in _SECTIONS] for tag in page.tags]
        sent = [(1.0, 1.0)] * n
        for block in range(n - 1, 0, -1):  # a parent comes before its children
            other, main = up[block]
            scale = other + main
            (oo, om), (mo, mm) = steps[block]
            to_other = (oo * other + om * main) / scale
            to_main = (mo * other + mm * main) / scale
            sent[block] = to_other, to_main
            parent = up[page.parents[block]]
            total = parent[0] * to_other + parent[1] * to_main
            parent[0] *= to_other / total
            parent[1] *= to_main / total
        down = [0.0] * n
        for block in range(1, n):
            (oo, om), (mo, mm) = steps[block]
            # The parent's belief without what this block told it.
            main_parent = down[page.parents[block]] / sent[block][1]
            other_parent = (1 - down[page.parents[block]]) / sent[block][0]
            other = up[block][0] * (oo * other_parent + mo * main_parent)
            main = up[block][1] * (om * other_parent + mm * main_parent)
            down[block] = main / (other + main)
        return down


@functools.lru_cache(maxsize=1)
def tree_model() -> TreeModel:
    return TreeModel(PAGES)


def main_text(source: str) -> str:
    """The page's main blocks, one per line, with white space in a block as one space."""
    page = Page(source)
    main = tree_model().marginals(page)
    if page.bare and all(tag == "body" or tag == "p" and hint == "none" and not linked
                         for tag, hint, size, linked in map(page.signs, range(len(page.tags))) if size):
        main = [1.0] * len(main)  # plain text, at most in paragraphs
    lines = []
    for block, parts in page.pieces:
        if main[block] >= 0.5:
            text = "".join(parts)
            line = " ".join((html.unescape(text) if "&" in text else text).split())
            if line:
                lines.append(line)
    return "\n".join(lines)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                      carry: list[str] | None = None) -> DataFrame:
    """(page_id, the ``carry`` columns, text, n_chars) of every page.

    Null, empty or text-free html gives an empty text.  A carried column with the
    name of a result column is called ``source_`` and that name.
    """
    kept = [F.col(name).alias(f"source_{name}" if name in ("page_id", "text", "n_chars") else name)
            for name in carry or []]
    source = pages.select(F.col(id_col).alias("page_id"), *kept,
                          F.coalesce(F.col(html_col), F.lit("")).alias("page_source"))
    schema = source.drop("page_source").schema.add("text", "string").add("n_chars", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "page_source"):
            texts = [main_text(html) for html in batch.column("page_source").to_pylist()]
            columns = batch.columns[:-1] + [pa.array(texts, pa.string()),
                                            pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return source.mapInArrow(run, schema)
