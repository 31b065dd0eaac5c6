"""Main text of web pages from flat text blocks.

A page is cut into blocks of text, in page order, without regard to how they
nest. Each block is described by its number of words and the share of them in
links, the same of the blocks around it, and whether an element around it is
named as an article or as something beside one. A small decision tree,
trained on the labelled blocks below, tells the article from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Blocks made up for training: words, share in links; the same of the block before and after; inside an article; inside
#: something else, such as a menu, notice, form or comment; and whether the block belongs to the main text.
LABELLED_BLOCKS = np.array([
    # In an article: text of any length, unless it is one link among others.
    (9, 0, 5, 0, 80, 0, 1, 0, 1), (80, 0, 9, 0, 40, 0, 1, 0, 1), (1, 0, 60, 0, 30, 0, 1, 0, 1), (2, 0, 1, 0, 3, 0, 1, 0, 1),
    (45, 0.1, 70, 0, 20, 0.2, 1, 0, 1), (30, 0.3, 25, 0, 3, 0, 1, 0, 1), (4, 1, 50, 0, 60, 0, 1, 0, 1), (5, 1, 20, 0, 12, 0, 1, 0, 1), (3, 1, 30, 0, 30, 0, 1, 0, 1), (12, 0, 0, 0, 0, 0, 1, 0, 1),
    (6, 0, 2, 1, 5, 0, 1, 0, 1), (7, 0, 30, 0, 2, 1, 1, 0, 1), (200, 0.05, 4, 1, 4, 1, 1, 0, 1), (25, 0, 3, 0, 1, 1, 1, 0, 1),
    (3, 1, 3, 1, 4, 1, 1, 0, 0), (2, 1, 2, 1, 2, 1, 1, 0, 0), (5, 1, 4, 1, 60, 0, 1, 0, 0), (6, 1, 40, 0, 5, 1, 1, 0, 0),
    # Named as something beside the article, wherever it stands.
    (2, 1, 2, 1, 2, 1, 0, 1, 0), (5, 0, 2, 1, 9, 0, 0, 1, 0), (60, 0, 40, 0, 50, 0, 0, 1, 0), (30, 0, 8, 0, 90, 0, 0, 1, 0),
    (80, 0, 90, 0, 12, 0, 1, 1, 0), (3, 0, 70, 0, 60, 0, 1, 1, 0), (14, 0.2, 70, 0, 0, 0, 0, 1, 0), (1, 1, 50, 0, 40, 0, 1, 1, 0),
    (25, 0, 30, 0, 28, 0, 0, 1, 0), (120, 0, 100, 0, 110, 0, 1, 1, 0), (8, 0, 100, 0, 0, 0, 0, 1, 0), (40, 0, 3, 1, 30, 0, 0, 1, 0),
    # Unnamed: long text with few links, and short text next to it.
    (60, 0, 50, 0, 70, 0, 0, 0, 1), (35, 0.1, 4, 0, 40, 0, 0, 0, 1), (90, 0, 2, 1, 3, 1, 0, 0, 1), (22, 0, 60, 0, 2, 1, 0, 0, 1),
    (6, 0, 3, 0, 70, 0, 0, 0, 1), (9, 0, 2, 1, 50, 0, 0, 0, 1), (3, 0, 60, 0, 40, 0, 0, 0, 1), (150, 0.2, 3, 0, 90, 0, 0, 0, 1),
    (4, 1, 50, 0, 60, 0, 0, 0, 0), (5, 1, 20, 0, 12, 0, 0, 0, 0), (2, 1, 2, 1, 3, 1, 0, 0, 0), (4, 1, 60, 0, 3, 1, 0, 0, 0), (3, 0, 2, 1, 2, 1, 0, 0, 0), (6, 0, 70, 0, 2, 1, 0, 0, 0),
    (5, 0, 4, 0, 3, 0, 0, 0, 0), (40, 0.9, 30, 0.9, 20, 0.8, 0, 0, 0), (25, 0.8, 60, 0, 50, 0, 0, 0, 0), (7, 0, 60, 0, 0, 0, 0, 0, 0),
], dtype=float)

#: Elements that begin a new block, elements whose text is never shown as text, and elements that never hold any.
BLOCK = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
            "header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
HIDDEN = set("button canvas datalist head iframe math noscript object script select style svg template textarea title".split())
VOID = {"hr"}
#: Hidden elements whose content is never markup, those that can't hold another of their kind, and those that may close themselves.
RAW, FLAT, FOREIGN = {"iframe", "script", "style", "textarea", "title"}, {"button", "datalist", "head", "noscript", "select"}, {"math", "svg"}
#: Elements and words in class and id names that stand for something beside the main text, and for the main text.
BESIDE_TAGS = {"nav", "footer", "aside", "form", "dialog", "fieldset"}
_BESIDE_WORDS = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav\w*|newsletter|notices?|"
                 r"popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)")
BESIDE = re.compile(rf"(?:^|[\s_-]){_BESIDE_WORDS}(?:$|[\s_-])", re.I)
BESIDE_ALONE = re.compile(rf"(?:^|\s){_BESIDE_WORDS}(?:$|\s)", re.I)
#: Names that tell what an element has in it, and names that tell what is open, in it or elsewhere on the page.
HAS, OPEN = re.compile(r"(?<!\S)(?:with|has)[_-]\S*", re.I), re.compile(r"(?<!\S)\S*[_-]open(?!\S)", re.I)
#: How surely an element is beside the main text: by the name of something open, by part of a name, or by its kind or whole name.
MAYBE, LIKELY, SURE = 1, 2, 3
ARTICLE = re.compile(r"(?:^|[\s_-])(?:article|entry|story)(?:$|[\s_-])", re.I)

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>"']*(?:"[^"]*"[^>"']*|'[^']*'[^>"']*)*(?=>)|[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


_HIDDEN_TAGS = re.compile(rf"""<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\b|\Z)|<(/?)({'|'.join(sorted(HIDDEN - RAW))})(?![^\s/>])(?:(?:"[^"]*"|'[^']*'|[^>"'])*(?=>)|[^>]*)(?:>|\Z)""", re.I | re.S)


def hidden_ends(page: str) -> dict[int, int]:
    """Where each hidden element ends, by where its start tag begins; those without an end tag are left out."""
    ends: dict[int, int] = {}
    begun: dict[str, list[int]] = {}
    for tag in _HIDDEN_TAGS.finditer(page):
        if not tag.group(3):
            continue
        name = tag.group(3).lower()
        waiting = begun.setdefault(name, [])
        if tag.group(2):
            if waiting:
                ends[waiting.pop()] = tag.end()
        elif name in FOREIGN and tag.group().endswith("/>"):
            ends[tag.start()] = tag.end()
        else:
            if name in FLAT:
                waiting.clear()
            waiting.append(tag.start())
    return ends


def beside_mark(name: str, names: str, in_article: bool) -> int:
    """How surely an element with these class and id names is beside the main text; 0 if nothing says so."""
    if name in ("html", "body"):
        return 0
    names = HAS.sub("", names)
    lasting = OPEN.sub("", names)
    if name in BESIDE_TAGS - {"form"} or BESIDE_ALONE.search(lasting):
        return SURE
    if name == "form" or (name == "header" and not in_article) or BESIDE.search(lasting):
        return LIKELY
    return MAYBE if name not in ("article", "main") and BESIDE.search(names) else 0


@dataclass
class Block:
    text: str
    words: int
    linked: float
    article: bool
    beside: bool


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order: character references decoded, white space turned into single spaces."""
    found: list[Block] = []
    open_elements: list[tuple[str, bool, int]] = []  # name, in an article, how surely beside it
    open_names: Counter[str] = Counter()
    article_seen = False
    parts: list[str] = []
    links: list[str] = []
    in_link = False
    ends = hidden_ends(page)

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, article, beside = open_elements[-1] if open_elements else ("", False, 0)
            words = text.count(" ") + 1
            found.append(Block(text, words, min(1.0, len(html.unescape(" ".join(links)).split()) / words), article, beside > 0))
        parts.clear()
        links.clear()

    at = 0
    while at < len(page):
        mark = _MARKUP.search(page, at)
        piece = page[at:mark.start() if mark else len(page)]
        parts.append(piece)
        if in_link:
            links.append(piece)
        if not mark:
            break
        at = mark.end()
        closing, name, attributes = mark.group(1), (mark.group(2) or "").lower(), mark.group(3) or ""
        if name in HIDDEN and not closing:
            if name in RAW:
                end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif mark.start() in ends:
                at = ends[mark.start()]
            elif name == "head":
                # A head without an end tag ends where the body begins.
                body = re.compile(r"<body\b", re.I).search(page, at)
                at = body.start() if body else at
        elif name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        elif name in BLOCK:
            end_block()
            if closing:
                if open_names[name]:
                    while (ended := open_elements.pop()[0]) != name:
                        open_names[ended] -= 1
                    open_names[name] -= 1
            elif name not in VOID:
                if open_elements and open_elements[-1][0] == "p":
                    open_elements.pop()
                    open_names["p"] -= 1
                _, article, beside = open_elements[-1] if open_elements else ("", False, 0)
                names = " ".join(filter(None, (x for found_names in _NAMES.findall(attributes) for x in found_names)))
                own = name in ("article", "main") or bool(ARTICLE.search(names))
                # An article inside a marked element is the page's own if none came before; later ones may be comments or teasers.
                if name == "main" or (own and beside == MAYBE) or (name == "article" and beside == LIKELY and not article_seen):
                    beside = 0
                article_seen |= own and beside == 0
                open_names[name] += 1
                open_elements.append((name, article or own, max(beside, beside_mark(name, names, article))))
    end_block()
    return found


def fit_tree(rows: np.ndarray, depth: int = 8) -> tuple | bool:
    """A decision tree over the columns of ``rows`` but the last, which holds the class: (column, threshold, low, high) or a class."""
    classes = rows[:, -1]
    if depth == 0 or classes.min() == classes.max():
        return bool(classes.mean() >= 0.5)
    splits = []
    for column in range(rows.shape[1] - 1):
        values = np.unique(rows[:, column])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= threshold
            impurity = sum(part.size * part.mean() * (1 - part.mean()) for part in (classes[low], classes[~low]))
            splits.append((impurity, column, threshold))
    if not splits:
        return bool(classes.mean() >= 0.5)
    _, column, threshold = min(splits)
    low = rows[:, column] <= threshold
    return column, threshold, fit_tree(rows[low], depth - 1), fit_tree(rows[~low], depth - 1)


def decide(tree: tuple | bool, features: tuple) -> bool:
    while not isinstance(tree, bool):
        column, threshold, low, high = tree
        tree = low if features[column] <= threshold else high
    return tree


def main_text(page: str | None, tree: tuple | bool) -> str:
    """The blocks of the main text, joined by empty lines; empty for a page without any."""
    found = blocks_of(page or "")
    around = [(0, 0.0), *((b.words, b.linked) for b in found), (0, 0.0)]
    return "\n\n".join(b.text for i, b in enumerate(found) if decide(
        tree, (b.words, b.linked, *around[i], *around[i + 2], b.article, b.beside)))


def extracted(page: Column) -> Column:
    """The main text of each whole page; null pages count as empty."""
    tree = fit_tree(LABELLED_BLOCKS)

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), tree) for p in pages], pa.string())

    return extract(page)
