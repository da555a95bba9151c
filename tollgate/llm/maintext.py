"""The main text of web pages.

A page is cut into flat text blocks.  A block is described by its number of
words and its share of words in links, by the same of the blocks before and
after it, and by the kind of element it stands in.  A decision tree, learnt from
a small labelled table, says which blocks are main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.labelled_pages import PAGES

#: A comment, a tag, another declaration, or text.  A "<" that opens none of them is text.
_FORM = r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)(%s)>|<[!?/][^>]*+>|([^<]++|<)"
_PARTS = re.compile(_FORM % r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+""", re.S)
_PARTS_LOOSE = re.compile(_FORM % "[^>]*+", re.S)
_HINT = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_FURNITURE_HINT = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|side-?bar|menu|nav\w*|breadcrumbs?|header|footer|cookies?|consent|notice|popup|modal"
    r"|newsletter|subscribe|signup|login|search|share|sharing|social|related|recommended|widget|comments?|disqus|repl(?:y|ies)|respond)(?![a-z])"
)
_UNREAD = frozenset("script style noscript template textarea title head iframe object svg math select button option canvas audio video".split())
_FURNITURE = frozenset("nav header footer aside menu dialog".split())
_ARTICLE = frozenset(["article", "main"])
_NESTED = _FURNITURE | _ARTICLE | frozenset("form div section ul ol dl table fieldset figure blockquote details".split())
_BLOCKS = _NESTED | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption pre hr address figcaption summary legend body html center".split())


#: Words from which on a block outside articles is surely more than a caption or a notice.
LONG_BLOCK = 25


@dataclass
class Block:
    text: str
    words: int
    linked: float
    article: bool
    furniture: bool
    headline: bool
    marked: bool
    named: int  # the innermost element around it with a furniture-like name, 0 for none


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; unclosed and stray tags are tolerated."""
    out: list[Block] = []
    # element, in article, in furniture, marked as main, innermost element with a furniture-like name
    open_: list[tuple[str, bool, bool, bool, int]] = [("", False, False, False, 0)]
    around = [0]  # for each element with such a name, the next one around it
    text: list[str] = []
    linked, in_link, headline, marked, at = 0, False, False, False, 0
    nested: Counter[str] = Counter()
    parts, last_tag = _PARTS, html.rfind(">")

    def end_block() -> None:
        nonlocal linked, headline, marked
        words = " ".join(unescape("".join(text)).split())
        if words:
            count = words.count(" ") + 1
            _, article, furniture, main, named = open_[-1]
            out.append(Block(words, count, min(1.0, linked / count), article, furniture, headline, main or marked, named))
        text.clear()
        linked, headline, marked = 0, False, False

    while part := parts.match(html, at):
        closing, name, attributes, words = part.groups()
        if words == "<" and parts is _PARTS and re.match("/?[a-zA-Z]", html[at + 1 : at + 3]):
            parts = _PARTS_LOOSE  # a quote that never ends: from here on, quotes mean nothing
            continue
        at = part.end()
        if at > last_tag + 1:  # no tag can end any more
            words, at = html[part.start() :], len(html)
        if words:
            text.append(words)
            linked += len(words.split()) if in_link else 0
        if not name:
            continue
        name = name.lower()
        if name in _UNREAD and not closing:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(html, at)
                # An element that never ends hides the rest, but an unclosed head ends at the body.
                end = end or (re.compile(r"(?=<body\b)", re.I).search(html, at) if name in ("head", "title") else None)
                at = end.end() if end else len(html)
            continue
        if name == "a":
            in_link = not closing
        elif name == "br":
            text.append("\n")
        elif name in _BLOCKS:
            end_block()
            in_link = in_link and not closing
            if name in _NESTED and closing:
                while nested[name]:
                    ended = open_.pop()[0]
                    nested[ended] -= 1
                    if ended == name:
                        break
            elif name in _NESTED:
                hint = " ".join("".join(x) for x in _HINT.findall(attributes)).lower()
                _, article, furniture, main, named = open_[-1]
                # Like a wrapper named after a side bar, a form may be around the whole page.
                if name == "form" or (hint and _FURNITURE_HINT.search(hint)):
                    around.append(named)
                    named = len(around) - 1
                article = article or name in _ARTICLE
                if name == "header" and article:  # an article's own heading
                    inside = furniture
                elif name in _ARTICLE:
                    inside = furniture and article and open_[-1][1]
                else:
                    inside = furniture or name in _FURNITURE
                nested[name] += 1
                open_.append((name, article, inside, main or "data-main" in attributes, named))
            elif not closing:
                headline, marked = name == "h1", "data-main" in attributes
    end_block()
    _rule_out_named(out, around)
    return out


def _rule_out_named(page: list[Block], around: list[int]) -> None:
    """Mark blocks in elements with furniture-like names as furniture.

    Layout wrappers have such names too ("with-sidebar").  So while no text
    would be left, the name of the outermost element with most text is ignored.
    """
    text = [0 if b.furniture or b.linked > 0.5 else b.words for b in page]
    layout = 0
    while True:
        outermost = [0] * len(around)  # below the layout element; 0 where no name counts
        for i in range(1, len(around)):
            outermost[i] = 0 if i == layout else outermost[around[i]] or (i if around[i] == layout or not around[i] else 0)
        held: Counter[int] = Counter()
        for b, words in zip(page, text, strict=True):
            held[outermost[b.named]] += words if b.article or words >= LONG_BLOCK else 0
        largest = max(held, key=held.__getitem__, default=0)
        if held[0] or not held[largest] or layout:
            break
        layout = largest
    for b in page:
        b.furniture = b.furniture or bool(outermost[b.named])


def features(page: list[Block]) -> np.ndarray:
    """A row per block: words and link density of it and its neighbours, then where it stands.

    The last number is the share of the page's text on the other side of its
    articles' edges: large around an article, and in a teaser beside the text.
    """
    words = np.array([0, *(b.words for b in page), 0], float)
    linked = np.array([0, *(b.linked for b in page), 0], float)
    text = {side: sum(b.words * (1 - b.linked) for b in page if b.article == side and not b.furniture) for side in (True, False)}
    across = {side: text[not side] / max(sum(text.values()), 1) if text[True] else 0.0 for side in text}
    place = np.array([[b.article, b.furniture, b.headline, across[b.article]] for b in page], float).reshape(-1, 4)
    near = [x[i : len(x) - 2 + i] for i in (1, 0, 2) for x in (words, linked)]
    return np.column_stack([*near, place])


Tree = tuple[int, float, "Tree", "Tree"] | bool


def fit_tree(rows: np.ndarray, main: np.ndarray, depth: int = 8) -> Tree:
    """A binary decision tree by Gini impurity.  Each node asks whether a feature is at most a limit."""
    if depth == 0 or main.all() or not main.any():
        return bool(main.mean() >= 0.5)
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(len(y) * y.mean() * (1 - y.mean()) for y in (main[low], main[~low]))
            best = min(best, (impurity, feature, float(limit)))
    impurity, feature, limit = best
    if impurity == np.inf:
        return bool(main.mean() >= 0.5)
    low = rows[:, feature] <= limit
    return feature, limit, fit_tree(rows[low], main[low], depth - 1), fit_tree(rows[~low], main[~low], depth - 1)


def labelled_tree(pages: list[str] = PAGES) -> Tree:
    """The tree learnt from pages whose main text is marked."""
    found = [blocks(page) for page in pages]
    return fit_tree(np.vstack([features(f) for f in found]), np.array([b.marked for f in found for b in f]))


def is_main(tree: Tree, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree


def main_text(html: str, tree: Tree) -> str:
    found = blocks(html)
    return " ".join(b.text for b, row in zip(found, features(found), strict=True) if is_main(tree, row))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``, from its whole ``html``.

    Character references are decoded, white space inside a block is one space,
    and blocks are joined by one space.  Null and empty pages, and pages without
    main text, give an empty text.  Repeated rows stay; other columns are left out.
    """
    tree = labelled_tree()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(html or "", tree) for html in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=text)

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    chosen = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    found = chosen.mapInPandas(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
