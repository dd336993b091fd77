"""Main text of web pages: a chain CRF over the page's leaf blocks.

A page is cut into leaf blocks, the stretches of text between block-level tags. Each block is described by
the tags, class and id words around it and by its own text, and the chain of blocks is labelled as main
text or surroundings. The model is trained on made-up pages, assembled from the labelled snippets below.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.chain_crf import ChainCRF, feature_ids, train

BUCKETS = 1 << 13
#: Ancestors of a block that are described by their tags; known class and id words count at any distance.
NEAREST = 64

#: A comment, a tag or a declaration. Quotes only hold a value after an equals sign, and what is never closed goes on to
#: the end of the page, as in browsers; so no part of a page is read twice.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Their content is no markup: it goes on to the closing tag, or to the end of the page.
_RAW = {"script", "style", "title", "textarea"}
#: Elements whose text is left out. One that is never closed hides nothing, as the article may follow it.
_HIDDEN = {"noscript", "template", "select", "button", "svg", "iframe", "object"}
_VOID = {"br", "img", "hr", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
           "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Opening one of these ends an open element of the same group.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_ENDS_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4", "h5",
           "h6", "header", "hr", "main", "nav", "ol", "pre", "section", "table", "ul"}


@dataclass
class Block:
    """A leaf block: its text, how much of it is links, the (tag, names) of its nearest ancestors, outermost first, and
    the names that the model knows of all its ancestors."""
    text: str
    linked: int
    around: tuple[tuple[str, str], ...]
    cues: frozenset[str] = frozenset()


def leaf_blocks(page: str) -> list[Block]:
    """The blocks of a page in order; broken markup is read as far as it goes."""
    blocks: list[Block] = []
    stack: list[tuple[str, str, int, frozenset[str]]] = []  # tag, names, blocks before it, known names up to here
    opened: Counter[str] = Counter()
    pieces: list[tuple[str, bool]] = []
    around: tuple = ()
    cues: frozenset[str] = frozenset()

    def pop() -> tuple[str, str, int, frozenset[str]]:
        opened[stack[-1][0]] -= 1
        return stack.pop()

    def flush() -> None:
        text = " ".join("".join(t for t, _ in pieces).split())
        if text:
            blocks.append(Block(text, sum(len(t) for t, link in pieces if link), around, cues))
        pieces.clear()

    def add(raw: str) -> None:
        nonlocal around, cues
        if raw:
            if not pieces:
                around = tuple(s[:2] for s in stack[-NEAREST:] if s[0] not in _INLINE and s[0] not in _HIDDEN)
                cues = stack[-1][3] if stack else frozenset()
            pieces.append((html.unescape(raw), opened["a"] > 0))

    at, size = 0, len(page)
    while at < size:
        mark = _MARKUP.search(page, at)
        if not mark:
            add(page[at:])
            break
        add(page[at:mark.start()])
        at = mark.end()
        tag = (mark[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append((" ", False)) if pieces else None
            continue
        if tag not in _INLINE:
            flush()
        if mark[1]:
            if opened[tag]:
                while (closed := pop())[0] != tag:
                    pass
                if tag in _HIDDEN:
                    del blocks[closed[2]:]
        elif tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else size
        elif tag not in _VOID and not (mark[3].endswith("/") and (tag == "svg" or opened["svg"])):
            closes = _ENDS.get(tag, {"p"} if tag in _ENDS_P else set())
            while closes and stack and (stack[-1][0] in closes or stack[-1][0] in _INLINE and any(s[0] in closes for s in stack[-4:])):
                pop()
            names = " ".join(next(filter(None, m), "") for m in _NAMES.findall(mark[3]))
            above = stack[-1][3] if stack else frozenset()
            known = CUES.intersection(_name_words(((tag, names),))) if names and tag not in _INLINE and tag not in _HIDDEN else above
            stack.append((tag, names, len(blocks), above if known <= above else above | known))
            opened[tag] += 1
    flush()
    return blocks


def _name_words(around: tuple[tuple[str, str], ...]) -> list[str]:
    """The distinct words of the class, id and role names, innermost first."""
    names = re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(n for _, n in reversed(around) if n)).lower()
    return list(dict.fromkeys(re.findall(r"[a-z]{2,}", names)))


def _features(blocks: list[Block]) -> np.ndarray:
    rows = []
    for i, b in enumerate(blocks):
        words, length = b.text.count(" ") + 1, len(b.text)
        names = [f"w:{min(words.bit_length(), 7)}", f"l:{min(4, 4 * b.linked // length)}", f"e:{b.text[-1] in '.!?:;…\"'}",
                 f"c:{'©' in b.text[:40]}", f"b:{b.around[-1][0] if b.around else ''}", f"i:{i == 0}", "bias"]
        tags = dict.fromkeys(t for t, _ in reversed(b.around) if t not in ("html", "body", "div"))
        names += ["t:" + t for t in list(tags)[:8]]
        near = _name_words(b.around[-6:])
        far = sorted(b.cues.difference(near[:12]))
        names += ["n:" + n for n in near[:12] + far]
        rows.append(feature_ids(names, SLOTS, BUCKETS))
    return np.array(rows, dtype=np.int32).reshape(-1, SLOTS)


#: Labelled snippets, all made up. ``{}`` takes a text; what stands around the article is not main text.
BEFORE = """
<nav><ul><li><a href="/a">{}</a></li><li><a href="/b">{}</a></li></ul></nav>
<header><a href="/">{}</a><p>{}</p></header>
<div id="header"><div class="logo">{}</div><div class="tagline">{}</div></div>
<div class="navbar menu"><a href="/">{}</a><a href="/x">{}</a></div>
<ul class="main-menu"><li><a href="/a">{}</a></li><li><a href="/b">{}</a></li></ul>
<div class="cookie-notice"><p>{}</p></div>
<div id="consent-banner" role="dialog"><p>{}</p><a href="/ok">{}</a></div>
<div class="notice alert"><p>{}</p></div>
<div class="ad">{}</div>
<div class="advert sponsored"><p>{}</p></div>
<div class="breadcrumbs"><a href="/a">{}</a> <a href="/b">{}</a></div>
<form action="/search"><label>{}</label><p>{}</p></form>
""".strip().splitlines()
AFTER = """
<aside><h3>{}</h3><p>{}</p><a href="/r">{}</a></aside>
<div class="sidebar"><h3>{}</h3><ul><li><a href="/r">{}</a></li><li>{}</li></ul></div>
<div id="side-bar" class="widget"><p>{}</p></div>
<section class="comments"><h2>{}</h2><div class="comment"><p>{}</p></div><div class="comment"><p>{}</p></div></section>
<div id="comments"><article class="comment"><p>{}</p></article><article class="comment"><p>{}</p></article></div>
<div class="comment-list"><ol><li class="reply"><p>{}</p></li><li><p>{}</p></li></ol></div>
<div class="related posts"><h3>{}</h3><a href="/r">{}</a><a href="/s">{}</a></div>
<div class="share social"><a href="/f">{}</a><a href="/t">{}</a></div>
<form class="newsletter subscribe"><p>{}</p><label>{}</label></form>
<div class="ads promo banner"><p>{}</p></div>
<footer>&copy; example.org &middot; {}</footer>
<footer><p>{}</p><a href="/i">{}</a></footer>
<div id="footer" class="copyright"><p>&copy; {}</p></div>
<div class="legal bottom"><p>{}</p></div>
""".strip().splitlines()
AROUND = ["<article>{}</article>", "<main>{}</main>", "<main><article class=\"post\">{}</article></main>", "<div class=\"content\">{}</div>",
          "<div id=\"main\"><div class=\"entry-content post-body\">{}</div></div>", "<div class=\"article-text\">{}</div>",
          "<section id=\"story\">{}</section>", "<div role=\"main\">{}</div>", "<div>{}</div>", "{}"]
INSIDE = ["<p>{}</p>"] * 12 + ["<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<pre>{}</pre>",
                              "<table><tr><td>{}</td><td>{}</td></tr></table>", "<p>{} <a href=\"/x\">{}</a></p>", "<h3>{}</h3>", "<div>{}</div>"]
#: What may interrupt an article without belonging to it.
BETWEEN = ["<div class=\"ad\">{}</div>", "<aside class=\"related\"><p>{}</p></aside>", "<div class=\"share\"><a href=\"/f\">{}</a></div>",
           "<form class=\"signup\"><p>{}</p></form>", "<footer class=\"meta\"><p>{}</p></footer>", "<header class=\"byline\"><p>{}</p></header>"]
#: Name words that the model knows; they count however far above a block they stand.
CUES = frozenset(_name_words(tuple(("", next(filter(None, m), "")) for s in BEFORE + AFTER + AROUND + BETWEEN for m in _NAMES.findall(s))))
SLOTS = 27 + len(CUES)
_MARK = "‡"  # put in front of main text while training


def labelled_pages(count: int = 240) -> Iterator[tuple[list[Block], np.ndarray]]:
    """Made-up pages from the snippets, always the same ones, with 1 for each block of main text."""
    draw = random.Random(11)

    def words(low: int, high: int) -> str:
        text = " ".join("".join(draw.choice("aeionrstlmdu") for _ in range(draw.randint(2, 9))) for _ in range(draw.randint(low, high)))
        return text.capitalize() + draw.choice([".", ".", ".", "!", ""])

    def fill(snippet: str, mark: str, long: bool) -> str:
        return re.sub(r"\{\}", lambda _: mark + words(1, draw.choice([2, 8, 40, 90]) if long else draw.choice([1, 3, 12, 25])), snippet)

    for _ in range(count):
        body = "<h1>" + _MARK + words(1, 9) + "</h1>" if draw.random() < 0.8 else ""
        for _ in range(draw.randint(1, 12)):
            body += fill(draw.choice(INSIDE), _MARK, True)
            if draw.random() < 0.08:
                body += fill(draw.choice(BETWEEN), "", False)
        page = "".join(fill(s, "", False) for s in draw.sample(BEFORE, draw.randint(0, 4)))
        page += draw.choice(AROUND).replace("{}", body)
        page += "".join(fill(s, "", draw.random() < 0.3) for s in draw.sample(AFTER, draw.randint(0, 4)))
        blocks = leaf_blocks(f"<html><body>{page}</body></html>")
        labels = np.array([int(_MARK in b.text) for b in blocks])
        for b in blocks:
            b.text = b.text.replace(_MARK, "") or "."
        yield blocks, labels


@lru_cache(1)
def block_model() -> ChainCRF:
    """The CRF trained on the labelled pages, in a few seconds."""
    pages = list(labelled_pages())
    return train([_features(b) for b, _ in pages], [y for _, y in pages], 2, BUCKETS, steps=120)


def extract(pages: list[str], model: ChainCRF) -> list[str]:
    """The main text of each page, one line per block."""
    blocks = [leaf_blocks(p) for p in pages]
    labels = model.decode([_features(b) for b in blocks])
    return ["\n".join(b.text for b, y in zip(own, found) if y) for own, found in zip(blocks, labels)]


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    White space within a block becomes one space; blocks follow each other in page order, one per line. NULL,
    empty and text-free pages have the empty text. Repeated rows stay.
    """
    model = pages.sparkSession.sparkContext.broadcast(block_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                texts = extract([h or "" for h in part.column("html").to_pylist()], model.value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("page_id"), F.col(f"`{url_col}`").alias("url"),
                        F.col(f"`{html_col}`").alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
