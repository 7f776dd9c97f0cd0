"""Main text of web pages by tag-path ratios.

A page becomes a row of text blocks, each with its path of elements from the root. Blocks inside elements that name
themselves as menus, headers, footers, sidebars, notices, adverts, forms, scripts or reader comments are left out,
unless they hold the article itself, as a layout wrapper of class `no-sidebar` does.
For every path the mean text length and the mean number of punctuation marks are taken, smoothed along the page, and
multiplied; paths that reach a share of the best value are content. The article is the element around the content
blocks, and its text is all blocks in it that are content, headings, or not made of links.

Results in the corner cases: a null or empty page, or one without text, gives an empty text; broken markup is read as
browsers do (a new block ends an open paragraph, unclosed elements end with their parent); the text after an embedded
object, choice list or drawing that is never closed stays; pages of any length are read whole; repeated rows give
repeated results.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vacantia.llm.batches import map_rows

TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/<>]*+)((?:[^"'>]|"[^"]*"|'[^']*')*+)>)""", re.DOTALL)
CUT_OFF = re.compile(r"<[a-zA-Z/!?].*", re.DOTALL)  # a tag that the end of the page cuts off
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea iframe".split())  # no tags inside; all up to the closing tag is left out
EMBEDDED = frozenset("noscript template svg object select annotation annotation-xml".split())  # left out if closed
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr "
                   "math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
                   "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
CHROME_TAGS = frozenset("nav header footer aside menu dialog button".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}, "option": {"option"}}
# Words in class, id and role attributes that mark an element as something other than the article.
CHROME_NAMES = frozenset(
    "ad ads advert advertisement adverts adsense banner breadcrumb breadcrumbs comment comments commentlist "
    "complementary consent contentinfo cookie cookies disclaimer disqus footer gdpr header "
    "login masthead menu modal nav navbar "
    "navigation newsletter notice pagination pager popup promo promoted promotion recommended related replies respond "
    "search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
ARTICLE_NAMES = frozenset("article post entry content main story".split())
NOT_ARTICLE = frozenset("comment comments ad ads related".split())
# Names that say where a part stands; the others say what it holds, which can be longer than the article beside it.
PLACES = frozenset("banner breadcrumb breadcrumbs footer header masthead menu nav navbar navigation search sidebar "
                   "toolbar widget".split())
SHARE = 0.1  # of the best path's score: content
HOLDS = 0.98  # of the content's characters: the element around it


@dataclass
class Element:
    """An open element: its tag, its path, the numbers of its parents and its own, and whether its tag or a parent's is
    page furniture. `named` has those of the numbers whose elements a name marks as furniture."""

    tag: str
    path: str
    parents: tuple[int, ...]
    chrome: bool
    named: tuple[int, ...] = ()


@dataclass
class Block:
    """One block of text with the element that holds it, and how many of its characters are links."""

    element: Element
    text: str
    linked: int


def name_words(attributes: str) -> set[str]:
    """The words in an element's class, id and role."""
    return {w for m in NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", m[1].lower())}


def is_chrome(tag: str, parent: Element) -> bool:
    """Whether an element is furniture by its tag."""
    return tag in CHROME_TAGS and not (tag == "header" and re.search(r"/(?:article|main)\b", parent.path))


def is_named_chrome(tag: str, words: set[str]) -> bool:
    """Whether a word in its class, id or role marks an element as furniture; a form is named by its tag."""
    return tag == "form" or bool(words & CHROME_NAMES) and not (
        tag in ("body", "html", "main", "article") or words & ARTICLE_NAMES and not words & NOT_ARTICLE)


def without_furniture(blocks: list[Block], landmarks: list[Element], own_text: set[int]) -> list[Block]:
    """The blocks outside elements that a name marks as furniture, where the name can be right.

    It is wrong for an element that holds the article: the longest `article` or `main`, its `h1` (any `h1` on a page
    without those), or over half of the page's text. Parts in `own_text` may be that long beside an article."""
    if not any(b.element.named for b in blocks):
        return blocks
    held: dict[int, int] = defaultdict(int)
    for block in blocks:
        for number in block.element.parents:
            held[number] += len(block.text)
    bodies = [e for e in landmarks if e.tag != "h1" and held[e.parents[-1]]]
    article = max(bodies, key=lambda e: held[e.parents[-1]], default=None)
    titles = [e for e in landmarks if e.tag == "h1" and (not article or article.parents[-1] in e.parents)]
    layout = {n for e in [*titles, *([article] if article else [])] for n in e.parents}
    layout |= {n for n, size in held.items() if 2 * size > held[0] and not (layout and n in own_text)}
    return [b for b in blocks if layout.issuperset(b.element.named)]


def raw_end(page: str, name: str, at: int) -> int:
    """Where an element without inner tags ends; without a closing tag it takes the rest of the page."""
    end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
    return end.end() if end else len(page)


def embedded_ends(page: str) -> dict[int, int]:
    """For each embedded element closed before its parent ends, the end of its opening tag and of its closing tag."""
    ends, stack, at = {}, [], 0
    while tag := TAG.search(page, at):
        at, name = tag.end(), (tag[2] or "").lower()
        if not name or name in VOID or name in INLINE:
            continue
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                ends[stack[depth][1]] = at
                del stack[depth:]
        elif tag[3].endswith("/") and (name == "svg" or any(x == "svg" for x, _ in stack)):
            continue  # only drawings have elements that close themselves
        elif name in RAW:
            at = raw_end(page, name, at)
        else:
            stack.append((name, at))
    return ends


def read_blocks(page: str) -> list[Block]:
    """The page's non-empty text blocks in order, without furniture."""
    root = Element("", "", (0,), False)
    stack, blocks, parts, linked, links, number = [root], [], [], 0, 0, 0
    landmarks, own_text, ends = [], set(), None

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not stack[-1].chrome:
            blocks.append(Block(stack[-1], text, linked))
        parts.clear()
        linked = 0

    at, last = 0, page.rfind(">")  # no tag ends after it, however many begin
    while at < len(page):
        tag = TAG.search(page, at) if at <= last else None
        piece = page[at:tag.start()] if tag else CUT_OFF.sub("", page[at:])
        parts.append(piece)
        linked += len(piece) if links else 0
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in RAW and not closing:
            at = raw_end(page, name, at)
        elif name in EMBEDDED:
            if not closing and not (name == "svg" and tag[3].endswith("/")):
                ends = embedded_ends(page) if ends is None else ends
                at = ends.get(at, at)
        elif name in ("br", "mtd"):
            parts.append(" ")
        elif name in INLINE:
            links = max(0, links + (-1 if closing else 1)) if name == "a" else links
        elif name in VOID:
            flush()
        elif closing:
            flush()
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == name), 0)
            if depth:
                del stack[depth:]
                links = 0
        else:
            flush()
            links = 0
            while stack[-1].tag == "p" or stack[-1].tag in ENDS_ITSELF.get(name, ()):
                stack.pop()
            number += 1
            parent, own = stack[-1], NAMES.search(tag[3])
            label = name + ("." + own[1].strip("\"'").lower() if own else "")
            words = name_words(tag[3]) if own else set()
            named = (*parent.named, number) if is_named_chrome(name, words) else parent.named
            stack.append(Element(name, f"{parent.path}/{label}", (*parent.parents, number),
                                 parent.chrome or is_chrome(name, parent), named))
            if name in ("article", "main", "h1") and not stack[-1].chrome and not words & NOT_ARTICLE:
                landmarks.append(stack[-1])
            if name == "form" or words & CHROME_NAMES - PLACES:
                own_text.add(number)
    flush()
    return without_furniture(blocks, landmarks, own_text)


def path_scores(blocks: list[Block]) -> np.ndarray:
    """For each block, its path's mean length times mean punctuation, both smoothed along the page."""
    size, marks = defaultdict(list), defaultdict(list)
    for block in blocks:
        size[block.element.path].append(len(block.text) - min(block.linked, len(block.text)))
        marks[block.element.path].append(1 + len(re.findall(r"[.,;:!?…。，、！？]", block.text)))
    fused = np.ones(len(blocks))
    for by_path in (size, marks):
        mean = {path: sum(x) / len(x) for path, x in by_path.items()}
        ratio = np.array([mean[b.element.path] for b in blocks])
        padded = np.concatenate([ratio[:1], ratio, ratio[-1:]])
        fused *= np.minimum(ratio, (padded[:-2] + 2 * ratio + padded[2:]) / 4)
    return fused


def main_text(page: str | None) -> str:
    """The article's text, one line per block."""
    blocks = read_blocks(page or "")
    if not blocks:
        return ""
    scores = path_scores(blocks)
    good = {b.element.path for b, s in zip(blocks, scores) if s >= SHARE * scores.max()}
    weight: dict[int, int] = defaultdict(int)
    for block in blocks:
        if block.element.path in good:
            for parent in block.element.parents:
                weight[parent] += len(block.text)
    best = max((b for b in blocks if b.element.path in good), key=lambda b: weight[b.element.parents[-1]])
    most = [n for n in best.element.parents if weight[n] >= HOLDS * weight[0]] or [0]
    area, named = most[-1], False
    steps = best.element.path.split("/")
    for depth, number in enumerate(best.element.parents[:len(most)]):
        if depth and re.match(r"(?:article|main)\b", steps[depth]):
            area, named = number, True  # the named article, with its headings
            break
    else:
        if area == best.element.parents[-1] and len(most) > 1:
            area = most[-2]  # one paragraph holds nearly everything: its headings are beside it
    inside = [b for b in blocks if area in b.element.parents]
    content = [i for i, b in enumerate(inside) if b.element.path in good]
    # Blocks made of links belong to the text inside a named article or between content, and are menus elsewhere.
    return "\n".join(b.text for i, b in enumerate(inside) if named or content[0] <= i <= content[-1] or (
        b.element.tag in HEADINGS or b.linked < 0.5 * len(b.text)))


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""

    def work(batch: pa.RecordBatch) -> dict:
        texts = [main_text(page.as_py()) for page in batch.column(2)]
        return {"page_id": batch.column(0), "url": batch.column(1), "text": texts, "n_chars": [len(t) for t in texts]}

    kind = pages.schema[page_id].dataType.simpleString()
    return map_rows(pages, [page_id, url, body], work, f"page_id {kind}, url string, text string, n_chars long")
