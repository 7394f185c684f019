"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one per block element. Each line weighs as many characters of plain text as it
has; links, menus, forms and other page furniture weigh nothing, but links inside the article count as its text.
The weights are summed over sliding windows of lines. The text begins where the sum surges and ends where it dives
to nothing; what lies between is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame

# Lines per window, and characters in a window from which a surge counts.
WINDOW = 3
SURGE = 80

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table
tbody td tfoot th thead title tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What a head may hold; anything else ends it, as its end tag may be left out.
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
BOXES = frozenset("article aside body div footer form header main section td th".split())
FURNITURE = frozenset("aside button dialog footer head iframe menu nav noscript object select svg template".split())
RAW = frozenset("script style textarea title noframes xmp iframe noembed".split())
# Whole class names, ids and roles that mark furniture.
_MARKS = re.compile(
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|gdpr|login|masthead|menu|"
    r"modal|nav\w*|newsletter|notice|pager|pagination|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|signup|social|"
    r"sponsor\w*|subscribe|tags|toolbar|widget|(?:site|page|top|global)[_-]?header)", re.I)
# How a line begins that closes the page, not the article.
_RIGHTS = re.compile(r"\s*(?:©|\(c\)|copyright\b|all rights reserved)", re.I)
# Words that only say where or how a marked element is shown. A class name made of marks and these is a mark, too; one
# with any other word, such as related-work, is not.
_SHOWN = re.compile(r"(?:area|bar|block|bottom|box|buttons?|column|container|form|global|icons?|inner|items?|left|links?|list|main|message|"
                    r"outer|overlay|page|panel|posts?|primary|region|right|secondary|section|site|slot|thread|top|unit|wrap|wrapper|\d+)", re.I)
# Text elements are never furniture by their names: headings often have ids made of their own words.
TEXT = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 p pre".split())
_ATTRIBUTES = re.compile(r"""(?<![^\s"'/])(class|id|role|hidden|style|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?(?=[\s/"']|\Z)""", re.I)
# A quote encloses a value only right after the equals sign.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])))*+)>|[^<]++|<""", re.S)
# For pages with a quote that is never closed: the next > ends a tag.
_LOOSE_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)([^>]*+)>|[^<]++|<", re.S)
_TAG = re.compile(r"</?[a-zA-Z]")
_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in RAW}
# An open element of the first kind ends where one of the second kind begins.
_CLOSES = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
           "th": {"td", "th", "tr"}, "option": {"option"}}


# Where a line is: both, if in an article inside the main element.
IN_MAIN, IN_ARTICLE = 1, 2


class _Line:
    __slots__ = ("text", "weight", "linked", "place", "doubtful", "box")

    def __init__(self):
        self.text, self.weight, self.linked, self.place, self.doubtful, self.box = [], 0, 0, 0, False, 0


def page_lines(html: str) -> list[tuple[str, int, bool, int]]:
    """(text, weight, whether inside an article or main element, number of its box) of every line that is not page furniture.

    A box is an element that holds text elements, such as a div; lines directly in the body are in box 0. The time is linear in
    the page's length, whatever is left open.

    Forms and classes that mark furniture may also enclose the whole content. So they do not count for a main
    element inside them, nor for an article that proves to be the page's own.
    """
    lines, open_tags = [_Line()], []  # of each open element: name, and what it adds to the counts below
    names: Counter[str] = Counter()  # of the open elements
    boxes, found_boxes, tokens = [0], 0, _TOKEN
    at, end = 0, len(html)
    furniture = marks = main = article = doubtful = link = 0

    def close(index: int) -> None:
        nonlocal furniture, marks, main, article, doubtful, link
        for name, f, k, m, a, d, li in reversed(open_tags[index:]):
            names[name] -= 1
            if name in BOXES:
                boxes.pop()
            furniture, marks, main, article, doubtful, link = furniture - f, marks - k, main - m, article - a, doubtful - d, link - li
        del open_tags[index:]

    while at < end:
        token = tokens.match(html, at)
        if token[0] == "<" and _TAG.match(html, at):  # a tag that does not end
            if tokens is _LOOSE_TOKEN:
                break
            tokens = _LOOSE_TOKEN
            continue
        at = token.end()
        closing, tag, attributes = token.groups()
        if tag is None:
            text = token[0]
            if text[0] != "<" or text == "<":
                if open_tags and open_tags[-1][0] == "head" and not text.isspace():
                    close(len(open_tags) - 1)
                if not furniture and not marks:
                    lines[-1].text.append(text)
                    if link:
                        lines[-1].linked += len(text)
                    else:
                        lines[-1].weight += len(text)
            continue
        tag = tag.lower()
        if not closing and names["body"] and tag in ("head", "body"):
            continue  # there is only one of each
        if not closing and open_tags:
            if tag == "body" and names["head"]:
                close(next(i for i, entry in enumerate(open_tags) if entry[0] == "head"))
            elif open_tags[-1][0] == "head" and tag not in HEAD:
                close(len(open_tags) - 1)
        if tag == "br":
            lines[-1].text.append(" ")
        elif tag in BLOCKS:
            if lines[-1].text:
                lines.append(_Line())
        if closing:
            for index in range(0) if not names[tag] else range(len(open_tags) - 1, -1, -1):
                if open_tags[index][0] == tag:
                    close(index)
                    break
        elif tag in RAW:
            at = _ENDS[tag].search(html, at).end()
        elif tag not in VOID:
            if open_tags and tag in _CLOSES.get(open_tags[-1][0], ()):
                close(len(open_tags) - 1)
            hidden, marked = _marked(tag, attributes, bool(main or article)) if attributes else (False, False)
            hidden = hidden or tag in FURNITURE or tag == "header" and not (main or article)
            marked = marked or tag == "form"
            if not (main or article) and (tag in ("html", "body", "main") or tag == "article" and not marks):
                hidden = marked = False
            plain = not hidden and not marked
            frees = marks > 0 and plain and not article and tag in ("main", "article")
            entry = (tag, hidden, -marks if frees else marked, plain and tag == "main", plain and tag == "article",
                     frees and tag == "article", tag == "a")
            furniture, marks, main, article, doubtful, link = (
                furniture + entry[1], marks + entry[2], main + entry[3], article + entry[4], doubtful + entry[5], link + entry[6])
            open_tags.append(entry)
            names[tag] += 1
            if tag in BOXES:
                found_boxes += 1
                boxes.append(found_boxes)
        lines[-1].box = boxes[-1]
        lines[-1].place, lines[-1].doubtful = IN_MAIN * (main > 0) | IN_ARTICLE * (article > 0), doubtful > 0
    lines = _own_lines([line for line in lines if line.text])
    has_article = any(line.place & IN_ARTICLE for line in lines)
    found = ((" ".join(unescape("".join(line.text)).split()), line.place, line) for line in lines)
    return [(text, line.weight + (line.linked if place & IN_ARTICLE or place and not has_article else 0), place > 0, line.box)
            for text, place, line in found if text]


def _own_lines(lines: list[_Line]) -> list[_Line]:
    """The lines without articles that a mark encloses, such as comments and teasers, unless one is the page's own.

    It is if no other article has text, and it holds more text than the rest of the page or of its main element.
    """
    if not any(line.doubtful for line in lines):
        return lines
    sure = [line for line in lines if not line.doubtful]
    with_text = [line for line in sure if line.place and not "".join(line.text).isspace()]
    if any(line.place & IN_ARTICLE for line in with_text):
        return sure
    lines = [line for line in lines if not line.doubtful or not with_text or line.place & IN_MAIN]
    own = sum(line.weight for line in lines if line.doubtful)
    return lines if own > sum(line.weight for line in with_text or sure) else sure


def _marked(tag: str, attributes: str, inside: bool) -> tuple[bool, bool]:
    """Whether the attributes hide an element, and whether its classes, id or role mark it as furniture.

    `inside` says that it is in an article or main element. Sections there have ids made of their headings' words.
    """
    marked = False
    for name, *values in _ATTRIBUTES.findall(attributes):
        value, name = "".join(values), name.lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True, marked
        if name == "style":
            if re.search(r"display\s*:\s*none", value):
                return True, marked
        elif tag not in TEXT and not (name == "id" and inside and tag == "section"):
            marked = marked or any(_is_mark(word, name != "id") for word in value.split())
    return False, marked


def _is_mark(name: str, compound: bool) -> bool:
    if _MARKS.fullmatch(name):
        return True
    parts = [part for part in re.split("[_-]+", name) if part] if compound else []
    marks = [bool(_MARKS.fullmatch(part)) for part in parts]
    return any(marks) and all(mark or _SHOWN.fullmatch(part) for mark, part in zip(marks, parts))


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block; empty for a null page or one without text."""
    lines = page_lines(html or "")
    surge = SURGE
    if marked := any(inside for _, _, inside, _ in lines):  # the page says where its article is
        lines, surge = [line for line in lines if line[2]], 1
    weights = [weight for _, weight, _, _ in lines]
    sums = [sum(weights[i:i + WINDOW]) for i in range(len(weights))]
    surge = max(1, min(surge, max(sums, default=0)))
    parts, start = [], 0
    for end in range(len(lines) + 1):
        if end == len(lines) or not sums[end]:  # a dive
            if max(sums[start:end], default=0) >= surge:
                while not weights[start]:  # the first windows reach over links before the text
                    start += 1
                parts.append((start, end))
            start = end + 1
    if not marked:
        parts = _with_closing_lines(lines, parts)
    return "\n".join(lines[i][0] for start, end in parts for i in range(start, end))


def _with_closing_lines(lines: list[tuple[str, int, bool, int]], parts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The parts, each reaching on to the last plain text in the box of its own last text, over links between.

    So a list of links in the article, and a short paragraph after it, stay; a footer in a box of its own does not.
    """
    last = {}
    for at, (text, weight, _, box) in enumerate(lines):
        if weight and not _RIGHTS.match(text):
            last[box] = at + 1
    out: list[tuple[int, int]] = []
    for start, end in parts:
        if out and start < out[-1][1]:
            start = out[-1][1]
        with_text = next((i for i in range(end - 1, start - 1, -1) if lines[i][1]), None)
        if with_text is not None:
            out.append((start, max(end, last.get(lines[with_text][3], end))))
    return out


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of `pages(page_id, url, html)`.

    The whole page is read. Null, empty and text-free pages have an empty text and 0 characters. Rows that
    repeat a page are each returned; other columns are ignored. Unclosed, misnested and truncated markup is
    read as browsers do in the common cases: a paragraph ends where the next block begins, and elements that
    are still open end with the page.
    """

    def texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [main_text(html) for html in frame.pop("html")]
            yield frame.assign(text=found, n_chars=[len(text) for text in found])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInPandas(
        texts, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
