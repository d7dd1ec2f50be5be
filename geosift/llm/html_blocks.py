"""Text blocks of a web page, with what the markup and the text say about each."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

#: Elements whose content is never text of the page.
_HIDDEN = "script|style|title|noscript|template|textarea|select|button|svg|iframe|object"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that begin and end a block; all others stand inside one.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end an open element of the same group, as their end tag may be left out.
SELF_CLOSING = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}

#: Elements, and words in class, id and role, that mark what surrounds an article.
AROUND_TAGS = frozenset("nav footer aside form header dialog menu".split())
AROUND_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies dialog disqus footer form gdpr header login menu modal nav navbar navigation newsletter notice notification pager pagination "
    "popup promo promoted recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Marks that inside an article belong to its own heading.
HEADING_MARKS = frozenset(("header", "banner"))
ARTICLE_TAGS = frozenset(("article", "main"))


@dataclass
class Block:
    """A run of text between block boundaries.

    `marked` is 1 inside an article, -2 inside something that surrounds one, -1 if only a part of
    a name says so ("with-sidebar" is often a wrapper of the article), 0 if the markup does not
    say; the innermost mark counts. `parent` numbers the element that holds the
    block's own element."""

    text: str
    marked: int
    parent: int
    tag: str
    link_chars: int


def _mark(tag: str, attributes: str, outer: int) -> int:
    mark = 1 if tag in ARTICLE_TAGS else outer
    if tag in ("body", "html"):
        return mark
    telling = AROUND_WORDS | AROUND_TAGS
    if mark == 1:
        telling -= HEADING_MARKS
    if tag in AROUND_TAGS & telling:
        return -2
    for found in _NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").split():
            words = {w.lower() for w in _NAME_WORD.findall(name)}
            if words & telling:
                mark = min(mark, -1 if words - telling else -2)
    return mark


def blocks(page: str) -> list[Block]:
    """The blocks of a page in order, without empty ones.

    Character references are decoded and white space is one space. Missing end tags and stray
    ones are put up with; what is not a tag is text."""
    out: list[Block] = []
    stack: list[tuple[str, int, int]] = [("html", 0, 0)]  # tag, number, mark
    parts: list[str] = []
    links = link_chars = number = at = 0

    def innermost() -> int:
        """Place of the innermost open element that is not inline."""
        return next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in BLOCKS)

    def flush() -> None:
        nonlocal link_chars
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            holder = innermost()
            out.append(Block(text, stack[-1][2], stack[max(holder - 1, 0)][1], stack[holder][0], min(link_chars, len(text))))
        parts.clear()
        link_chars = 0

    def close(tags: tuple[str, ...]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                del stack[i:]
                return
            if stack[i][0] in ("table", "ul", "ol", "dl") and tags[0] in SELF_CLOSING:
                return

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text = page[at : token.start()]
            parts.append(text)
            if links:
                link_chars += len(text)
        at = token.end()
        if token[3] is None:
            continue
        tag = token[3].lower()
        if tag == "a":
            links = 0 if token[2] else 1
        elif tag in BLOCKS:
            flush()
        elif tag == "br":
            parts.append(" ")
        if token[2]:
            close((tag,))
            continue
        if tag in BLOCKS and stack[innermost()][0] == "p":  # a paragraph holds no other block
            close(("p",))
        if tag in SELF_CLOSING:
            close(SELF_CLOSING[tag])
        if tag not in VOID:
            number += 1
            stack.append((tag, number, _mark(tag, token[4], stack[-1][2])))
    parts.append(page[at:])
    flush()
    return out
