"""A page's block elements as a tree, with the figures that tell an article from its surroundings."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|aria-label|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_MARKED = re.compile(r"[.,;:!?]")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
HIDDEN = frozenset("head template svg select button noscript canvas audio video object datalist dialog".split()) | RAW
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark output q ruby rb rp rt s samp small"
    " span strike strong sub sup time tt u var"
    " math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace"
    " msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics annotation annotation-xml".split()
)
#: Hidden elements that take no room in a line, so the words around them may join.
_NO_ROOM = frozenset("head template script style noscript".split())
_NOT_IN_P = frozenset(
    "address article aside blockquote center details dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr main menu nav ol p pre search section table ul".split()
)
#: An opening tag ends an open element of these kinds, unless one of the walls stands between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table", "tbody", "thead", "tfoot"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tbody", "thead", "tfoot"}, {"table"}), "tfoot": ({"tbody", "thead"}, {"table"}), "body": ({"head"}, set()),
} | {tag: ({"p"}, {"td", "th", "li", "table", "button", "object", "noscript", "template"} | (_NOT_IN_P - {"p"})) for tag in _NOT_IN_P}

#: Kinds of element names, by what they usually hold.
TAG_KINDS = [frozenset(x.split()) for x in (
    "p", "h1", "h2 h3 h4 h5 h6 hgroup", "li dt dd", "ul ol dl dir", "table tbody thead tfoot tr td th caption", "div section",
    "article main", "nav menu", "header", "footer address", "aside", "form fieldset legend search", "figure figcaption", "blockquote pre",
)]
#: Words in class, id and role that hint at what an element holds.
HINTS = [frozenset(x.split()) for x in (
    "comment comments commentlist disqus reply replies respond discussion reader readers reactions feedback reviews",
    "nav navigation navbar menu submenu breadcrumb breadcrumbs tabs toc pagination pager skip links",
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion adslot adsense outbrain taboola commercial",
    "cookie cookies consent gdpr notice notices alert popup modal overlay toast banner privacy warning announcement",
    "newsletter subscribe subscription signup paywall login register search form contact contactform",
    "share sharing social follow twitter facebook",
    "related recommended recommendations trending popular latest readmore recirculation",
    "sidebar side aside widget widgets rail secondary complementary",
    "footer foot copyright legal colophon bottom contentinfo",
    "header head masthead top topbar logo branding sitename",
    "article content post entry story body main text prose markdown",
    "byline author meta date dateline tags category categories timestamp",
)]
_TAG_KIND = {tag: k for k, tags in enumerate(TAG_KINDS) for tag in tags}
_HINT = {word: 1 << k for k, words in enumerate(HINTS) for word in words}
_OUTER = {"article": 0, "main": 0, "nav": 1, "menu": 1, "header": 2, "footer": 3, "aside": 4, "form": 5}
FEATURES = 18 + len(TAG_KINDS) + 2 * len(HINTS) + 6


@dataclass(slots=True)
class Page:
    """Elements in page order and texts with the element they belong to.

    ``figures`` holds for each element: parent, depth, kind, hints, hints above,
    elements above, own characters, characters in links, sentence marks, blocks.
    """

    tags: list[str] = field(default_factory=list)
    figures: list[list[int]] = field(default_factory=list)
    marks: list[str | None] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parsed(source: str) -> Page:
    """The page's block elements; tags left open are closed as browsers do.

    Hidden elements don't end the block that they stand in.
    """
    page = Page(["#page"], [[-1, 0, -1, 0, 0, 0, 0, 0, 0, 0]], [None])
    tags, figures = page.tags, page.figures
    stack: list[tuple[str, int]] = [("#page", 0)]  # open elements, inline ones with the block they stand in
    depths: dict[str, list[int]] = {}  # where in the stack each kind of element is open
    outer_depths = [0]  # the same for all elements that aren't inline
    words: list[str] = []
    links = hidden = at = linked = 0

    def finish() -> None:
        nonlocal linked
        if hidden:
            return
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            own = figures[stack[-1][1]]
            own[6] += len(text)
            own[7] += min(linked, len(text))
            own[8] += len(_MARKED.findall(text))
            own[9] += 1
            page.blocks.append((stack[-1][1], text))
        linked = 0

    def close(depth: int) -> None:
        nonlocal links, hidden
        while len(stack) > depth:
            if stack[-1][0] not in INLINE:
                finish()
            tag, _ = stack.pop()
            depths[tag].pop()
            if tag not in INLINE:
                outer_depths.pop()
            links -= tag == "a"
            hidden -= tag in HIDDEN

    def opened(tag: str, element: int) -> None:
        depths.setdefault(tag, []).append(len(stack))
        if tag not in INLINE:
            outer_depths.append(len(stack))
        stack.append((tag, element))

    def innermost(kinds) -> int:
        return max((depths[kind][-1] for kind in kinds if depths.get(kind)), default=0)

    # No tag ends after the last ">", so what follows is never searched for one.
    for match in _TAG.finditer(source, 0, source.rfind(">") + 1):
        if match.start() < at:
            continue
        if not hidden and match.start() > at:
            text = html.unescape(source[at : match.start()])
            words.append(text)
            linked += len(text) if links else 0
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            if source.startswith("<!--", match.start()) and not source.endswith("-->", match.start(), at):
                at = len(source)  # a comment that never ends
            continue
        if match[1] or match[4]:
            depth = innermost([tag])
            if depth and (tag not in INLINE or depth > outer_depths[-1]):
                close(depth)
            continue
        if tag in VOID:
            if tag != "wbr":
                words.append(" ")
            if tag == "hr":
                finish()
            continue
        if tag in ENDS:
            ends, walls = ENDS[tag]
            depth = innermost(ends)
            if depth and depth > innermost(walls):
                close(depth)
        if tag in INLINE:
            links += tag == "a"
            opened(tag, stack[-1][1])
            continue
        if tag not in HIDDEN:
            finish()
        elif tag not in _NO_ROOM:
            words.append(" ")
        parent = stack[-1][1]
        above, hints, mark = figures[parent], 0, None
        attributes = match[3] or match[6]
        if attributes and not attributes.isspace():
            for name, *values in _ATTRIBUTE.findall(attributes):
                value = "".join(values)
                if name.lower() == "data-main":
                    mark = value
                else:
                    for word in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower()):
                        hints |= _HINT.get(word, 0)
        outer = above[5] | (1 << _OUTER[tags[parent]] if tags[parent] in _OUTER else 0)
        figures.append([parent, above[1] + 1, _TAG_KIND.get(tag, -1), hints, above[3] | above[4], outer, 0, 0, 0, 0])
        tags.append(tag)
        page.marks.append(mark if mark is not None else page.marks[parent])
        opened(tag, len(tags) - 1)
        if tag in HIDDEN:
            hidden += 1
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\b", re.I).search(source, at)
                at = end.start() if end else len(source)
    if not hidden and at < len(source):
        words.append(html.unescape(source[at:].partition("<!--")[0]))
    close(1)
    finish()
    return page


def _bits(values: np.ndarray, count: int) -> np.ndarray:
    return (values[:, None] >> np.arange(count)) & 1


def node_features(page: Page) -> np.ndarray:
    """A row of ``FEATURES`` numbers for each element."""
    own = np.array(page.figures, np.int64)
    n, parent = len(own), own[:, 0]
    whole = own[:, 6:10].tolist()
    size = [1] * n
    for k in range(n - 1, 0, -1):
        up, part = whole[parent[k]], whole[k]
        for j in range(4):
            up[j] += part[j]
        size[parent[k]] += size[k]
    total, size = np.array(whole, float), np.array(size, float)
    chars, above = total[:, 0], np.maximum(parent, 0)
    before = np.cumsum(own[:, 6]) - own[:, 6]
    children = np.bincount(above[1:], minlength=n) if n > 1 else np.zeros(n)
    # Siblings follow each other when sorted by parent; the sort keeps page order.
    order = np.argsort(parent, kind="stable")
    previous, following = np.zeros(n), np.zeros(n)
    same = parent[order][1:] == parent[order][:-1]
    previous[order[1:]] = np.where(same, chars[order[:-1]], 0)
    following[order[:-1]] = np.where(same, chars[order[1:]], 0)
    alike = np.unique(parent * 64 + own[:, 2], return_inverse=True, return_counts=True)
    page_chars = max(1.0, chars[0])
    columns = [
        own[:, 1], np.log1p(chars), chars / page_chars, total[:, 1] / np.maximum(1, chars), np.log1p(own[:, 6]),
        np.log1p(chars / size), np.log1p(children), before / page_chars, (before + chars) / page_chars,
        total[:, 2] / np.maximum(1, chars), np.log1p(chars / np.maximum(1, total[:, 3])), np.log1p(children[above]),
        chars / np.maximum(1, chars[above]), np.log1p(previous), np.log1p(following),
        alike[2][alike[1].ravel()] / np.maximum(1, children[above]), np.log1p(total[:, 3]), np.log1p(size),
    ]
    kinds = own[:, 2][:, None] == np.arange(len(TAG_KINDS))
    return np.column_stack([
        *columns, kinds, _bits(own[:, 3], len(HINTS)), _bits(own[:, 4], len(HINTS)), _bits(own[:, 5], 6)
    ]).astype(np.float32)
