"""Parse batches of pages into flat arrays of DOM nodes with the standard library's HTML parser."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# Cues for a node's semantic role, from its tag or a token in its class, id, role or itemprop.
CUE_TAGS = {
    "article": "article",
    "main": "main",
    "title": "h1",
    "prose": "p blockquote pre h2 h3 h4 h5 h6",
    "item": "li td th dt dd",
    "header": "header",
    "form": "form",
    "clutter": "nav footer aside menu dialog label fieldset",
}
CUE_TOKENS = {
    "article": "article post entry story",
    "main": "main content",
    "header": "header masthead head",
    "clutter": """
        nav navbar navigation menu topbar toolbar breadcrumb breadcrumbs pagination pager skip
        footer foot contentinfo copyright legal colophon sidebar aside side rail widget
        complementary related recommended trending ad ads advert adverts advertisement advertising
        sponsor sponsored promo banner cookie cookies consent gdpr notice alert popup modal dialog
        newsletter subscribe signup login search share sharing social comment comments reply
        replies respond discussion hidden
    """,
}
CUES = tuple(CUE_TAGS)

# HTML element categories.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_CONTENTLESS_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_NAMING_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop"))
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# The parser raises on numbers too long to convert, and some versions on unknown marked sections.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_MARKED_SECTION = re.compile(r"<!\[")
_OPEN_MARKUP = re.compile(r"<[A-Za-z/!?]")


def _build_cue_masks(table: dict[str, str]) -> dict[str, int]:
    return {
        name: 1 << CUES.index(cue)
        for cue, names in table.items()
        for name in names.split()
    }


_TAG_BITS = _build_cue_masks(CUE_TAGS)
_TOKEN_BITS = _build_cue_masks(CUE_TOKENS)


class Forest(NamedTuple):
    """DOM nodes of a batch of pages, stored in pre-order. A page's root is its own parent.

    Nodes are block elements, inline elements with a cue, and the text runs between them (leaves).
    ``cues`` is a bitmask over ``CUES``. ``texts`` is None except for leaves, and leaves with the
    same ``block`` id form one text block.
    """

    parent: np.ndarray
    depth: np.ndarray
    cues: np.ndarray
    block: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    texts: list[str | None]

    def levels(self) -> list[np.ndarray]:
        """Return node indices grouped by depth, starting with the roots."""
        order = np.argsort(self.depth, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.depth))[:-1])

    def is_leaf(self) -> np.ndarray:
        """Return a boolean mask of the text nodes."""
        return self.block >= 0

    def pages(self) -> np.ndarray:
        """Return the page index of each node."""
        return np.cumsum(self.depth == 0) - 1

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the rows of ``values`` over each node and its descendants."""
        totals = values.astype(np.float64)
        for nodes in self.levels()[:0:-1]:
            parents = self.parent[nodes]
            group_starts = np.flatnonzero(np.diff(parents, prepend=-1))
            totals[parents[group_starts]] += np.add.reduceat(
                totals[nodes], group_starts
            )
        return totals


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse one or more pages. Any string is accepted; unclosed tags are closed as in browsers."""
    nodes, texts = [], []
    for page in pages:
        builder = _ForestBuilder(nodes, texts)
        builder.feed(
            _MARKED_SECTION.sub("<!", _OVERSIZED_CHAR_REF.sub("&#xFFFD;", page))
        )
        builder.close()
    return Forest(*np.array(nodes).T.copy(), texts)


class _ForestBuilder(HTMLParser):
    """HTML parser that appends the nodes of one page to the given lists."""

    def __init__(self, nodes: list[tuple], texts: list[str | None]):
        super().__init__()
        self._nodes, self._texts = nodes, texts
        self._open = [("", len(nodes))]
        self._places: dict[str, list[int]] = {}
        self._unread: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars = 0
        self._block = len(nodes)
        self._after_break = False
        nodes.append((len(nodes), 0, 0, -1, 0, 0))
        texts.append(None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unread or tag in _SKIPPED_TAGS:
            if not self._unread or tag in self._unread:
                self._unread[tag] += 1
            return
        is_block = tag in _BLOCK_TAGS
        if is_block or tag == "br" and self._after_break:
            self._end_block()
        if tag == "br":
            self._run.append(" ")
            self._after_break = True
        if is_block:
            self._close(self._place("p"))
        if tag in _IMPLIED_END_TAGS:
            target, boundary = (
                max(map(self._place, tags)) for tags in _IMPLIED_END_TAGS[tag]
            )
            self._close(target if target > boundary else 0)
        if tag in _CONTENTLESS_TAGS:
            return
        node = self._open[-1][1]
        cues = _TAG_BITS.get(tag, 0) | _attribute_cues(attrs)
        if is_block or cues:
            self._end_run()
            node = self._add(cues, -1, None)
        self._places.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, node))

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unread:
            self._unread -= Counter([tag])
        elif (
            tag in _BLOCK_TAGS
            and self._place(tag)
            and self._unread.keys() & {"button", "select"}
        ):
            self._unread.clear()
            self._close(self._place(tag))
        elif not self._unread:
            if tag == "p":
                self._end_block()
            self._close(self._place(tag))

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._run.append(data)
            self._after_break &= data.isspace()
            if self._places.get("a"):
                self._link_chars += len(data.strip())

    def close(self) -> None:
        # If a page is truncated inside a tag or comment, the parser would emit that markup as text.
        if not _OPEN_MARKUP.match(self.rawdata):
            super().close()
        self._end_run()

    def _end_run(self) -> None:
        """Flush the text buffered since the last node into a leaf."""
        if self._run:
            text = "".join(self._run)
            if text.strip() or self._block < len(self._nodes) - 1:
                self._add(0, self._block, text)
            self._run, self._link_chars = [], 0

    def _end_block(self) -> None:
        self._end_run()
        self._block = len(self._nodes)

    def _add(self, cues: int, block: int, text: str | None) -> int:
        parent = self._open[-1][1]
        char_counts = (len(text.strip()), self._link_chars) if text else (0, 0)
        self._nodes.append(
            (parent, self._nodes[parent][1] + 1, cues, block, *char_counts)
        )
        self._texts.append(text)
        return len(self._nodes) - 1

    def _place(self, tag: str) -> int:
        """Return the stack index of the innermost open element with this tag, or 0 if none."""
        stack_indices = self._places.get(tag)
        return stack_indices[-1] if stack_indices else 0

    def _close(self, stack_index: int) -> None:
        while 0 < stack_index < len(self._open):
            tag, node = self._open[-1]
            if tag in _BLOCK_TAGS:
                self._end_block()
            elif node != self._open[-2][1]:
                self._end_run()
            self._open.pop()
            self._places[tag].pop()


def _attribute_cues(attributes: list[tuple[str, str | None]]) -> int:
    cues = 0
    for name, value in attributes:
        if name in _NAMING_ATTRIBUTES:
            for token in _TOKEN.findall(value or ""):
                cues |= _TOKEN_BITS.get(token.lower(), 0)
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value or ""):
            cues |= _TOKEN_BITS["hidden"]
    return cues
