"""Parse HTML into a tree of block elements and their text, using the standard library's lenient parser."""

import re
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Elements whose content is never rendered as text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTROL_TAGS = frozenset({"button", "input", "select", "textarea"})
# Maps a start tag to the open elements it implicitly closes, in addition to `p`.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords found in tag names, ids, classes and roles, grouped by the type of page region they indicate.
CUES = {
    "content": "article main content post entry story text prose",
    "header": "header head masthead topbar top logo brand",
    "menu": "nav navigation navbar menu menus breadcrumb breadcrumbs crumbs pagination pager links",
    "footer": "footer foot contentinfo copyright legal bottom colophon",
    "side": (
        "aside sidebar side complementary rail widget related recommended popular trending teaser share social tags"
    ),
    "notice": "notice cookie cookies consent gdpr alert modal popup dialog newsletter subscribe signup disclaimer",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle adslot sponsor sponsored promo banner",
    "form": "form fieldset label search login",
    "comment": "comment comments commentlist reply replies respond responses discussion thread feedback reader",
}
_CUE_BITS = {
    word: 1 << bit for bit, words in enumerate(CUES.values()) for word in words.split()
}
_NAMING_ATTRIBUTES = frozenset({"id", "class", "role", "itemprop", "aria-label"})
_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Auto-generated names such as `c3ad9f` match keywords only by coincidence.
_GENERATED_NAME = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python raises when parsing integers with thousands of digits. Eight significant digits already exceed Unicode's range.
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))", re.DOTALL)
_MARKUP_START = re.compile("<[A-Za-z/!?]")


class Node(NamedTuple):
    """A block element containing text, or a text run between block elements (with an empty `tag`).

    Only leaves have `text`. Nodes are listed in document order, after their `parent`; the root is its own parent.
    """

    parent: int
    depth: int
    tag: str
    classes: str
    cues: int
    text: str = ""
    link_chars: int = 0
    inline_tags: int = 0
    controls: int = 0


@lru_cache(maxsize=1 << 14)
def _cue_bitmask(names: str) -> int:
    return sum(
        {
            _CUE_BITS.get(token.lower(), 0)
            for token in _TOKEN.findall(_GENERATED_NAME.sub("", names))
        }
    )


class _OpenElement:
    """An entry on the stack of open elements. Its `node` is created lazily, once it contains text."""

    __slots__ = ("tag", "classes", "cues", "unshown", "node")

    def __init__(
        self, tag: str, classes: str = "", cues: int = 0, is_hidden: bool = False
    ) -> None:
        self.tag = tag
        self.classes = classes
        self.cues = cues
        self.unshown = is_hidden
        self.node = None


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(0, 0, "body", "", 0)]
        self._open = [_OpenElement("")]
        self._open[0].node = 0
        self._open_counts: dict[str, int] = {}
        self._link_depth = 0
        self._start_run()

    def _start_run(self) -> None:
        self._pieces: list[str] = []
        self._link_chars = self._inline_tags = self._controls = self._lead_cues = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names = tag
        classes = ""
        is_hidden = tag in _IGNORED_TAGS
        for name, value in attrs:
            if name in _NAMING_ATTRIBUTES and value:
                names = f"{names} {value}"
                classes = value if name == "class" else classes
            elif name == "hidden" or (
                name == "style" and _HIDDEN_STYLE.search(value or "")
            ):
                is_hidden = tag not in _VOID_TAGS and tag not in ("html", "body")
        self._controls += tag in _CONTROL_TAGS

        if tag in BLOCK_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._end_element()
            self._end_run()
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_run()
        elif tag == "br":
            self.handle_data(" ")
            self._after_break = True
        elif not is_hidden:
            self._inline_tags += 1
            self._lead_cues |= (
                0 if self._pieces or tag in _VOID_TAGS else _cue_bitmask(names)
            )
            self._link_depth = (
                len(self._open)
                if tag == "a" and "href" in dict(attrs)
                else self._link_depth
            )
        # Track an inline element only if it is hidden, or if its end tag could be mistaken for a hidden element's.
        if is_hidden or tag in BLOCK_TAGS or self._open_counts.get(tag):
            self._open.append(
                _OpenElement(
                    tag,
                    classes,
                    _cue_bitmask(names),
                    is_hidden or self._open[-1].unshown,
                )
            )
            self._open_counts[tag] = self._open_counts.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_counts.get(tag):
            while self._end_element() != tag:
                pass
        elif tag == "a":
            self._link_depth = 0
        elif tag == "p":
            self._end_run()

    def handle_data(self, data: str) -> None:
        is_blank = data.isspace()
        if not self._open[-1].unshown and (self._pieces or not is_blank):
            self._pieces.append(data)
            self._link_chars += len(data) if self._link_depth else 0
            self._after_break &= is_blank

    def parse_comment(self, start: int, report: bool = True) -> int:
        """Find the end of a comment as browsers do. An unterminated comment runs to the end of the input."""
        return _COMMENT.match(self.rawdata, start).end()

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base implementation raises on most such sections."""
        return self.parse_bogus_comment(start, report)

    def _end_element(self) -> str:
        self._end_run(is_last=True)
        element = self._open.pop()
        self._open_counts[element.tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return element.tag

    def _end_run(self, is_last: bool = False) -> None:
        """Flush buffered text to a leaf node. If it is the element's only content, the element becomes the leaf."""
        element = self._open[-1]
        if element.unshown:
            return
        if self._pieces:
            is_only_run = is_last and element.node is None
            depth = len(self._open) - is_only_run
            leaf = element if is_only_run else _OpenElement("")
            text = " ".join("".join(self._pieces).split())
            # Apply an inline element's cues only if it wraps most of the text.
            cues = leaf.cues | (
                self._lead_cues if 2 * len(self._pieces[0]) > len(text) else 0
            )
            counts = min(self._link_chars, len(text)), self._inline_tags, self._controls
            self.nodes.append(
                Node(
                    self._node_at(depth - 1),
                    depth,
                    leaf.tag,
                    leaf.classes,
                    cues,
                    text,
                    *counts,
                )
            )
        self._start_run()

    def _node_at(self, depth: int) -> int:
        existing_depth = depth
        while self._open[existing_depth].node is None:
            existing_depth -= 1
        for level in range(existing_depth + 1, depth + 1):
            element = self._open[level]
            element.node = len(self.nodes)
            self.nodes.append(
                Node(
                    self._open[level - 1].node,
                    level,
                    element.tag,
                    element.classes,
                    element.cues,
                )
            )
        return self._open[depth].node

    def close(self) -> None:
        """Finish parsing, dropping any unterminated tag as browsers do.

        The base implementation would emit the tag as text and rescan it from every `<`.
        """
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        while len(self._open) > 1:
            self._end_element()
        self._end_run()


def parse(html: str) -> list[Node]:
    """Parse a page into a list of nodes, starting with the root.

    Character references are decoded and whitespace within a block is collapsed. A single `<br>` counts as
    whitespace, and two in a row end the block. Unclosed and unmatched tags are tolerated.
    """
    builder = _TreeBuilder()
    builder.feed(_LONG_REFERENCE.sub(r"&#\1", html))
    builder.close()
    return builder.nodes
