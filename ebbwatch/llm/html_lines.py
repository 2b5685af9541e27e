"""Convert the standard library's HTML parser events into text lines with tag counts."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by structural role.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd dt figcaption li p pre summary td th".split()
)
CONTAINERS = frozenset("article body center div form html main section td".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_GROUPING_TAGS = frozenset(
    "details dl fieldset figure hgroup hr ol table tbody tfoot thead tr ul".split()
)
_BLOCKS = TEXT_BLOCKS | CONTAINERS | BOILERPLATE_TAGS | _GROUPING_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCKS}

# Keywords in a class, id or role attribute that identify an element as an advert, or as boilerplate in general.
_ADVERT_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts sponsor sponsored".split()
)
_BOILERPLATE_NAMES = _ADVERT_NAMES | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog
    discussion footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related replies reply search share sharing sidebar signup social subscribe toolbar topbar
    widget""".split()
)
# CSS classes that describe an element's topic or neighbouring elements rather than its own role.
_MODIFIER_CLASS_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S+")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, repr=False, slots=True)
class Block:
    """A block-level element spanning the lines from ``first`` (inclusive) to ``stop`` (exclusive)."""

    tag: str
    classes: str
    parent: "Block | None"
    furniture: bool
    first: int
    stop: int = 0


@dataclass(slots=True)
class Line:
    """Text between two block boundaries. ``prose`` is its character count excluding links and inline boilerplate."""

    text: str
    prose: int
    tags: int
    block: Block


@dataclass(slots=True)
class _OpenElement:
    tag: str
    block: Block
    unseen: bool
    linked: bool


class LineParser(HTMLParser):
    """Collects ``lines`` and ``blocks`` in document order, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("html", "", None, False, 0)]
        self._open = [_OpenElement("", self.blocks[0], False, False)]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._tags = self._linked = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            while (
                tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block.tag, ())
                and not self._inside_unseen_element()
            ):
                self._close(self._open[-1].block.tag)
            self._end_line()
        elif tag == "br":
            self._line_break()
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(self._opened(tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        depths = self._depths.get(tag)
        if depths and (
            tag in _BLOCKS
            or tag in _IGNORED_TAGS
            or self._open[depths[-1]].block is self._open[-1].block
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) if element.linked else 0
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. Some Python versions raise on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        self._end_line()
        self.blocks[0].stop = len(self.lines)

    def _opened(self, tag: str, attributes: dict[str, str | None]) -> _OpenElement:
        parent = self._open[-1]
        is_boilerplate = tag in BOILERPLATE_TAGS
        is_hidden = tag in _IGNORED_TAGS
        if attributes and tag not in ("html", "body", "main"):
            attribute_text = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            keywords = {
                word.lower()
                for word in _NAME_PARTS.findall(
                    _MODIFIER_CLASS_NAME.sub("", attribute_text)
                )
            }
            is_boilerplate |= tag not in HEADINGS and not _BOILERPLATE_NAMES.isdisjoint(
                keywords
            )
            is_hidden |= tag in ("a", "ins", "span") and not _ADVERT_NAMES.isdisjoint(
                keywords
            )
            is_hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE.search(attributes.get("style") or "")
            )
        if tag not in _BLOCKS:
            is_non_prose = (
                parent.linked or is_boilerplate or tag == "a" and "href" in attributes
            )
            return _OpenElement(
                tag, parent.block, parent.unseen or is_hidden, is_non_prose
            )
        self.blocks.append(
            Block(
                tag,
                attributes.get("class") or "",
                parent.block,
                is_boilerplate,
                len(self.lines),
            )
        )
        return _OpenElement(
            tag, self.blocks[-1], parent.unseen or is_hidden, parent.linked
        )

    def _inside_unseen_element(self) -> bool:
        return self._open[-1].unseen and any(
            self._depths.get(tag) for tag in _IGNORED_TAGS
        )

    def _close(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        while len(self._open) > depth:
            if self._open[-1].tag in _BLOCKS:
                self._end_line()
                self._open[-1].block.stop = len(self.lines)
            self._depths[self._open.pop().tag].pop()

    def _line_break(self) -> None:
        """Treat a single ``br`` as whitespace and two consecutive ones as a block boundary."""
        if self._after_break:
            self._end_line()
        self._pieces.append(" ")
        self._after_break = True

    def _end_line(self) -> None:
        if not self._pieces or self._open[-1].unseen:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(
                    text,
                    max(len(text) - self._linked, 0),
                    self._tags,
                    self._open[-1].block,
                )
            )
            self._tags = 0
        self._pieces, self._linked = [], 0
