"""Parse HTML into text blocks and their enclosing elements. Accepts any input, including malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

# HTML tags grouped by their role in text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset(
    """address article body caption center details div fieldset main section summary
    table tbody td tfoot th thead tr""".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_TEXTLESS_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.I)
    for tag in "iframe noscript script style textarea title".split()
}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "p": HEADINGS}

# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright discussion footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)
_CONTENT_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*+")


@dataclass(slots=True)
class Element:
    """A block-level element. Elements with the same tags and classes from the root down have the same `path`."""

    parent: int
    tag: str
    path: int
    is_furniture: bool = False
    in_article: bool = False


@dataclass(slots=True)
class Block:
    """Unescaped, whitespace-normalized text between two block-level tags, with its count of link characters."""

    element: int
    text: str
    link_chars: int


@dataclass
class Page:
    """A parsed page's elements and text blocks in document order. Parents precede their children."""

    elements: list[Element] = field(default_factory=lambda: [Element(0, "html", 0)])
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse a page's visible text into blocks. Missing end tags are inferred and unmatched ones are ignored."""
    parser, pos = _PageParser(), 0
    while tag_match := _TAG.search(html, pos):
        parser.text(html[pos : tag_match.start()])
        (is_end_tag, name, attributes), pos = tag_match.groups(), tag_match.end()
        tag = name and name.lower()
        if is_end_tag:
            parser.end(tag)
        elif tag in _RAW_TEXT_ENDS and not attributes.endswith("/"):
            pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
        elif tag:
            parser.start(tag, attributes)
    parser.text(html[pos:])
    parser.finish_block()
    return parser.page


@lru_cache(maxsize=1024)
def _read_attributes(attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's classes with digits removed, its boilerplate keywords, and whether it is hidden."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    tokens = re.findall(
        "[a-z]+",
        " ".join(
            name for name in names if not name.startswith(_CONTENT_CLASS_PREFIXES)
        ),
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        re.sub(r"\d+", "", values.get("class", "")),
        _BOILERPLATE_KEYWORDS.intersection(tokens),
        is_hidden,
    )


class _PageParser:
    def __init__(self) -> None:
        self.page = Page()
        self._open = [0]
        self._open_tags = Counter()
        self._paths = {}
        self._pieces = []
        self._link_chars = 0
        self._after_break = False
        # Nesting depth of the open link, and a (tag, depth) stack of open elements whose text is suppressed.
        self._link_depth, self._muted = 0, []

    def text(self, fragment: str) -> None:
        if fragment and not self._muted:
            # Truncate numeric references to avoid Python's int parsing limit. Eight digits already exceed Unicode's range.
            fragment = (
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", fragment))
                if "&" in fragment
                else fragment
            )
            self._pieces.append(fragment)
            self._link_chars += len(fragment.strip()) if self._link_depth else 0
            self._after_break &= fragment.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, *_read_attributes(attributes))
        elif tag == "hr" or (tag == "br" and self._after_break):
            self.finish_block()
        elif tag == "br":
            self.text(" ")
            self._after_break = True
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
        elif tag not in _VOID_TAGS and tag != "html" and not attributes.endswith("/"):
            _, boilerplate_words, is_hidden = _read_attributes(attributes)
            if (
                boilerplate_words
                or is_hidden
                or tag in _TEXTLESS_TAGS
                or (self._muted and self._muted[-1][0] == tag)
            ):
                self._muted.append((tag, len(self._open)))

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            if self._open_tags[tag]:
                self.finish_block()
                while self._close() != tag:
                    pass
        elif tag == "a":
            self._link_depth = 0
        elif self._muted and self._muted[-1][0] == tag:
            self._muted.pop()

    def finish_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.page.blocks.append(
                Block(self._open[-1], text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _start_block(
        self, tag: str, classes: str, boilerplate_words: frozenset[str], is_hidden: bool
    ) -> None:
        self.finish_block()
        elements = self.page.elements
        while (
            current_tag := elements[self._open[-1]].tag
        ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        parent = elements[self._open[-1]]
        path_id = self._paths.setdefault(
            (parent.path, tag, classes), len(self._paths) + 1
        )
        hints = (
            boilerplate_words | {tag} if tag in _BOILERPLATE_TAGS else boilerplate_words
        )
        # A header inside an article contains the headline, so "header" does not indicate boilerplate there.
        is_boilerplate = bool(hints - {"header"} if parent.in_article else hints)
        elements.append(
            Element(
                self._open[-1],
                tag,
                path_id,
                is_boilerplate,
                parent.in_article or tag == "article",
            )
        )
        self._open.append(len(elements) - 1)
        self._open_tags[tag] += 1
        if is_hidden:
            self._muted.append((tag, len(self._open)))

    def _close(self) -> str:
        tag = self.page.elements[self._open.pop()].tag
        self._open_tags[tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        while self._muted and self._muted[-1][1] > len(self._open):
            self._muted.pop()
        return tag
