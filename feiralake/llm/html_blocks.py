"""Parse the visible text of an HTML page into blocks, each linked to its element in the DOM."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element.

    `names` holds its class, id and role attributes. `chars` is the length of its non-link text.
    """

    tag: str
    names: str
    parent: "Element | None"
    depth: int
    chars: int = 0


@dataclass(slots=True)
class Block:
    """Text between block-level tags, with its link density (fraction of characters in links)."""

    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the text blocks and block-level elements in document order, root element first."""
    parser = _BlockParser()
    # The newline flushes trailing text. An unterminated tag is dropped, as in browsers; calling
    # close() instead would rescan it from every `<` it contains.
    parser.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html) + "\n")
    parser.end_block()
    for element in reversed(parser.elements[1:]):
        element.parent.chars += element.chars
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("", "", None, 0)
        self.blocks, self.elements = [], [root]
        # Stack of open tags: (tag name, block-level element, is_skipped, in_link).
        self._open = [("", root, False, False)]
        self._open_tags = Counter()
        self._parts, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._open[-1][2]:
            self.end_block()
            while (
                open_tag := self._open[-1][1].tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a" and self._open[-1][0] == "a":
            self.handle_endtag(tag)
        if tag in VOID_TAGS:
            return
        _, element, is_skipped, in_link = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_skipped = (
            is_skipped
            or tag in SKIPPED_TAGS
            or bool(attributes)
            and _is_hidden(tag, attributes)
        )
        if tag in BLOCK_TAGS and not is_skipped:
            names = " ".join(
                attributes[name]
                for name in ("class", "id", "role")
                if name in attributes
            )
            element = Element(tag, names, element, element.depth + 1)
            self.elements.append(element)
        self._open.append(
            (tag, element, is_skipped, in_link or tag == "a" and "href" in attributes)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag, _, is_skipped, _ = self._open[-1]
            if closed_tag in BLOCK_TAGS and not is_skipped:
                self.end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        _, _, is_skipped, in_link = self._open[-1]
        if not is_skipped:
            self._parts.append(data)
            if in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![` as a bogus comment, as browsers do. Older Python versions raise an error."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1][1]
            element.chars += len(text) - self._link_chars
            self.blocks.append(Block(text, self._link_chars / len(text), element))
        self._parts, self._link_chars = [], 0


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden by its attributes.

    `html` and `body` are exempt, since pages hide them only until their scripts have run.
    """
    return tag not in ("html", "body") and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
