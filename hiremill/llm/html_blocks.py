"""Split an HTML page into blocks of visible text, each classified by its markup."""

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Block roles: body text, top-level heading, mostly link text, or boilerplate according to the markup.
TEXT, HEADLINE, LINK, FURNITURE = range(4)

# Once a path reaches this length, deeper containers reuse their ancestor's path, which keeps paths short.
_MAX_PATH_CHARS = 512

# Block-level elements, void elements (no end tag), and elements whose content is not body text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)

# Elements that group paragraphs, and elements that are implicitly closed by the listed start tags.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Tags, ARIA roles, and class or id keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply search share sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A block of visible text. `markup` lists the tags since the previous block, and `path` the enclosing containers.

    Each path segment has the form `tag.class#number/`, so containers with the same tag and class differ only
    after the `#`.
    """

    markup: str
    text: str
    path: str
    role: int


class _Element(NamedTuple):
    """An open element and its inherited state. `furniture` is the ID of the nearest boilerplate element, or 0."""

    tag: str = ""
    block_tag: str = ""
    path: str = "/"
    in_content: bool = False
    furniture: int = 0
    hidden: bool = False
    linked: bool = False


def parse_blocks(html: str | None) -> list[Block]:
    """Return the page's blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html or "")
    return parser.finish()


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._open = [_Element()]
        self._open_tags = Counter()
        self._elements = 0
        self._markup: list[str] = []
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._blocks: list[tuple[Block, int]] = []
        self._wrappers, self._around_headline = {0}, set()

    def finish(self) -> list[Block]:
        """Finish parsing and return the blocks.

        An element containing both a headline and most of the text is a layout wrapper rather than boilerplate,
        even if it has a name like "has-sidebar".
        """
        self.close()
        self._end_block()
        text_sizes: Counter[int] = Counter()
        for block, boilerplate_id in self._blocks:
            text_sizes[boilerplate_id] += len(block.text) * (block.role == TEXT)
        content_size = sum(text_sizes[elem_id] for elem_id in self._wrappers)
        wrappers = self._wrappers | {
            elem_id
            for elem_id in self._around_headline
            if text_sizes[elem_id] > content_size
        }
        return [
            block if elem_id in wrappers else block._replace(role=FURNITURE)
            for block, elem_id in self._blocks
        ]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
                self._close(self._open[-1].block_tag)
        self._markup.append(f"<{tag}>")
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._markup.append(f"</{tag}>")
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append(data)
            self._linked_chars += len(data.strip()) * self._open[-1].linked

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do. The base class fails on unrecognised sections."""
        return self.parse_bogus_comment(start, report)

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        _, block_tag, path, in_content, boilerplate_id, hidden, linked = self._open[-1]
        hidden = hidden or tag in _HIDDEN_TAGS or "hidden" in attributes
        if tag not in _BLOCK_TAGS:
            return _Element(
                tag,
                block_tag,
                path,
                in_content,
                boilerplate_id,
                hidden,
                linked or "href" in attributes,
            )

        self._elements += 1
        is_main = tag == "main" or attributes.get("role") == "main"
        if is_main or (tag == "h1" and in_content):
            # Ancestors of the main content are layout wrappers, and a headline is content even inside its own header.
            self._wrappers.update(
                ancestor.furniture for ancestor in self._open if not ancestor.in_content
            )
            boilerplate_id = 0
        elif tag in _BOILERPLATE_TAGS or (
            attributes
            and tag not in ("html", "body")
            and _has_boilerplate_keyword(attributes)
        ):
            boilerplate_id = self._elements
        if tag == "h1":
            self._around_headline.update(ancestor.furniture for ancestor in self._open)
        if tag in _CONTAINER_TAGS and len(path) < _MAX_PATH_CHARS:
            path += f"{tag}.{zlib.crc32((attributes.get('class') or '').encode()) % 4096:x}#{self._elements}/"
        return _Element(
            tag,
            tag,
            path,
            in_content or is_main or tag == "article",
            boilerplate_id,
            hidden,
            linked,
        )

    def _close(self, tag: str) -> None:
        while True:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _end_block(self) -> None:
        if not self._pieces:
            return
        element = self._open[-1]
        text = " ".join("".join(self._pieces).split())
        if text:
            is_link = 2 * self._linked_chars > len(text)
            role = HEADLINE if element.block_tag == "h1" else LINK if is_link else TEXT
            self._blocks.append(
                (
                    Block(" ".join(self._markup), text, element.path, role),
                    element.furniture,
                )
            )
            self._markup = []
        self._pieces, self._linked_chars = [], 0


def _has_boilerplate_keyword(attributes: dict[str, str | None]) -> bool:
    attr_values = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    return any(
        word.lower() in _BOILERPLATE_KEYWORDS
        for word in _NAME_WORD_PATTERN.findall(attr_values)
    )
