"""Parse a web page into a flat list of text blocks, each with a few shallow features."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

FEATURES = (
    "n_words",
    "link_density",
    "in_article",
    "in_furniture",
    "is_headline",
    "is_prose",
    "in_body",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "page_has_article",
    "before_headline",
)

# HTML tags grouped by role. Non-inline tags mark block boundaries.
_INLINE_TAGS = set("""
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp
    small source span strike strong sub sup time tt u var wbr
""".split())
_VOID_TAGS = set("area base col embed hr input link meta param track".split())
_HIDDEN_TAGS = set(
    "script style title noscript template svg iframe object canvas select textarea".split()
)
_BOILERPLATE_TAGS = set("nav header footer aside menu dialog button label".split())
_PROSE_TAGS = set("p h2 h3 h4 h5 h6 li dt dd blockquote pre".split())
_CONTENT_TAGS = _PROSE_TAGS | set("h1 ul ol dl section figure".split())
_SIBLING_CLOSED_TAGS = set("li dt dd td th tr".split())

# Keywords in a class, id or role attribute that indicate boilerplate or article content.
_BOILERPLATE_NAME = re.compile(
    r"\b(?:nav\w*|menu\w*|breadcrumbs?|pagination|header|masthead|banner|footer|contentinfo|sidebar|aside|widget"
    r"|complementary|related|share|social|byline|notice|alert|cookies?|consent|popup|modal|dialog|newsletter|subscribe"
    r"|signup|login|search|ads?|advert\w*|sponsor\w*|promo\w*|comments?|replies|reply|discussion|copyright)\b"
)
_ARTICLE_NAME = re.compile(r"\b(?:article|main|content|post|entry|story)\b")
# Names like "has-sidebar" or "tag-social" are modifiers and do not describe the element's own role.
_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_MARKUP_START = re.compile(r"<[a-zA-Z/!?]")
_WORD_BOUNDARY = re.compile(r"[_\d]|(?<=[a-z])(?=[A-Z])")


class Block(NamedTuple):
    """A contiguous run of text between block-level tags."""

    text: str
    n_words: int
    link_density: float
    in_article: bool
    in_furniture: bool
    is_headline: bool
    is_prose: bool
    #: Whether the block is in the top-scoring container, scored by non-link words with a boost for the headline.
    in_body: bool = False


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks in order, with character references decoded and whitespace collapsed.

    Tolerates malformed HTML, including unclosed, unmatched and truncated tags.
    """
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    parser.close()
    blocks = parser.blocks
    headline_index = _find_headline_index(parser.blocks)

    def score_container(container: tuple[float, range]) -> float:
        weight, span = container
        return (
            3 * weight + 20
            if headline_index >= 0
            and (headline_index in span or headline_index + 1 in span)
            else weight
        )

    _, body_span = max(parser.containers, key=score_container)
    return [
        block._replace(in_body=index in body_span) for index, block in enumerate(blocks)
    ]


def compute_block_features(blocks: list[Block]) -> np.ndarray:
    """Build the ``FEATURES`` matrix for one page's blocks. Neighbour features are zero-padded at both ends."""
    has_article = any(block.in_article and not block.in_furniture for block in blocks)
    headline_index = _find_headline_index(blocks)
    padded_stats = [
        (0, 0.0),
        *((block.n_words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    rows = [
        (
            *block[1:],
            *padded_stats[index],
            *padded_stats[index + 2],
            has_article,
            index < headline_index,
        )
        for index, block in enumerate(blocks)
    ]
    return np.array(rows, float).reshape(-1, len(FEATURES))


def _find_headline_index(blocks: list[Block]) -> int:
    """Return the index of the first ``h1`` block that is neither boilerplate nor entirely link text, or -1."""
    is_headline = [
        block.is_headline and not block.in_furniture and block.link_density < 1
        for block in blocks
    ]
    return is_headline.index(True) if any(is_headline) else -1


class _Element(NamedTuple):
    tag: str
    in_article: bool = False
    in_furniture: bool = False
    in_form: bool = False
    is_unseen: bool = False


class _BlockParser(HTMLParser):
    """Single-pass parser that collects text blocks using a stack of open elements, without building a DOM tree."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        #: Word weight and block index range of each closed element that contains multiple blocks.
        self.containers: list[tuple[float, range]] = []
        self._open = [_Element("")]
        self._first_blocks = [0]
        self._weights = [0.0]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_linked_words = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag == "br":
            self.handle_data(" ")
        elif tag not in _INLINE_TAGS:
            if tag not in _HIDDEN_TAGS:
                self._end_block()
                current_tag = self._open[-1].tag
                if current_tag == "p" or (
                    current_tag == tag and tag in _SIBLING_CLOSED_TAGS
                ):
                    self.handle_endtag(current_tag)
            if tag not in _VOID_TAGS:
                self._open.append(
                    _create_child_element(self._open[-1], tag, dict(attrs))
                )
                self._first_blocks.append(len(self.blocks))
                self._weights.append(0.0)
                self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._n_open[tag]:
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self._close_element()
            # An unclosed link ends with its enclosing list item or boilerplate element.
            self._in_link &= (
                tag not in _SIBLING_CLOSED_TAGS and tag not in _BOILERPLATE_TAGS
            )

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            self._n_linked_words += len(data.split()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Drop a truncated tag or comment at the end of the input, as browsers do.
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        while self._open:
            self._close_element()

    def _close_element(self) -> str:
        """Pop an element and return its tag. Its weight is added to its parent: in full for content tags, else halved."""
        self._end_block()
        tag = self._open.pop().tag
        first_block = self._first_blocks.pop()
        weight = self._weights.pop()
        self._n_open[tag] -= 1
        if tag not in _CONTENT_TAGS and (
            len(self.blocks) - first_block > 1 or not self._open
        ):
            self.containers.append((weight, range(first_block, len(self.blocks))))
        if self._weights:
            self._weights[-1] += weight if tag in _CONTENT_TAGS else weight / 2
        return tag

    def _end_block(self) -> None:
        element = self._open[-1]
        if element.is_unseen or not self._parts:
            return
        if words := "".join(self._parts).split():
            self.blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    min(self._n_linked_words / len(words), 1.0),
                    element.in_article,
                    element.in_furniture or element.in_form,
                    element.tag == "h1",
                    element.tag in _PROSE_TAGS,
                )
            )
            self._weights[-1] += (
                0
                if self.blocks[-1].in_furniture
                else max(len(words) - self._n_linked_words, 0)
            )
        self._parts, self._n_linked_words = [], 0


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    names = ""
    if attributes and tag not in ("html", "body"):
        raw_names = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        names = _WORD_BOUNDARY.sub(" ", _MODIFIER.sub("", raw_names)).lower()
    is_marked_hidden = "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")
    in_boilerplate = tag != "main" and (
        parent.in_furniture
        or tag in _BOILERPLATE_TAGS
        or bool(_BOILERPLATE_NAME.search(names))
    )
    is_article = not in_boilerplate and (
        tag in ("article", "main") or bool(_ARTICLE_NAME.search(names))
    )
    # Some sites wrap the whole page in a form, so articles do not inherit the form flag.
    in_form = tag == "form" or (parent.in_form and not is_article)
    is_hidden = parent.is_unseen or tag in _HIDDEN_TAGS or is_marked_hidden
    return _Element(
        tag, parent.in_article or is_article, in_boilerplate, in_form, is_hidden
    )
