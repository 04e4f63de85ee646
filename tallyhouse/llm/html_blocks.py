"""Parse a web page into blocks of visible text and compute shallow features for each block."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import map_slices

# HTML tag categories: inline, void (no end tag), implicitly closed by the next tag of the same
# type, not rendered as text, block containers, and page boilerplate.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Keywords in a class, id or role that indicate boilerplate or article content, respectively.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related reply share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
_ARTICLE_NAMES = frozenset("article articlebody content entry main post story".split())
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Classes such as has-sidebar or tag-social describe the page rather than the element itself.
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
# A numeric character reference with too many digits for Python's integer conversion.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{600,};?")

BLOCK_FEATURES = (
    "words",
    "link_density",
    "is_heading",
    "in_frame",
    "in_article",
    "group_share",
)
_BLOCKS_TYPE = pa.list_(
    pa.struct({"text": pa.string()} | dict.fromkeys(BLOCK_FEATURES, pa.float64()))
)


def extract_text_blocks(html: Column | str) -> Column:
    """Return a page's blocks in order, as an array of ``text`` and ``BLOCK_FEATURES`` structs.

    ``link_density`` is the fraction of a block's words inside links. ``in_frame`` is 1 inside
    boilerplate markup such as menus, adverts and comments. ``in_article`` is 1 inside the markup
    with the page's strongest article signal, -1 outside it, and 0 if there is none.
    ``group_share`` is the non-link word count of a block and its siblings, relative to the largest
    such group on the page. Null input returns an empty array.
    """
    return map_slices(_parse_pages, F.make_valid_utf8(html), _BLOCKS_TYPE)


def _parse_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        [_BlockParser().blocks_of(html or "") for html in pages.to_pylist()],
        _BLOCKS_TYPE,
    )


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return tag in _HIDDEN_TAGS or "hidden" in attributes or "display:none" in style


@dataclass(slots=True)
class _Element:
    """An open element and the context for its text, including flags inherited from ancestors."""

    tag: str = ""
    unseen: bool = False
    in_frame: bool = False
    in_form: bool = False
    article_mark: int = 0
    # Source positions of the innermost container element and its parent container.
    groups: tuple = (None, None)


class _Block(NamedTuple):
    text: str
    words: int
    linked_words: int
    at: _Element

    @property
    def in_frame(self) -> bool:
        return self.at.in_frame or self.at.in_form


def _compute_block_features(blocks: list[_Block]) -> list[tuple]:
    """Return each block's text and ``BLOCK_FEATURES``, some of which depend on the whole page."""
    max_article_score = max(
        (block.at.article_mark for block in blocks if not block.in_frame), default=0
    )
    group_sizes = Counter(block.at.groups[0] for block in blocks)
    word_counts = Counter()
    groups = [block.at.groups[group_sizes[block.at.groups[0]] == 1] for block in blocks]
    for block, group in zip(blocks, groups):
        word_counts[group] += 0 if block.in_frame else block.words - block.linked_words
    max_word_count = max([1, *word_counts.values()])
    return [
        (
            block.text,
            block.words,
            block.linked_words / block.words,
            int(block.at.tag in ("h1", "h2", "h3", "h4", "h5", "h6")),
            int(block.in_frame),
            max_article_score
            and (1 if block.at.article_mark >= max_article_score else -1),
            word_counts[group] / max_word_count,
        )
        for block, group in zip(blocks, groups)
    ]


class _BlockParser(HTMLParser):
    """Parser that keeps only an open-element stack and tolerates missing or unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self._open = [_Element()]
        self._open_tags = Counter()
        self._blocks = []
        self._parts = []
        self._linked_words = 0
        self._link_depth, self._after_break = 0, False

    def blocks_of(self, html: str) -> list[tuple]:
        self.feed(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
        # Unparsed input starting with "<" is an unterminated tag or comment.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._end_block()
        return _compute_block_features(self._blocks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._link_depth = len(self._open) if "href" in dict(attrs) else 0
        elif tag == "br" and not self._after_break:
            self._parts.append(" ")
            self._after_break = True
        elif _is_hidden(tag, attributes := dict(attrs)):
            self._enter(replace(self._open[-1], tag=tag, unseen=True))
        elif tag not in _INLINE_TAGS:
            current_tag = self._open[-1].tag
            if current_tag == "p" or current_tag == tag in _IMPLICITLY_CLOSED_TAGS:
                self.handle_endtag(current_tag)
            if not self._open[-1].unseen:
                self._end_block()
            if tag == "h1" and self._open_tags["article"]:
                self._unframe_article()
            self._enter(self._describe(tag, attributes))
        elif self._open[-1].unseen:
            self._enter(replace(self._open[-1], tag=tag))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif self._open_tags[tag]:
            if not self._open[-1].unseen:
                self._end_block()
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            self._linked_words += len(data.split()) if self._link_depth else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _enter(self, element: _Element) -> None:
        if element.tag not in _VOID_TAGS:
            self._open.append(element)
            self._open_tags[element.tag] += 1

    def _unframe_article(self) -> None:
        """Clear the boilerplate flag on the headline's article, as its wrappers are only layout."""
        for element in reversed(self._open):
            if not element.in_frame:
                break
            element.in_frame = False
            if element.tag == "article":
                break

    def _close_innermost(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _describe(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent, names = self._open[-1], set()
        if attributes and tag not in ("html", "body"):
            attribute_text = " ".join(
                attributes.get(name) or "" for name in _NAMING_ATTRIBUTES
            )
            words = re.findall(
                "[A-Z]?[a-z]+|[A-Z]+", _STATE_CLASS_PATTERN.sub("", attribute_text)
            )
            names = {word.lower() for word in words}
        article_score = (
            2
            if tag == "article"
            else int(tag == "main" or not names.isdisjoint(_ARTICLE_NAMES))
        )
        in_article = parent.article_mark or names & _ARTICLE_NAMES - {"content", "main"}
        is_site_header = "header" in names | {tag} and not in_article
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or is_site_header
            or not names.isdisjoint(_BOILERPLATE_NAMES)
        )
        in_boilerplate = tag != "main" and (parent.in_frame or is_boilerplate)
        # Some sites wrap the whole page in a form, so a nested article is not form content.
        in_form = tag == "form" or parent.in_form and not article_score
        article_score = max(article_score, parent.article_mark)
        groups = (
            (self.getpos(), parent.groups[0])
            if tag in _CONTAINER_TAGS
            else parent.groups
        )
        return _Element(
            tag, parent.unseen, in_boilerplate, in_form, article_score, groups
        )

    def _end_block(self) -> None:
        if self._parts and (words := "".join(self._parts).split()):
            linked_words = min(self._linked_words, len(words))
            self._blocks.append(
                _Block(" ".join(words), len(words), linked_words, self._open[-1])
            )
        self._parts, self._linked_words, self._after_break = [], 0, False
