"""Parse an HTML page into text blocks, recording the tags around and within each.

The parser runs in linear time and tolerates unclosed and unmatched tags, which are common on real
pages.

Only content that a browser would not render is dropped here. Tags and attribute values that suggest
boilerplate are recorded as a *hint* on the enclosed text, for use in downstream scoring.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, compress, groupby
from typing import NamedTuple

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)>?"
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in "iframe noscript script style textarea title".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Maps each block-level tag to the kind of text it contains.
_BLOCK_KINDS = {
    name: kind
    for kind, names in {
        "paragraph": "blockquote p pre",
        "heading": "h1 h2 h3 h4 h5 h6",
        "item": "caption dd dl dt figcaption li ol table tbody td tfoot th thead tr ul",
        "loose": "address article aside body center details dialog div fieldset figure footer form"
        " header hgroup hr html main menu nav section summary",
    }.items()
    for name in names.split()
}
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that suggest boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav object select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disqus foot footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond search
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Keywords that mark an element as main content, and keywords that only describe layout.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_LAYOUT_WORDS = frozenset("category has layout no tag with without".split())
# Stop words for ids. An id containing any other non-keyword is often just a section title.
_FILLER_WORDS = frozenset(
    """area bar block bottom box container left links list panel posts right section site slot top
    wrap wrapper""".split()
)

# Word-count bonus for an <h1> when finding the densest element.
_HEADLINE_WORDS = 20

# A hinted element is the article wrapper if it scores over _WRAPPER_LEAD times its enclosing region.
# The score is the square root of the word count, boosted for a headline and for content markup.
_WRAPPER_LEAD = 3
_HEADLINE_FACTOR = 3
_CONTENT_FACTOR = 2
_MIN_UNMARKED_WORDS = 50

UNMARKED, MAIN, ARTICLE = range(3)

# Hints that are neither tags nor keywords: an ambiguous id, and a heading inside a header.
DOUBTFUL, HEADLINE = "?", "headline"
HINTS = (
    DOUBTFUL,
    HEADLINE,
    *_BOILERPLATE_WORDS,
    *(f"<{name}>" for name in _BOILERPLATE_TAGS),
)


class TextSpan(NamedTuple):
    """A contiguous span of a block's text with the same ``hint`` (empty if there is none)."""

    text: str
    hint: str
    words: int
    link_words: int


class Block(NamedTuple):
    """A block's text, and the ``(level, kind)`` of each block-level tag since the previous block.

    ``level`` is how strongly the markup indicates main content. A hinted element's tags are
    collapsed into one, of kind ``furniture`` (boilerplate). ``in_densest`` flags blocks inside the
    element whose own blocks have the highest word count.
    """

    pieces: list[TextSpan]
    kind: str
    level: int
    inline_tags: int
    tags_before: list[tuple[int, str]]
    in_densest: bool = False


class _Element(NamedTuple):
    name: str = ""
    block: str = ""
    kind: str = "loose"
    level: int = UNMARKED
    region: int = 0
    is_hidden: bool = False
    in_link: bool = False
    blocks_before: int = 0


@dataclass
class _Region:
    """Content statistics for the page or a hinted element, excluding nested hinted elements."""

    hint: str = ""
    parent: int = 0
    outer_level: int = UNMARKED
    is_named: bool = False
    level: int = UNMARKED
    words: int = 0
    has_headline: bool = False

    def claim(self, page_has_content_tags: bool) -> float:
        """Score how likely this region is to contain the article."""
        is_long = not page_has_content_tags and self.words >= _MIN_UNMARKED_WORDS
        has_content = self.level > self.outer_level
        if self.hint and not (
            has_content or (self.is_named and (self.has_headline or is_long))
        ):
            return 0
        factor = _HEADLINE_FACTOR**self.has_headline * _CONTENT_FACTOR ** (
            self.level > UNMARKED
        )
        return math.sqrt(self.words) * factor


def parse_blocks(page: str) -> list[Block]:
    """Return a page's text blocks in document order, with HTML character references decoded."""
    parser = _BlockParser()
    for text, is_end_tag, name, attributes in _scan(page):
        if text:
            parser.add_text(text)
        if is_end_tag:
            parser.close(name)
        elif name:
            parser.open(name, attributes)
    return parser.finish()


def _scan(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Tokenize a page into ``(preceding_text, is_end_tag, tag_name, attributes)`` tuples."""
    position = 0
    while match := _MARKUP.search(page, position):
        text = page[position : match.start()]
        position = match.end()
        slash, name, attributes = match.groups("")
        name = name.lower()
        if name in _RAW_TEXT_END_PATTERNS and not slash:
            if not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[name].search(page, position).end()
            name = ""
        yield text, bool(slash), name, attributes
    yield page[position:], False, "", ""


class _BlockParser:
    """Tracks the stack of open elements and collects a page's text blocks."""

    def __init__(self) -> None:
        self._open = [_Element()]
        self._open_names: Counter[str] = Counter()
        self._regions = [_Region()]
        # Each block's (element, texts, tags), and the block ranges of elements in closing order.
        self._blocks: list[tuple[_Element, list, list]] = []
        self._spans: list[range] = []
        self._texts: list[tuple[int, str, bool]] = []
        self._tags: list[tuple[_Element, _Element]] = []

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.is_hidden:
            return
        if "&" in text:
            text = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._texts.append((element.region, text, element.in_link))

    def open(self, name: str, attributes: str) -> None:
        if name == "br":
            self.add_text(" ")
        if name in _BLOCK_KINDS:
            self._end_block()
            while (
                block_tag := self._open[-1].block
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(name, ()):
                self.close(block_tag)
        element = self._enter(name, attributes)
        self._tags.append((self._open[-1], element))
        if name not in _VOID_TAGS and not (name == "svg" and attributes.endswith("/")):
            self._open.append(element)
            self._open_names[name] += 1

    def close(self, name: str) -> None:
        if name in _BLOCK_KINDS:
            self._end_block()
        can_close_blocks = (
            name in _BLOCK_KINDS or name in _BOILERPLATE_TAGS or name == "template"
        )
        while self._open_names[name]:
            innermost = self._open[-1]
            if innermost.name in _BLOCK_KINDS and not can_close_blocks:
                # The end tag of an inline element opened before this block must not close the block.
                self._open[-1] = innermost._replace(
                    in_link=innermost.in_link and name != "a"
                )
                return
            self._leave()
            if innermost.name == name:
                self._tags.append(
                    (self._open[-1]._replace(region=innermost.region), innermost)
                )
                return

    def finish(self) -> list[Block]:
        self._end_block()
        while self._open:
            self._leave()
        hints = _resolve_hints(
            self._regions, not self._open_names.keys().isdisjoint(("article", "main"))
        )
        blocks = [_build_block(*block, hints) for block in self._blocks]
        headline_flags = [element.block == "h1" for element, *_ in self._blocks]
        for index in _find_densest_element(blocks, headline_flags, self._spans):
            blocks[index] = blocks[index]._replace(in_densest=True)
        return blocks

    def _end_block(self) -> None:
        if any(text.strip() for _, text, _ in self._texts):
            element = self._open[-1]
            for region_id, text, in_link in self._texts:
                region = self._regions[region_id]
                region.words += 0 if in_link else len(text.split())
                region.level = max(region.level, element.level)
                region.has_headline |= element.block == "h1"
            self._blocks.append((element, self._texts, self._tags))
            self._tags = []
        while self._tags and self._tags[-1][1].name not in _BLOCK_KINDS:
            self._tags.pop()
        self._texts = []

    def _enter(self, name: str, attributes: str) -> _Element:
        """Build an element from its tag, attributes and parent, adding a region if it is hinted."""
        parent = self._open[-1]
        attribute_hint = ""
        is_hidden = False
        level = {"article": ARTICLE, "main": MAIN}.get(name, UNMARKED)
        # A content heading's id only repeats its text, and classes in <pre> are syntax highlighting.
        is_content_heading = parent.level and _BLOCK_KINDS.get(name) == "heading"
        if attributes and not (
            is_content_heading or name in ("html", "body") or parent.block == "pre"
        ):
            level, attribute_hint, is_hidden = _parse_attributes(attributes, level)

        region_id = parent.region
        if hint := f"<{name}>" if name in _BOILERPLATE_TAGS else attribute_hint:
            is_weak_hint = name == "form" or name not in _BOILERPLATE_TAGS
            self._regions.append(_Region(hint, region_id, parent.level, is_weak_hint))
            region_id = len(self._regions) - 1
        return _Element(
            name,
            name if name in _BLOCK_KINDS else parent.block,
            _BLOCK_KINDS.get(name, parent.kind),
            max(level, parent.level),
            region_id,
            parent.is_hidden or is_hidden or name == "template",
            parent.in_link or name == "a",
            len(self._blocks),
        )

    def _leave(self) -> None:
        element = self._open.pop()
        self._open_names[element.name] -= 1
        if len(self._blocks) > element.blocks_before + 1 or not self._open:
            self._spans.append(range(element.blocks_before, len(self._blocks)))


def _resolve_hints(regions: list[_Region], page_has_content_tags: bool) -> list[str]:
    """Return each region's own or inherited hint, clearing it for regions that wrap the article."""
    # Children follow their parents, so iterating in reverse propagates the best score upward.
    best = [(0.0, 0)] * len(regions)
    for region_id, region in reversed(list(enumerate(regions))):
        score = region.claim(page_has_content_tags)
        if best[region_id][0] <= _WRAPPER_LEAD * score:
            best[region_id] = score, region_id
        if best[region_id][0] >= best[region.parent][0]:
            best[region.parent] = best[region_id]

    hints = [region.hint for region in regions]
    wrapper_id = best[0][1]
    while wrapper_id:
        hints[wrapper_id], wrapper_id = "", regions[wrapper_id].parent
    for region_id, region in enumerate(regions):
        if hints[region.parent] not in ("", DOUBTFUL, "<header>"):
            hints[region_id] = hints[region.parent]
    return hints


def _build_block(
    container: _Element, text_nodes: list, tags: list, hints: list[str]
) -> Block:
    text_spans = []
    for hint, group in groupby(text_nodes, lambda node: hints[node[0]]):
        _, parts, link_flags = zip(*group)
        text = "".join(parts)
        num_words = len(text.split())
        num_link_words = min(
            num_words, sum(len(part.split()) for part in compress(parts, link_flags))
        )
        is_headline = hint == "<header>" and container.kind == "heading"
        text_spans.append(
            TextSpan(
                text,
                HEADLINE if is_headline else hint,
                num_words - num_link_words,
                num_link_words,
            )
        )

    tags_before, num_inline_tags = [], 0
    for parent, element in tags:
        if hints[parent.region] or element.is_hidden:
            continue
        if kind := _BLOCK_KINDS.get(element.name):
            tags_before.append(
                (parent.level, "furniture" if hints[element.region] else kind)
            )
        else:
            num_inline_tags += 1
    return Block(
        text_spans, container.kind, container.level, num_inline_tags, tags_before
    )


def _find_densest_element(
    blocks: list[Block], headline_flags: list[bool], spans: list[range]
) -> range:
    """Return the block range of the element with the most unhinted words.

    Words in nested multi-block elements do not count toward their ancestors.
    """
    unhinted_counts = [
        [piece.words for piece in block.pieces if not piece.hint] for block in blocks
    ]
    cumulative_blocks = [0, *accumulate(map(bool, unhinted_counts))]
    bonuses = (
        _HEADLINE_WORDS * bool(counts and is_headline)
        for counts, is_headline in zip(unhinted_counts, headline_flags)
    )
    cumulative_words = [0, *accumulate(map(sum, unhinted_counts, bonuses))]
    max_words, densest, closed_spans = 0, range(0), []
    for span in spans:
        if (
            cumulative_blocks[span.stop] - cumulative_blocks[span.start] > 1
            or span is spans[-1]
        ):
            num_words = cumulative_words[span.stop] - cumulative_words[span.start]
            while closed_spans and closed_spans[-1].start >= span.start:
                child = closed_spans.pop()
                num_words -= (
                    cumulative_words[child.stop] - cumulative_words[child.start]
                )
            closed_spans.append(span)
            if num_words > max_words:
                max_words, densest = num_words, span
    return densest


def _parse_attributes(attributes: str, level: int) -> tuple[int, str, bool]:
    """Return an element's content level, its class/id/role hint, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    style = "".join(values.get("style", "").lower().split())
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or "display:none" in style
    ):
        return level, "", True
    if values.get("itemprop") == "articleBody":
        level = ARTICLE

    tokens = _name_words(f"{values.get('class', '')} {values.get('role', '')}")
    id_tokens = _name_words(values.get("id", ""))
    if not id_tokens - _BOILERPLATE_WORDS - _FILLER_WORDS - _CONTENT_WORDS:
        tokens |= id_tokens
    if tokens & _BOILERPLATE_WORDS:
        return level, min(tokens & _BOILERPLATE_WORDS), False
    if "header" in tokens | id_tokens:
        return level, "<header>", False
    if id_tokens & _BOILERPLATE_WORDS:
        return level, DOUBTFUL, False
    return (
        max(level, MAIN if (tokens | id_tokens) & _CONTENT_WORDS else UNMARKED),
        "",
        False,
    )


def _name_words(names: str) -> set[str]:
    token_sets = (
        {token.lower() for token in _NAME_PART.findall(name)} for name in names.split()
    )
    return set().union(*(tokens for tokens in token_sets if not tokens & _LAYOUT_WORDS))
