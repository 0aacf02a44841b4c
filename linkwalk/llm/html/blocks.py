"""Parse a page into leaf blocks (runs of text between block-level tags) and extract their features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import pairwise

#: Labels elements of a training page as ``main`` or ``other``. Never used to derive features.
LABEL_ATTRIBUTE = "data-label"
#: Number of relations between adjacent blocks: same container, directly nested, or further apart.
N_RELATIONS = 3

# Tag names grouped by their role in the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var".split()
)
_UNRENDERED_TAGS = set(
    "canvas iframe noscript object script select style svg template textarea title".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_TEXT_CONTAINER_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody tfoot thead tr ul".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "body": {"head"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Tags and class/id/role tokens that indicate each page region. The first match takes precedence.
_REGIONS = {
    "comments": "comment commentlist discussion disqus reply replie respond response",
    "aside": "ad adsbygoogle advert advertisement aside banner breadcrumb button complementary consent"
    " contentinfo cookie copyright dialog footer form masthead menu modal nav navbar navigation newsletter"
    " notice popup promo recommended related share sidebar social sponsor sponsored subscribe widget",
    "header": "header",
    "article": "article entry post story",
    "content": "content main",
}
_REGION_CUES = {region: set(cues.split()) for region, cues in _REGIONS.items()}
_ADVERT_CUES = set(
    "ad adsbygoogle advert advertisement promo sponsor sponsored".split()
)
# Region cues that are also common section titles within an article.
_SECTION_TITLES = set(
    "consent cookie copyright discussion form menu notice recommended related reply response social".split()
)
# Name tokens that describe only page layout or structure.
_LAYOUT_WORDS = set(
    "area bar block body bottom box col container global inline inner item left link list media outer page"
    " panel primary reader right secondary section site slot thread top unit user wrap wrapper".split()
).union(*_REGION_CUES.values())

_NAME_PART = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_BOILERPLATE_PATTERN = re.compile(
    "©|copyright|rights reserved|cookie|subscribe|newsletter|advertis|sponsored|sign up|log in|share this"
)


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element and the state it inherits from its ancestors.

    Attributes:
        context: Tags and class/id/role tokens of the element and its ancestors.
        regions: The last two distinct regions indicated by those cues, innermost last.
        hint: The nearest ambiguous cue (possibly just a topic): its region, tag and ancestor distance.
        holder: The nearest block-level ancestor, or the element itself if it is block-level.
        container: The nearest such element that groups paragraphs, such as a ``div``.
        prose: Number of characters outside links and asides in blocks with this container.
        linked: Number of characters inside links in blocks with this container.
    """

    tag: str
    parent: Element | None = field(default=None, repr=False)
    context: frozenset[str] = frozenset()
    regions: tuple[str, str] = ("", "")
    hidden: bool = False
    label: str | None = None
    holder: Element | None = field(default=None, repr=False)
    container: Element | None = field(default=None, repr=False)
    hint: tuple[str, int] = ("", 0)
    prose: int = 0
    linked: int = 0

    @property
    def is_aside(self) -> bool:
        return self.regions[1] in ("comments", "aside")

    @property
    def outer_container(self) -> Element | None:
        return self.container.parent and self.container.parent.container


@dataclass(frozen=True, slots=True)
class Block:
    """Decoded, whitespace-normalized text with its innermost enclosing element and link density."""

    text: str
    element: Element
    link_share: float


class _BlockParser(HTMLParser):
    def __init__(self, vocabulary: Container[str] | None):
        super().__init__()
        self.blocks: list[Block] = []
        self._known = vocabulary
        self._current = root = Element("")
        root.holder = root.container = root
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._wrapper: Element | None = None
        self._still_open = root

    def handle_starttag(self, tag, attrs):
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if is_block := tag not in _INLINE_TAGS and tag not in _UNRENDERED_TAGS:
            while (
                open_tag := self._current.holder.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        child = self._child(tag, dict(attrs))
        if (is_block and not self._current.hidden) or (
            child.holder is child and not child.hidden
        ):
            self._end_block()
        self._current = child
        self._open[tag] += 1

    def handle_endtag(self, tag):
        while self._open[tag]:
            closed = self._current
            if closed.holder is closed and not closed.hidden:
                self._end_block()
            self._current = closed.parent
            self._still_open = (
                closed.parent if closed is self._still_open else self._still_open
            )
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                return
        if tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data):
        if not self._current.hidden:
            self._pieces.append(data)
            if visible_text := data.strip():
                self._link_chars += len(visible_text) if self._open["a"] else 0
                self._wrapper = self._still_open = (
                    self._still_open if self._wrapper else self._current
                )

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)

    def close(self):
        # If the page is truncated inside a tag or comment, do not emit the incomplete markup as text.
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        self._end_block()

    def _child(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent, tokens, ambiguous = self._current, set(), set()
        child = Element(
            tag,
            parent,
            parent.context,
            parent.regions,
            parent.hidden or tag in _UNRENDERED_TAGS,
        )
        child.label = attributes.get(LABEL_ATTRIBUTE, parent.label)
        # Attributes on <html> and <body> describe the whole page rather than a region.
        if attributes and tag not in ("html", "body"):
            if "hidden" in attributes or _HIDDEN_STYLE.search(
                attributes.get("style") or ""
            ):
                child.hidden = True
            tokens, ambiguous = _extract_name_tokens(
                tag, attributes, parent.regions[1] in ("article", "content")
            )
        # Treat an ad as a separate block regardless of its tag.
        is_inline = tag in _INLINE_TAGS and not tokens & _ADVERT_CUES
        child.holder = parent.holder if is_inline else child
        child.container = (
            parent.container if is_inline or tag in _TEXT_CONTAINER_TAGS else child
        )
        cues = [f"name:{token}" for token in tokens] + (
            [] if tag in _INLINE_TAGS else [f"in:{tag}"]
        )
        child.context |= {
            cue for cue in cues if self._known is None or cue in self._known
        }
        region = _classify_region(tokens | {tag})
        if region and parent.regions[1] not in (region, "comments"):
            child.regions = (parent.regions[1], region)
        if ambiguous:
            child.hint = (f"{_classify_region(ambiguous)}:{tag == 'section'}", 0)
        elif parent.hint[0] and not region:
            child.hint = (parent.hint[0], parent.hint[1] + (not is_inline))
        return child

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._wrapper
            link_chars = min(self._link_chars, len(text))
            element.container.prose += 0 if element.is_aside else len(text) - link_chars
            element.container.linked += link_chars
            self.blocks.append(Block(text, element, link_chars / len(text)))
        self._pieces, self._link_chars, self._wrapper = [], 0, None


def _extract_name_tokens(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> tuple[set[str], set[str]]:
    """Return an element's class/id/role tokens as two sets: unambiguous and ambiguous.

    An ambiguous cue may name a topic rather than a region. This applies when it appears with a
    non-layout word (as in ``tag-cookies``), on an element also marked as the article, or as the anchor
    or name of a section within an article.
    """
    tokens, ambiguous = set(), set()
    is_article = (
        tag in ("article", "main") or "post" in (attributes.get("class") or "").split()
    )
    for attribute in ("class", "id", "role"):
        is_title = (
            in_article
            and attribute != "role"
            and (attribute == "id" or tag == "section")
        )
        for raw_name in (attributes.get(attribute) or "").split():
            parts = {
                part.lower().removesuffix("s") for part in _NAME_PART.findall(raw_name)
            }
            region = _classify_region(parts)
            is_ad_slot = tag in ("div", "ins") and "ad" in parts
            is_topic = (parts - _LAYOUT_WORDS and not is_ad_slot) or (
                is_title and parts <= _SECTION_TITLES
            )
            is_ambiguous = (region in ("comments", "aside") and is_topic) or (
                region == "aside" and is_article
            )
            (ambiguous if is_ambiguous else tokens).update(parts)
    return tokens, ambiguous


def _classify_region(tokens: set[str]) -> str:
    return next((region for region, cues in _REGION_CUES.items() if cues & tokens), "")


def extract_leaf_blocks(
    html: str, vocabulary: Container[str] | None = None
) -> list[Block]:
    """Extract a page's visible blocks, tolerating malformed HTML. ``vocabulary`` limits context features."""
    parser = _BlockParser(vocabulary)
    # The character reference decoder raises on numbers with thousands of digits.
    parser.feed(re.sub(r"&#[0-9]{100,};?", "�", html))
    parser.close()
    return parser.blocks


def relations(blocks: list[Block]) -> list[int]:
    """Return the DOM distance category between each block and its predecessor, or 0 for the first block."""
    relation_ids = [0] if blocks else []
    for previous, current in pairwise(block.element for block in blocks):
        is_nested = (
            previous.container is current.outer_container
            or current.container is previous.outer_container
        )
        relation_ids.append(
            0 if previous.container is current.container else 1 if is_nested else 2
        )
    return relation_ids


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return each block's feature names, derived from its ancestors, text and position in the page."""
    containers = list(dict.fromkeys(block.element.container for block in blocks))
    total_prose = 1 + sum(container.prose for container in containers)
    max_prose_container = (
        max(containers, key=lambda container: container.prose)
        if total_prose > 1
        else None
    )
    title_indices = [
        i
        for i, block in enumerate(blocks)
        if block.element.holder.tag == "h1" and block.link_share < 1
    ]
    title_container = (
        blocks[title_indices[-1]].element.container if title_indices else None
    )
    heading_containers = {
        block.element.container
        for block in blocks
        if block.element.holder.tag in _HEADING_TAGS
    }

    def get_relation(element: Element, target: Element | None) -> str:
        if target is None or element.container is target:
            return "same" if target else "none"
        if (
            element.outer_container is target
            or target.outer_container is element.container
        ):
            return "inner" if element.outer_container is target else "outer"
        return "apart"

    features = []
    for index, block in enumerate(blocks):
        element, tag, text = block.element, block.element.holder.tag, block.text
        size_bucket = min(len(text).bit_length(), 10)
        link_bucket = round(3 * block.link_share)
        kind = (
            "heading"
            if tag in _HEADING_TAGS
            else "text" if tag in _TEXT_CONTAINER_TAGS else "bare"
        )
        prose_rel = get_relation(element, max_prose_container)
        title_rel = get_relation(element, title_container)
        outside_article = element.regions[1] != "article"
        features.append(
            [
                *sorted(element.context),
                f"region:{element.regions[1]}",
                f"regions:{':'.join(element.regions)}",
                f"aside:{element.is_aside}",
                f"listing:{bool(element.hint[0])}:{element.container.linked > element.container.prose}",
                f"hinted:{element.hint[0]}:{element.regions[1]}",
                f"hint:{element.hint[0]}:{min(element.hint[1], 3) or kind}:{element.container in heading_containers}",
                f"tag:{tag}",
                f"size:{kind}:{size_bucket}",
                f"links:{link_bucket}",
                f"sentence:{text[-1] in '.!?。'}",
                f"stock:{size_bucket < 9 and bool(_BOILERPLATE_PATTERN.search(text.lower()))}",
                f"prose:{5 * element.container.prose // total_prose}",
                f"richest:{prose_rel}",
                f"title:{title_rel}:{prose_rel}",
                f"early:{bool(title_indices) and index < title_indices[-1]}",
                f"edge:{outside_article and index == 0}:{outside_article and index == len(blocks) - 1}",
            ]
        )
    return features
