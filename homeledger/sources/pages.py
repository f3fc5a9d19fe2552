"""Extract listing cards from stored search result pages.

Matching start and end tags requires a stack, which no built-in function provides, so this step runs in
Python over Arrow batches. It returns only strings; all other card processing happens in Spark.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from html.entities import html5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from homeledger.execution import register_module_by_value

register_module_by_value(__name__)

# Selectors for a card and its fields: (tag names, class tokens, data-testid substring).
CARD_SELECTORS = ((), ("listing-card", "search-listing-card"), "listing")
FIELD_SELECTORS = {
    "title": (("h2", "h3"), ("title",), "title"),
    "location_text": ((), ("location",), "location"),
    "type_text": ((), ("property-type",), "type"),
    "price_text": ((), ("price",), "price"),
    "area_text": ((), ("area",), "area"),
    "bedrooms_text": ((), ("bedrooms",), "bedroom"),
    "bathrooms_text": ((), ("bathrooms",), "bathroom"),
}
CARD_FIELDS = ("href", *FIELD_SELECTORS, "damage")

# Parsed cards and tags use several times the memory of their HTML, so a task emits a batch after this much HTML.
SLICE_BYTES = 1024 * 1024
# Once a task has cached more page IDs than this, it evicts those from earlier batches.
MAX_CACHED_PAGES = 20_000

# From the HTML standard: void elements, and the open elements that each start tag implicitly closes.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_INLINE_TAGS = frozenset("a b em font i s small span strong sub sup u".split())
_IMPLIED_END_TAGS = {
    **dict.fromkeys(
        ("article", "div", "dl", "ol", "p", "section", "table", "ul"), ("p",)
    ),
    **dict.fromkeys(_HEADING_TAGS, ("p", *_HEADING_TAGS)),
    **dict.fromkeys(("dd", "dt"), ("p", "dd", "dt")),
    **dict.fromkeys(("td", "th"), ("p", "td", "th")),
    "tr": ("p", "td", "th", "tr"),
    "li": ("p", "li"),
    "a": ("a",),
}
# The search for an element to close skips inline elements and, for these tags, some block elements too.
_IMPLIED_END_SKIP_TAGS = dict.fromkeys(
    ("li", "dd", "dt"), _INLINE_TAGS | {"address", "div"}
)

_TAG_BODY_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?+[^>=]*+)*+"""
# Matches a comment, a whole script or style element, a tag or a declaration, even if truncated at the end of the page.
_MARKUP_RE = re.compile(
    r"(<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(?i:script[\s/>].*?(?:</script\s*>|\Z)|style[\s/>].*?(?:</style\s*>|\Z))"
    rf"|/?[a-zA-Z]{_TAG_BODY_PATTERN}>?|[!?/][^>]*+>?))",
    re.DOTALL,
)
_COMPLETE_TAG_RE = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({_TAG_BODY_PATTERN})>")
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELF_CLOSING_RE = re.compile(r"""(?:\A|[\s"'])/\Z""")
# In a URL, "&copy=1" is a query parameter rather than an entity.
_LINK_ENTITY_RE = re.compile(r"&(?:#\w+;?|([a-zA-Z0-9]++(?:;|(?!=))))")


def _decode_link(href: str) -> str:
    """Decode HTML entities in a URL. Only full entity names match, so "&region;" is not decoded as "&reg"."""
    return _LINK_ENTITY_RE.sub(
        lambda match: (
            unescape(match[0]) if not match[1] or match[1] in html5 else match[0]
        ),
        href,
    )


def _parse_tag(markup: str) -> tuple:
    """Parse a tag into (name, opens, closes, is_card, fields, href). Comments and other non-tags are no-ops."""
    match = _COMPLETE_TAG_RE.match(markup)
    name = match[2].lower() if match else None
    if not match or match[1]:
        return name, False, bool(match), False, (), None

    attributes = {
        key.lower(): "".join(value)
        for key, *value in reversed(_ATTRIBUTE_RE.findall(match[3]))
    }
    classes = set(unescape(attributes.get("class", "")).split())
    test_id = unescape(attributes.get("data-testid", ""))
    href = attributes.get("href") if name == "a" else None

    def matches_selector(tags, class_tokens, test_id_substring):
        return (
            name in tags
            or not classes.isdisjoint(class_tokens)
            or test_id_substring in test_id
        )

    return (
        name,
        True,
        name in _VOID_TAGS
        or name in ("script", "style")
        or bool(_SELF_CLOSING_RE.search(match[3])),
        matches_selector(*CARD_SELECTORS),
        tuple(
            field
            for field, selector in FIELD_SELECTORS.items()
            if matches_selector(*selector)
        ),
        href and _decode_link(href),
    )


def _depth_after_implied_ends(open_elements: list[tuple], name: str) -> int:
    """Return the number of elements still open after applying the end tags implied by the start tag ``name``."""
    tags_to_close = _IMPLIED_END_TAGS.get(name, ())
    depth = len(open_elements)
    for level in reversed(range(depth if tags_to_close else 0)):
        open_name = open_elements[level][0]
        if open_name in tags_to_close:
            depth = level
        if (
            open_name == name
            or open_name not in tags_to_close
            and open_name not in _IMPLIED_END_SKIP_TAGS.get(name, _INLINE_TAGS)
        ):
            break
    return depth


def parse_page(
    html: str, tag_cache: dict[str, tuple], imply_ends: bool = False
) -> list[dict]:
    """Return a page's cards in document order, taking each field from the card's first matching descendant.

    ``tag_cache`` memoizes parsed tags, since a site's pages repeat the same few.
    """
    texts = []
    cards = []
    open_cards = []
    open_elements = []
    depths_by_tag = defaultdict(list)

    def close_innermost():
        name, span, is_card = open_elements.pop()
        depths_by_tag[name].pop()
        if span:
            span[1] = len(texts)
        if is_card:
            open_cards.pop()

    def force_close_to_depth(depth):
        while len(open_elements) > depth:
            if open_cards:
                open_cards[-1]["damage"] = "misnested"
            close_innermost()

    def set_field_if_absent(field, value):
        for card in reversed(open_cards):
            if field in card:
                break
            card[field] = value

    tokens = _MARKUP_RE.split(html)
    for markup, text in zip(tokens[1::2], tokens[2::2]):
        tag = tag_cache.get(markup) or tag_cache.setdefault(markup, _parse_tag(markup))
        name, opens, closes, is_card, fields, href = tag
        if opens:
            if imply_ends and any(
                depths_by_tag[tag_to_close]
                for tag_to_close in _IMPLIED_END_TAGS.get(name, ())
            ):
                force_close_to_depth(_depth_after_implied_ends(open_elements, name))
            span = [len(texts), None] if fields else None
            for field in fields:
                set_field_if_absent(field, span)
            if href is not None:
                set_field_if_absent("href", href)
            if is_card:
                cards.append({})
                open_cards.append(cards[-1])
            depths_by_tag[name].append(len(open_elements))
            open_elements.append((name, span, is_card))
        if closes and depths_by_tag[name]:
            if open_elements[-1][0] != name:
                force_close_to_depth(depths_by_tag[name][-1] + 1)
            close_innermost()
        elif closes and imply_ends and name in _HEADING_TAGS:
            force_close_to_depth(_depth_after_implied_ends(open_elements, name))
        if text and open_cards and (text := unescape(text).strip()):
            texts.append(text)

    for card in open_cards:
        card["damage"] = "cut_off"
    for card in cards:
        for field in FIELD_SELECTORS.keys() & card:
            start, stop = card[field]
            card[field] = " ".join(texts[start:stop])
    return cards


def _slice_by_bytes(html: pa.Array, row_indices: Iterable[int]) -> Iterator[list[int]]:
    """Yield ``row_indices`` in chunks, ending each chunk once its total HTML size reaches :data:`SLICE_BYTES`."""
    chunk, chunk_bytes = [], 0
    for index in row_indices:
        chunk.append(index)
        chunk_bytes += len(html[index].as_buffer() or b"")
        if chunk_bytes >= SLICE_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def parse_pages(pages: DataFrame, imply_ends: bool = False) -> DataFrame:
    """Replace ``html`` with ``cards``, an array of :data:`CARD_FIELDS` structs, keeping the other columns.

    An unclosed element ends with its parent or the page. With ``imply_ends`` it also ends where a
    browser would close it, e.g. a list item at the next one. Each task drops duplicates of recently seen
    ``page_id`` values before parsing, so a heavily duplicated page cannot skew a downstream shuffle.
    The caller must still remove duplicates that are further apart or in other tasks.
    """
    card_schema = StructType(
        [StructField(field, StringType()) for field in CARD_FIELDS]
    )
    schema = StructType(
        [*pages.drop("html").schema, StructField("cards", ArrayType(card_schema))]
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cards_type = pa.list_(pa.struct(dict.fromkeys(CARD_FIELDS, pa.string())))
        seen_ids = set()
        for batch in batches:
            index_by_id = {
                page_id: index
                for index, page_id in enumerate(batch["page_id"].to_pylist())
            }
            unseen_indices = [
                index
                for page_id, index in index_by_id.items()
                if page_id not in seen_ids
            ]
            if len(seen_ids) > MAX_CACHED_PAGES:
                seen_ids.clear()
            seen_ids.update(index_by_id)
            html, other_cols = batch["html"], batch.drop_columns("html")
            for chunk in _slice_by_bytes(html, unseen_indices):
                tag_cache = {}
                cards = [
                    parse_page(html[index].as_py() or "", tag_cache, imply_ends)
                    for index in chunk
                ]
                yield other_cols.take(chunk).append_column(
                    "cards", pa.array(cards, cards_type)
                )

    return pages.mapInArrow(parse_batches, schema)
