"""Simple row-by-row reference implementations of extraction, cleaning and loading, used to verify the Spark jobs."""

import datetime as dt
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser

from homeledger.schemas import NUMBER_COLUMNS, RAW_COLUMNS, REQUIRED_COLUMNS
from homeledger.sources.csv_tables import MISSING_MARKERS
from tests.support import read_rows


@dataclass
class Element:
    tag: str
    attributes: dict
    content: list = field(default_factory=list)

    def walk(self) -> Iterator:
        for node in self.content:
            yield node
            if isinstance(node, Element):
                yield from node.walk()

    def elements(self) -> list["Element"]:
        return [node for node in self.walk() if isinstance(node, Element)]

    def marked(self, class_name: str, testid_substring: str) -> bool:
        return class_name in self.attributes.get(
            "class", ""
        ).split() or testid_substring in self.attributes.get("data-testid", "")

    def first_text(
        self, class_name: str, testid_substring: str, tags: tuple = ()
    ) -> str | None:
        for element in self.elements():
            if element.tag in tags or element.marked(class_name, testid_substring):
                return " ".join(
                    node.strip()
                    for node in element.walk()
                    if isinstance(node, str) and node.strip()
                )
        return None


class HtmlTreeParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.path = [Element("", {})]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self.path[-1].content.append(element)
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        self.path[-1].content.append(None)
        self.path = self.path[: depths[-1]] if depths else self.path

    def handle_comment(self, data):
        self.path[-1].content.append(None)

    def handle_data(self, data):
        content = self.path[-1].content
        if self.path[-1].tag not in ("script", "style"):
            content.append(
                (content.pop() if content and isinstance(content[-1], str) else "")
                + data
            )


def extract_cards(page: dict) -> list[dict]:
    cards = []
    for element in HtmlTreeParser(page["html"] or "").path[0].elements():
        if element.marked("listing-card", "listing") or element.marked(
            "search-listing-card", "listing"
        ):
            links = [
                a.attributes["href"]
                for a in element.elements()
                if a.tag == "a" and "href" in a.attributes
            ]
            title = element.first_text("title", "title", ("h2", "h3"))
            cards.append(
                {
                    "page_id": page["page_id"],
                    "card_index": len(cards) + 1,
                    "href": links[0] if links else None,
                    "title": title,
                    "location_text": element.first_text("location", "location"),
                    "type_text": element.first_text("property-type", "type"),
                    "price_text": element.first_text("price", "price"),
                    "area_text": element.first_text("area", "area"),
                    "bedrooms_text": element.first_text("bedrooms", "bedroom"),
                    "bathrooms_text": element.first_text("bathrooms", "bathroom"),
                    "valid": bool(links and links[0] and title),
                }
            )
    return cards


def _parse_number(value) -> float | None:
    if isinstance(value, str):
        match = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value.strip(), re.ASCII
        )
        return float(match[0]) if match and math.isfinite(float(match[0])) else None
    return value


def extract_page_records(page: dict) -> list[dict]:
    def extract_number(text: str | None) -> float | None:
        return _parse_number(
            "".join(
                char if char == "." else str(int(char))
                for char in re.findall(r"[.\d]", text or "")
            )
        )

    records = []
    for card in filter(lambda card: card["valid"], extract_cards(page)):
        location_parts = list(
            filter(None, map(str.strip, (card["location_text"] or "").split(",")))
        ) or ["Unknown"]
        numeric_texts = (
            card[f"{name}_text"] for name in ("price", "area", "bedrooms", "bathrooms")
        )
        records.append(
            {
                "crawl_id": page["crawl_id"],
                **{name: card[name] for name in ("page_id", "card_index", "title")},
                "listing_id": next(
                    ("aq-" + digits for digits in re.findall(r"\d+", card["href"])),
                    None,
                ),
                "city": location_parts[-1],
                "district": location_parts[0],
                "property_type": card["type_text"] or "Unknown",
                **dict(zip(NUMBER_COLUMNS, map(extract_number, numeric_texts))),
                "listing_date": page["fetched_at"].date(),
                "source_url": card["href"],
            }
        )
    return records


def read_distinct_pages(data_dir: str) -> list[dict]:
    pages_by_id = {
        page["page_id"]: page for page in read_rows(data_dir, "result_pages")
    }
    return [pages_by_id[page_id] for page_id in sorted(pages_by_id)]


def iter_search_results(data_dir: str) -> Iterator[tuple[dict, list[dict]]]:
    """Yield each search's pagination summary and the records extracted before pagination stopped."""
    latest_pages_by_search = defaultdict(dict)
    for page in read_distinct_pages(data_dir):
        latest_pages_by_search[page["crawl_id"], page["start_url"]][
            page["page_number"]
        ] = page
    for (crawl_id, start_url), pages in latest_pages_by_search.items():
        page_records = []
        cutoff = {"stop_page": None, "stop_reason": "end"}
        for page_number, page in sorted(pages.items()):
            if page["http_status"] >= 400 or not extract_page_records(page):
                cutoff = {
                    "stop_page": page_number,
                    "stop_reason": (
                        "error" if page["http_status"] >= 400 else "no_cards"
                    ),
                }
                break
            page_records.append(extract_page_records(page))
        counts = {
            "stored_pages": len(pages),
            "kept_pages": len(page_records),
            "kept_cards": sum(map(len, page_records)),
        }
        yield {"crawl_id": crawl_id, "start_url": start_url, **cutoff, **counts}, sum(
            page_records, []
        )


def read_crawled_records(data_dir: str) -> list[dict]:
    search_results = list(iter_search_results(data_dir))
    failed_crawl_ids = {
        search["crawl_id"]
        for search, _ in search_results
        if search["stop_reason"] == "error"
    }
    return [
        record
        for _, records in search_results
        for record in records
        if record["crawl_id"] not in failed_crawl_ids
    ]


def csv_table(content: str | None) -> list[list[str]] | None:
    """Parse CSV character by character. Return the header and records, or None if the file is empty or malformed."""
    text = (content or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}") + "\n"
    table = []
    record = [""]
    state = "fresh"
    line_start = 0
    for pos, char in enumerate(text):
        if state == "quoted":
            state, record[-1] = (
                ("closed", record[-1]) if char == '"' else (state, record[-1] + char)
            )
        elif char == '"' and state != "plain":
            state, record[-1] = "quoted", record[-1] + (
                '"' if state == "closed" else ""
            )
        elif char == ",":
            state, record = "fresh", [*record, ""]
        elif char == "\n":
            table += (
                [record] if text[line_start:pos].removesuffix("\r").strip(" \t") else []
            )
            record, state, line_start = [""], "fresh", pos + 1
        elif text[pos : pos + 2] != "\r\n":
            state, record[-1] = "plain", record[-1] + char
    return (
        table
        if table and state != "quoted" and max(map(len, table)) == len(table[0])
        else None
    )


def parse_file_records(file: dict) -> list[dict]:
    header, *rows = csv_table(file["content"]) or [[]]
    records = []
    for record_number, row in enumerate(rows, 1):
        values = dict(reversed(list(zip(header, row))))
        fields = {
            name: None if values.get(name, "") in MISSING_MARKERS else values[name]
            for name in RAW_COLUMNS
        }
        records.append(
            {
                "file_id": file["file_id"],
                "record_number": record_number,
                "batch_date": file["batch_date"],
                **fields,
            }
        )
    return records


def file_verdict(file: dict) -> dict:
    table = csv_table(file["content"])
    records = parse_file_records(file)
    if not table:
        return {"file_id": file["file_id"], "verdict": "unreadable"} | dict.fromkeys(
            ("missing_columns", "records", "missing_urls")
        )
    missing_columns = ", ".join(
        name for name in REQUIRED_COLUMNS if name not in table[0]
    )
    missing_url_count = sum(
        not (record["source_url"] or "").strip() for record in records
    )
    status = (
        "missing_columns"
        if missing_columns
        else "missing_url" if missing_url_count else "ok" if records else "no_records"
    )
    details = {
        "missing_columns": missing_columns,
        "records": len(records),
        "missing_urls": missing_url_count,
    }
    return {"file_id": file["file_id"], "verdict": status, **details}


def _parse_date(value, fallback: dt.date) -> dt.date:
    try:
        return dt.date(
            *map(
                int,
                re.findall(r"\A(\d{4})-(\d\d)-(\d\d)\Z", str(value).strip(), re.ASCII)[
                    0
                ],
            )
        )
    except (IndexError, ValueError):
        return fallback


def clean_batch(records: Iterable[dict], batch_date: dt.date) -> list[dict]:
    """Clean and deduplicate records in input order. Return an empty list if any record is missing its URL."""
    latest_by_url = {}
    for record in records:
        row = {
            "source_listing_id": record["listing_id"],
            "source_url": (record["source_url"] or "").strip(),
            "listing_date": _parse_date(record["listing_date"], batch_date),
            **{name: _parse_number(record[name]) for name in NUMBER_COLUMNS},
        }
        for name in ("title", "city", "district", "property_type"):
            row[name] = " ".join((record[name] or "").split()).title() or {
                "title": "Untitled Listing"
            }.get(name, "Unknown")
        price = row["price_egp"] or 0
        area = row["area_sqm"]
        dedup_key = row["source_url"].lower()
        if not dedup_key:
            return []
        if price > 0 and (area is None or area > 0):
            candidates = [
                row | {"price_per_sqm": area and price / area},
                latest_by_url.get(dedup_key, row),
            ]
            latest_by_url[dedup_key] = max(
                candidates,
                key=lambda candidate: (
                    candidate["listing_date"],
                    candidate["source_url"],
                ),
            )
    return list(latest_by_url.values())


def clean_file(file: dict) -> list[dict]:
    return (
        clean_batch(parse_file_records(file), file["batch_date"])
        if file_verdict(file)["verdict"] == "ok"
        else []
    )


def as_stored(row: dict) -> dict | None:
    """Cast a row to its storage types, returning None on numeric overflow."""
    cast_row = dict(row)
    for name, limit in {
        "price_egp": 10**12,
        "price_per_sqm": 10**12,
        "area_sqm": 10**8,
    }.items():
        if row[name] is not None:
            cast_row[name] = Decimal(repr(min(row[name], limit))).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            if cast_row[name] >= limit:
                return None
    room_counts = {
        name: int(row[name])
        for name in ("bedrooms", "bathrooms")
        if row[name] is not None
    }
    return (
        cast_row | room_counts
        if all(-(2**31) <= count < 2**31 for count in room_counts.values())
        else None
    )


def compute_expected_prices(data_dir: str, batches: Iterable[list[dict]]) -> list[dict]:
    """Return the price rows that the batches would upsert, joined with each listing's final attributes."""
    preserved_columns = ("source_listing_id", "first_seen_date", "last_seen_date")
    overwritten_columns = (
        "source_url",
        "title",
        "city",
        "district",
        "property_type",
        "area_sqm",
        "bedrooms",
        "bathrooms",
    )
    listings = {
        row["source_url"]: {name: row[name] for name in preserved_columns}
        for row in read_rows(data_dir, "dim_listing")
    }
    prices = {}
    for batch in batches:
        rows = list(map(as_stored, batch))
        for row in rows if all(rows) else ():
            url, listing_date = row["source_url"], row["listing_date"]
            listing = listings.setdefault(
                url,
                dict(
                    zip(
                        preserved_columns,
                        (row["source_listing_id"], listing_date, listing_date),
                    )
                ),
            )
            listing.update(
                {name: row[name] for name in overwritten_columns},
                last_seen_date=max(listing["last_seen_date"], listing_date),
            )
            prices[url, listing_date] = {
                "observed_date": listing_date,
                "price_egp": row["price_egp"],
                "price_per_sqm": row["price_per_sqm"],
            }
    return [listings[url] | price for (url, _), price in prices.items()]
