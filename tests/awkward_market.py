"""Generate a small random market dataset from short lists of edge-case values, so that ties are common.

All data is synthetic, including the deliberately malformed HTML and CSV.
"""

import datetime as dt
import itertools
from decimal import Decimal
from pathlib import Path
from random import Random

from homeledger.schemas import RAW_COLUMNS
from tests.support import may, midnight, write_tables

PLACES = [
    ("Alpha", "North"),
    ("Alpha", "Old Town"),
    ("Béta", "Old Town"),
    ("مدينة", "حي"),
    ("Unknown", "Unknown"),
]
TYPES = ["Flat", "Villa", "Unknown"]
TITLES = [
    "Flat",
    "None",
    'A "Quoted", Title',
    "Line\nBreak\r\nAnd\rReturn",
    " Padded ",
    "Back\\Slash\\",
    "🔥 شقة",
    "",
]
RAW_NAMES = [
    "alpha",
    "ALPHA ",
    "béta",
    "\tel-o'neil\n6TH",
    "old\xa0 town",
    "مدينة",
    "",
    " \u2009",
    None,
]
RAW_NUMBERS = ["100", "+5.", ".5", "4.2e2", " 7\xa0", "1.005", "2.9"] * 4 + [
    *(
        "0",
        "-1",
        "4,200",
        "12d",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "١٢",
        "1e",
        ".",
        "",
        None,
    )
]
RAW_DATES = [
    "2026-05-01",
    "2026-05-02",
    " 2026-04-28\t",
    "2026-02-30",
    "2026-5-1",
    "0000-01-01",
    "soon",
    "",
    None,
]
PRICES = [
    Decimal(text)
    for text in (
        "0",
        "50",
        "94.99",
        "95",
        "100",
        "100",
        "100",
        "105.26",
        "105.27",
        "200",
        "1e6",
    )
]
UNIT_PRICES = [None, *map(Decimal, ("0", "0.01", "1", "1", "1.01", "1.02", "2", "900"))]
AREAS = [
    None,
    *map(Decimal, ("0", "98", "100", "100", "100", "100.25", "102", "102.01")),
]
QUERIES = [
    "",
    "?",
    "?page=9&q=&a=1#top",
    "?a=1&b=%zz&a=é+x&Page=2#",
    "?%70age=3&t=*~&=v&flag&k==&x=%C3",
    "#a?b=1",
]

CARD_TAGS = [
    "<div class='wide listing-card'>",
    "<LI CLASS=search-listing-card>",
    '<div data-testid="a-listing">',
]
CARD_PARTS = [
    *(
        "<h2> Sunny &amp; <b>bright</b>flat&nbsp;</h2>",
        "<H3></H3>",
        "<p class='x title'>sea <!-- no --> view",
    ),
    *(
        "<i class=location>North, Gate 1 ,alpha,</i>",
        "<i class=location> , </i>",
        "<i class=Location>No</i>",
    ),
    *(
        "<b class=price>4,200 EGP</b>",
        "<b data-testid=price-tag>١٢۳</b>",
        "<b class=price>1.2.3</b>",
    ),
    *(
        "<b class=price>-5",
        "<b class=price-note>9</b>",
        "<u class=area>160 m&#178;</u>",
        "<u class=area>16 m2</u>",
    ),
    *(
        "<u class='bedrooms bathrooms'>3 < 4</u>",
        "<u class=property-type></u>",
        "<u data-testid=type>villa</u>",
    ),
    *(
        "<img class=area alt='a > b'>",
        "<a name=top></a>",
        "<script>'<h2>no</h2>'</script>",
        "<br/>",
        "<span>",
    ),
    *(
        '<script data-testid="listing-price">{"a": "<b>"}</script>',
        "<STYLE>.price > b {}</STYLE>",
    ),
]


def _random_url(rng: Random) -> str:
    return rng.choice(["/offer/{}", "/offer/{}", "/OFFER/{}", "/Öffer/{}"]).format(
        rng.randrange(40)
    )


def _random_raw_fields(rng: Random) -> dict:
    return {
        "listing_id": rng.choice(["a-1", " a-2", "", None]),
        **{
            name: rng.choice(RAW_NAMES)
            for name in ("title", "city", "district", "property_type")
        },
        **{
            name: rng.choice(RAW_NUMBERS)
            for name in ("price_egp", "area_sqm", "bedrooms", "bathrooms")
        },
        "listing_date": rng.choice(RAW_DATES),
        "source_url": rng.choice(["{}", "{}", " {}\n", "\u3000{}"]).format(
            _random_url(rng)
        ),
    }


def raw_listings(rng: Random) -> list[dict]:
    edge_cases = {
        2: {"source_url": "\xa0", "price_egp": "0"},
        5: {"source_url": "/dear", "price_egp": "999999999999.995", "area_sqm": None},
        6: {
            "source_url": "/roomy",
            "price_egp": "1",
            "area_sqm": "1",
            "bedrooms": "3e9",
        },
        10: {
            "source_url": "/just-fits",
            "price_egp": "999999999999.994",
            "area_sqm": None,
        },
    }
    rows = [
        _random_raw_fields(rng) | {"batch_date": may(day)}
        for day in (1, 2, 3, 5, 6, 10, 13, 14)
        for _ in range(50)
    ]
    rows += [
        _random_raw_fields(rng) | {"batch_date": may(day)} | overrides
        for day, overrides in edge_cases.items()
    ]
    rows += [
        _random_raw_fields(rng) | {"batch_date": may(11), "price_egp": "ask"}
        for _ in range(3)
    ]
    # Deduplication drops the overflowing value in favor of a later record, so its batch still loads.
    duplicate = _random_raw_fields(rng) | {
        "batch_date": may(13),
        "source_url": "/fixed",
        "area_sqm": "1",
    }
    rows += [
        duplicate | {"price_egp": "1e13", "listing_date": "2026-05-01"},
        duplicate | {"price_egp": "1", "listing_date": ""},
    ]
    rng.shuffle(rows)
    return [row | {"ingest_seq": index} for index, row in enumerate(rows)]


def agency_listings(rng: Random) -> list[dict]:
    """Generate three deliveries a day, each with its own date format. About half the rows describe one property."""
    shared_property = {
        "city": "Alpha",
        "district": "North",
        "property_type": "Flat",
        "area_sqm": "9",
        "bedrooms": None,
    }
    rows = []
    for row in raw_listings(rng):
        delivery_id = rng.randrange(3)
        date_str = may(rng.randrange(1, 28)).strftime(
            ["%d/%m/%Y", "%b %d, %Y", "%Y-%m-%d"][delivery_id]
        )
        fields = {
            "delivery_id": delivery_id,
            "listing_date": rng.choice([date_str] * 6 + [None, "soon", "2026/05/02"]),
        }
        rows.append(
            row
            | fields
            | rng.choice([{}, shared_property | {"bathrooms": "1", "price_egp": "5"}])
        )
    return rows


def staged_listings(rng: Random) -> list[dict]:
    rows = []
    for day in (20, 21, 23, 24, 25):
        for url in sorted({_random_url(rng) for _ in range(45)}):
            city, district = rng.choice(
                [*PLACES, *PLACES[:1] * 9, ("Gamma", f"Phase {day // 2}")]
            )
            rows.append(
                {
                    "batch_date": may(day),
                    "source_listing_id": rng.choice(["a-1", "A-1", "007", "", None]),
                    "title": rng.choice(TITLES + TITLES[:1] * 8),
                    "city": city,
                    "district": district,
                    "property_type": rng.choice(
                        [*TYPES, *TYPES[:1] * 9, f"Loft {day // 2}"]
                    ),
                    "price_egp": rng.choice(
                        [100.0, 100.0, 95.0, 1.005, 0.004, 1e-9, 105.26]
                    ),
                    "area_sqm": rng.choice([None, 100.0, 100.0, 2.675]),
                    "bedrooms": rng.choice([None, 2.9, 2.9, -1.5]),
                    "bathrooms": rng.choice([None, 2147483647.5]),
                    "listing_date": may(day - rng.choice([0, 0, 0, 1, 2, 12, 60])),
                    "price_per_sqm": rng.choice([None, 1 / 3, 1.015]),
                    "source_url": url,
                }
            )
    return [
        *rows,
        rows[0]
        | {
            "batch_date": may(21),
            "source_url": "/vast",
            "city": "Never",
            "area_sqm": float("inf"),
        },
    ]


def warehouse(rng: Random) -> dict[str, list[dict]]:
    audit_fields = {"created_at": midnight(may(-100))}
    urls = sorted({_random_url(rng) for _ in range(60)}) + [
        f"/old/{index}" for index in range(500)
    ]
    listings = []
    prices = []
    price_ids = itertools.count(1, 3)
    for listing_id, url in zip(rng.sample(range(-50, 2000), len(urls)), urls):
        first_seen = rng.randrange(-90, 15, 3)
        last_seen = first_seen + rng.choice([-2, 0, 0, 1, 6, 30, 45])
        listings.append(
            {
                "listing_id": listing_id,
                "source_listing_id": rng.choice(
                    [None, None, f"a-{rng.randrange(300)}"]
                ),
                "source_url": url,
                "title": rng.choice(TITLES),
                "location_id": rng.choice([0] * 9 + [3, 6, 9, 12, 13]),
                "property_type_id": rng.choice([0] * 9 + [5, 10, 11]),
                "area_sqm": rng.choice(AREAS),
                "bedrooms": rng.choice([None] * 4 + [2] * 8 + [-1, 0, 1, 3, 4, 7]),
                "bathrooms": rng.choice([None, 1, 1, 1]),
                "first_seen_date": may(first_seen),
                "last_seen_date": may(last_seen),
                "updated_at": midnight(may(last_seen)),
                **audit_fields,
            }
        )
    for listing in [*listings, {"listing_id": 2001, "first_seen_date": may(0)}]:
        for day_offset in rng.sample(
            [-5, 0, 1, 7, 8, 28, 29, 70, 200], rng.choice([0, 1, 1, 2, 3, 6])
        ):
            prices.append(
                {
                    "price_history_id": next(price_ids),
                    "listing_id": listing["listing_id"],
                    "observed_date": listing["first_seen_date"]
                    + dt.timedelta(day_offset),
                    "price_egp": rng.choice(PRICES),
                    "price_per_sqm": rng.choice(UNIT_PRICES),
                    "created_at": midnight(may(rng.randrange(2))),
                }
            )
    return {
        "dim_location": [
            {
                "location_id": 3 * index,
                "city": city,
                "district": district,
                **audit_fields,
            }
            for index, (city, district) in enumerate(PLACES)
        ],
        "dim_property_type": [
            {"property_type_id": 5 * index, "property_type": name, **audit_fields}
            for index, name in enumerate(TYPES)
        ],
        "dim_listing": listings,
        "fact_price_history": prices,
    }


def _random_csv_text(rng: Random) -> str:
    def format_field(value: str | None) -> str:
        text = rng.choice(["", "N/A", "None"]) if value is None else value
        needs_quotes = any(char in text for char in ',"\r\n') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    header = rng.sample(RAW_COLUMNS, rng.choice([11, 11, 11, 10])) + rng.choice(
        [[], ["extra"], ["title"]]
    )
    lines = [",".join(map(format_field, header))]
    for _ in range(rng.choice([0, 1, 6, 12])):
        record = _random_raw_fields(rng) | {"title": rng.choice(TITLES), "extra": "x"}
        lines += [
            ",".join(format_field(record[name]) for name in header),
            *rng.choice([[]] * 6 + [[""], [" \t"]]),
        ]
    lines += rng.choice(
        [[]] * 14 + [['"open'], ["short"], ['" "'], ["," * 12], ['5" pipe,"a"b']]
    )
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "", "\ufeff", line_ending])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )


def listing_files(rng: Random) -> list[dict]:
    overflow_csv = "title,city,district,property_type,price_egp,area_sqm,listing_date,source_url\n,,,,1e12,,,/dear"
    contents = [
        None,
        "",
        "\ufeff\n \n",
        overflow_csv,
        *(_random_csv_text(rng) for _ in range(60)),
    ]
    return [
        {
            "file_id": 10**12 - index,
            "batch_date": may(rng.randrange(3)),
            "file_name": "a.csv",
            "content": content,
        }
        for index, content in enumerate(contents + contents[-2:])
    ]


def _random_page_html(rng: Random) -> str | None:
    def build_card(depth: int) -> str:
        opening_tag = rng.choice(CARD_TAGS)
        href = rng.choice(
            [f'="{_random_url(rng)}"'] * 6
            + [f"=' {_random_url(rng)}?a=1&amp;b=٢'", "=/plain", "=''", ""]
        )
        parts = [
            f"<A HREF{href}>see</a>",
            *rng.sample(CARD_PARTS, 9),
            *([build_card(1)] if rng.random() > 0.9 + depth else []),
        ]
        rng.shuffle(parts)
        return opening_tag + "".join(parts) + f"</{opening_tag[1:].split()[0]}>"

    body = "".join(build_card(0) for _ in range(rng.choice([0, 4, 4, 4, 8, 8, 8])))
    page = f"<!DOCTYPE html><style>h2>b{{}}</style><!-- {CARD_TAGS[0]} --><main>{body}</main><h2>Footer</h2>"
    return rng.choice(
        [page] * 12 + [page[: page.rindex("<", 0, len(page) * 3 // 4)], "", None]
    )


def generate_crawl_tables(rng: Random) -> dict[str, list[dict]]:
    runs = [{"crawl_id": 0, "run_date": may(1)}]
    pages = []
    for crawl_id in range(1, 16):
        urls = [f"https://homes.example/s{rng.choice(QUERIES)}" for _ in range(3)]
        max_pages = rng.choice([None, -1, 0, 1, 3, 3])
        runs.append(
            {
                "crawl_id": crawl_id,
                "run_date": may(1),
                "start_urls": " ,\n,".join(urls),
                "max_pages": max_pages,
            }
        )
        for url, page_number in itertools.product(urls[:2], [1, 1, 2, 4, 6]):
            page = {
                "page_id": len(pages),
                "crawl_id": crawl_id,
                "start_url": url,
                "page_number": page_number,
                "fetched_at": midnight(may(crawl_id % 4))
                + dt.timedelta(seconds=page_number - 2),
                "http_status": rng.choice([200] * 30 + [399, 400]),
                "html": _random_page_html(rng),
            }
            pages += [page] * rng.choice([0, 1, 1, 1, 1, 2])
    rng.shuffle(pages)
    return {"crawl_runs": runs, "result_pages": pages}


def write(folder: Path, seed: int) -> str:
    rng = Random(seed)
    return write_tables(
        folder,
        raw_listings=raw_listings(rng),
        staged_listings=staged_listings(rng),
        listing_files=listing_files(rng),
        **warehouse(rng),
        **generate_crawl_tables(rng),
        agency_listings=agency_listings(rng),
    )
