"""DuckDB reference queries for the cleaning plans."""

from homeledger.schemas import CLEAN_COLUMNS, RAW_COLUMNS

WHITESPACE_PATTERN = r"[\s\x0b\x1c-\x1f\x{85}\pZ]"
CLEAN_COLUMNS_SQL = ", ".join(CLEAN_COLUMNS)


def trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def _parse_number(expr: str) -> str:
    value = f"try_cast({trim(expr)} AS DOUBLE)"
    return rf"""CASE WHEN regexp_full_match({trim(expr)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                      AND isfinite({value}) THEN {value} END"""


def _parse_date(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({trim(expr)}, '\d{{4}}-\d\d-\d\d') AND {trim(expr)} >= '0001'
                     THEN try_cast({trim(expr)} AS DATE) END"""


def _normalize_name(expr: str, default: str = "Unknown") -> str:
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    tokens = f"regexp_extract_all(trim(regexp_replace({expr}, '{WHITESPACE_PATTERN}+', ' ', 'g')), '[{cased}]+|[^{cased}]+')"
    title_cased = (
        f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"
    )
    return f"coalesce(nullif({title_cased}, ''), '{default}')"


TYPED_ROWS_CTE = f"""
typed AS (
    SELECT *, price_egp / area_sqm AS price_per_sqm, lower(source_url) AS url_key
    FROM (
        SELECT ingest_seq, batch_date, listing_id AS source_listing_id,
               {_normalize_name("title", "Untitled Listing")} AS title, {_normalize_name("city")} AS city,
               {_normalize_name("district")} AS district, {_normalize_name("property_type")} AS property_type,
               {_parse_number("price_egp")} AS price_egp, {_parse_number("area_sqm")} AS area_sqm,
               {_parse_number("bedrooms")} AS bedrooms, {_parse_number("bathrooms")} AS bathrooms,
               coalesce({_parse_date("listing_date")}, batch_date) AS listing_date,
               nullif({trim("source_url")}, '') AS source_url, source_url AS raw_url
        FROM raw_listings)),
sound AS (SELECT * FROM typed WHERE source_url IS NOT NULL AND price_egp > 0 AND coalesce(area_sqm, 1) > 0)"""

CLEAN_ROWS_CTE = f"""{TYPED_ROWS_CTE},
clean AS (
    SELECT batch_date, {CLEAN_COLUMNS_SQL} FROM sound
    WHERE batch_date NOT IN (SELECT batch_date FROM typed WHERE source_url IS NULL)
    QUALIFY row_number() OVER (
        PARTITION BY batch_date, url_key ORDER BY listing_date DESC, source_url DESC, ingest_seq DESC) = 1)"""

OBSERVATIONS_CTE = f"""
sightings AS (SELECT batch_date, lower({trim("source_url")}) AS url_key FROM raw_listings WHERE url_key <> '')"""

CLEAN_LISTING_BATCHES = f"WITH {CLEAN_ROWS_CTE} SELECT * FROM clean"

CLEAN_CSV_ROUND_TRIP = "SELECT * FROM staged_listings"

REJECTED_LISTING_ROWS = f"""
WITH {TYPED_ROWS_CTE},
contest AS (
    SELECT ingest_seq, first_value(ingest_seq) OVER (
        PARTITION BY batch_date, url_key ORDER BY listing_date DESC, source_url DESC, ingest_seq DESC) AS kept_seq
    FROM sound)
SELECT ingest_seq, batch_date, raw_url AS source_url,
       CASE WHEN url_key IS NULL THEN 'missing_url' WHEN coalesce(price_egp, 0) <= 0 THEN 'bad_price'
            WHEN area_sqm <= 0 THEN 'bad_area' ELSE 'duplicate' END AS reason, kept_seq
FROM typed LEFT JOIN contest USING (ingest_seq) WHERE kept_seq IS DISTINCT FROM ingest_seq"""

BATCH_RECONCILIATION = f"""
SELECT raw_listings.batch_date, count(*) AS raw_rows, count(*) FILTER (reason = 'missing_url') AS missing_urls,
       count(*) FILTER (reason = 'bad_price') AS bad_prices, count(*) FILTER (reason = 'bad_area') AS bad_areas,
       count(*) FILTER (reason = 'duplicate') AS duplicates,
       if(missing_urls > 0, count(*) - count(reason), 0) AS withheld_rows,
       (SELECT count(*) FROM ({CLEAN_LISTING_BATCHES}) c WHERE c.batch_date = raw_listings.batch_date) AS clean_rows
FROM raw_listings LEFT JOIN ({REJECTED_LISTING_ROWS}) USING (ingest_seq) GROUP BY raw_listings.batch_date"""


def _dedupe_sql(dedupe_key: str) -> str:
    return f"""
SELECT *, count(*) OVER same AS group_size FROM staged_listings
WINDOW same AS (PARTITION BY batch_date, {dedupe_key})
QUALIFY row_number() OVER (same ORDER BY listing_date DESC, source_url DESC) = 1"""


DEDUPE_BY_LISTING_ID = _dedupe_sql(
    "coalesce('id ' || source_listing_id, 'url ' || source_url)"
)

DEDUPE_BY_SIGNATURE = _dedupe_sql(
    "city, district, property_type, area_sqm, bedrooms, bathrooms, price_egp"
)

_FIELD_VALUES = " UNION ALL ".join(
    f"SELECT batch_date, '{name}' AS field, {name} AS text FROM raw_listings"
    for name in RAW_COLUMNS
)

RAW_FIELD_PROFILE = f"""
SELECT batch_date, field, count(*) AS row_count, count(*) - count(text) AS null_values,
       count(*) FILTER ({trim("text")} = '') AS blank_values,
       count(*) FILTER ({trim("text")} <> '' AND CASE
           WHEN field IN ('price_egp', 'area_sqm', 'bedrooms', 'bathrooms') THEN {_parse_number("text")} IS NULL
           WHEN field = 'listing_date' THEN {_parse_date("text")} IS NULL END) AS unparsed_values,
       count(DISTINCT text) AS distinct_values, max(length(text))::INT AS max_length
FROM ({_FIELD_VALUES}) GROUP BY ALL"""

LATE_ROW_PROFILE = """
SELECT batch_date, count(*) AS row_count, count(*) FILTER (listing_date < batch_date) AS late_rows,
       greatest(max(batch_date - listing_date), 0)::INT AS max_days_late,
       count(DISTINCT listing_date) FILTER (listing_date < batch_date) AS late_dates,
       count(price_history_id) AS overwrites,
       count(*) FILTER (listing_date < first_seen_date) AS before_first_seen
FROM staged_listings LEFT JOIN dim_listing l USING (source_url)
LEFT JOIN fact_price_history f ON f.listing_id = l.listing_id AND observed_date = listing_date
GROUP BY ALL"""

BATCH_TO_BATCH_CHANGES = f"""
WITH {CLEAN_ROWS_CTE},
days AS (
    SELECT batch_date, lag(batch_date) OVER (ORDER BY batch_date) AS previous_batch_date
    FROM (SELECT DISTINCT batch_date FROM clean) QUALIFY previous_batch_date IS NOT NULL),
today AS (SELECT days.*, lower(source_url) AS url_key, price_egp FROM days JOIN clean USING (batch_date)),
earlier AS (
    SELECT days.*, lower(source_url) AS url_key, price_egp AS previous_price
    FROM days JOIN clean ON clean.batch_date = previous_batch_date)
SELECT batch_date, url_key, previous_batch_date,
       CASE WHEN previous_price IS NULL THEN 'appeared' WHEN price_egp IS NULL THEN 'vanished'
            ELSE 'repriced' END AS change, previous_price, price_egp
FROM today FULL JOIN earlier USING (batch_date, previous_batch_date, url_key)
WHERE previous_price IS DISTINCT FROM price_egp"""

LISTING_ATTRIBUTE_HISTORY = """
WITH starts AS (
    SELECT * FROM staged_listings
    QUALIFY (title, city, district, property_type, area_sqm, bedrooms, bathrooms) IS DISTINCT FROM
        lag((title, city, district, property_type, area_sqm, bedrooms, bathrooms))
        OVER (PARTITION BY source_url ORDER BY batch_date))
SELECT source_url, (row_number() OVER listing)::INT AS version, batch_date AS valid_from,
       lead(batch_date) OVER listing AS valid_to,
       title, city, district, property_type, area_sqm, bedrooms, bathrooms
FROM starts WINDOW listing AS (PARTITION BY source_url ORDER BY batch_date)"""
