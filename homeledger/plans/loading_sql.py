"""DuckDB reference queries for the expected output of the warehouse plans.

New surrogate keys are arbitrary, so the ``*_WITHOUT_IDS`` queries omit the ID column.
"""

from homeledger.plans.cleaning_sql import CLEAN_ROWS_CTE

ATTRIBUTE_COLUMNS_SQL = """source_listing_id, title, city, district, property_type, area_sqm, bedrooms, bathrooms,
    first_seen_date, last_seen_date"""


def mean_money(amount: str) -> str:
    """Build SQL for a rounded mean in integer cents, because DuckDB averages decimals as doubles."""
    total_cents = f"sum(({amount} * 100)::BIGINT)"
    count = f"count({amount})"
    return f"((sign({total_cents}) * ((2 * abs({total_cents}) + {count}) // (2 * {count})))::BIGINT * 0.01)::DECIMAL(14, 2)"


def weekly_report_sql(observations: str, extra_columns: str = "") -> str:
    return f"""
SELECT date_trunc('week', observed_date)::DATE AS week_start, city, property_type, {extra_columns}
       {mean_money("price_per_sqm")} AS avg_price_per_sqm
FROM {observations} GROUP BY ALL HAVING count(price_per_sqm) > 0"""


def _round_to_cents(column: str, precision: int) -> str:
    """Build SQL that casts via VARCHAR to round the decimal representation rather than the binary float."""
    return f"try_cast(if(abs({column}) < 0.001, 0, {column})::VARCHAR AS DECIMAL({precision}, 2))"


def _accepted_rows_cte(source_table: str) -> str:
    return f"""
converted AS (
    SELECT * REPLACE ({_round_to_cents("price_egp", 14)} AS price_egp, {_round_to_cents("price_per_sqm", 14)} AS price_per_sqm,
                      {_round_to_cents("area_sqm", 10)} AS area_sqm, try_cast(trunc(bedrooms) AS INT) AS bedrooms,
                      try_cast(trunc(bathrooms) AS INT) AS bathrooms),
           list_count([b.price_egp, b.price_per_sqm, b.area_sqm, b.bedrooms, b.bathrooms]) AS given
    FROM {source_table} b),
checked AS (
    SELECT *, list_count([price_egp, price_per_sqm, area_sqm, bedrooms, bathrooms]) = given AS row_fits,
           bool_and(row_fits) OVER (PARTITION BY batch_date) AS batch_fits
    FROM converted),
accepted AS (SELECT *, batch_date::TIMESTAMP AT TIME ZONE 'UTC' AS loaded_at FROM checked WHERE batch_fits)"""


def _replay_batches_cte(source_table: str, on_stored: bool) -> str:
    """Build the ``listings`` and ``prices`` CTEs by replaying batches, treating stored rows as the earliest batch."""
    return f"""{_accepted_rows_cte(source_table)},
stored AS (SELECT *, DATE '-infinity' AS batch_date FROM dim_listing WHERE {on_stored}),
listing_writes AS (
    SELECT batch_date, source_url, {ATTRIBUTE_COLUMNS_SQL}, stored.created_at, updated_at
    FROM stored LEFT JOIN dim_location USING (location_id) LEFT JOIN dim_property_type USING (property_type_id)
    UNION ALL
    SELECT batch_date, source_url, source_listing_id, title, city, district, property_type, area_sqm,
           bedrooms, bathrooms, listing_date, listing_date, loaded_at, loaded_at
    FROM accepted),
listings AS (
    SELECT * REPLACE (first_value(source_listing_id) OVER so_far AS source_listing_id,
                      first_value(first_seen_date) OVER so_far AS first_seen_date,
                      first_value(created_at) OVER so_far AS created_at,
                      max(last_seen_date) OVER so_far AS last_seen_date)
    FROM listing_writes WINDOW so_far AS (PARTITION BY source_url ORDER BY batch_date)
    QUALIFY lead(batch_date) OVER so_far IS NULL),
price_writes AS (
    SELECT batch_date, source_url, observed_date, price_egp, price_per_sqm, f.created_at
    FROM fact_price_history f JOIN stored USING (listing_id)
    UNION ALL
    SELECT batch_date, source_url, listing_date, price_egp, price_per_sqm, loaded_at FROM accepted),
prices AS (
    SELECT source_url, observed_date, price_egp, price_per_sqm, first_value(created_at) OVER so_far AS created_at,
           CASE WHEN isinf(batch_date) THEN 'kept' WHEN isinf(min(batch_date) OVER so_far) THEN 'updated'
                ELSE 'inserted' END AS action
    FROM price_writes WINDOW so_far AS (PARTITION BY source_url, observed_date ORDER BY batch_date)
    QUALIFY lead(batch_date) OVER so_far IS NULL)"""


LOADED_CTE = _replay_batches_cte("staged_listings", on_stored=True)
BACKFILLED_CTE = f"{CLEAN_ROWS_CTE}, {_replay_batches_cte('clean', on_stored=False)}"

_ID_COLUMNS = {
    "dim_location": "location_id",
    "dim_property_type": "property_type_id",
    "dim_listing": "listing_id",
    "fact_price_history": "price_history_id",
}

CREATE_WAREHOUSE = " UNION ALL ".join(f"""SELECT '{table}' AS table_name,
               (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM (DESCRIBE {table})) AS column_names,
               count(*) AS row_count, min({id_column}) AS lowest_id, max({id_column}) AS highest_id
        FROM {table}""" for table, id_column in _ID_COLUMNS.items())

LOAD_WAREHOUSE = f"""
WITH {LOADED_CTE}
SELECT source_url, observed_date, price_egp, price_per_sqm, {ATTRIBUTE_COLUMNS_SQL}
FROM prices JOIN listings USING (source_url)"""

LOAD_DATABASE_WAREHOUSE = LOAD_WAREHOUSE

BACKFILL_WAREHOUSE = f"""
WITH {BACKFILLED_CTE}
SELECT source_url, {ATTRIBUTE_COLUMNS_SQL}, count(*) AS facts, sum(price_egp)::DECIMAL(24, 2) AS price_sum,
       sum(price_per_sqm)::DECIMAL(24, 2) AS unit_price_sum
FROM listings JOIN prices USING (source_url) GROUP BY ALL"""

DAILY_LISTING_RUN = f"""
WITH {CLEAN_ROWS_CTE}, {_replay_batches_cte("clean", on_stored=True)},
days AS (SELECT batch_date, count(*) AS raw_rows, count(source_url) AS urls FROM typed GROUP BY ALL),
listing_debuts AS (SELECT min(batch_date) AS debut FROM listing_writes GROUP BY source_url),
price_debuts AS (SELECT min(batch_date) AS debut FROM price_writes GROUP BY source_url, observed_date)
SELECT batch_date,
       CASE WHEN urls < raw_rows THEN 'missing_url'
            WHEN batch_date NOT IN (SELECT batch_date FROM clean) THEN 'empty'
            WHEN batch_date NOT IN (SELECT batch_date FROM accepted) THEN 'overflow' ELSE 'loaded' END AS status,
       raw_rows, (SELECT count(*) FROM accepted WHERE accepted.batch_date = days.batch_date) AS loaded_rows,
       (SELECT count(*) FROM listing_debuts WHERE debut = batch_date) AS new_listings,
       (SELECT count(*) FROM price_debuts WHERE debut = batch_date) AS new_facts
FROM days"""

RESUME_LOAD_AFTER_STOP = " UNION ALL ".join(
    f"""(
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY batch_date) AS number FROM staged_listings),
due AS (SELECT * FROM numbered WHERE {condition}),
{_replay_batches_cte("due", on_stored=True)},
facts AS (
    SELECT observed_date, price_egp FROM prices UNION ALL
    SELECT observed_date, price_egp FROM fact_price_history ANTI JOIN dim_listing USING (listing_id))
SELECT '{stage}' AS stage, observed_date, count(*) AS facts, sum(price_egp)::DECIMAL(24, 2) AS price_sum,
       (SELECT count(*) FROM listings WHERE last_seen_date = observed_date) AS listings_last_seen
FROM facts GROUP BY observed_date)"""
    for stage, condition in (
        ("stopped", "number < (SELECT ceil(max(number) / 2) FROM numbered)"),
        ("finished", "true"),
    )
)

STORAGE_CAST_CHECK = f"""
WITH {_accepted_rows_cte("staged_listings")}
SELECT batch_date, source_url, price_egp, price_per_sqm, area_sqm, bedrooms, bathrooms, row_fits, batch_fits
FROM checked"""


def _merge_dimension_sql(table: str, natural_key: str) -> str:
    return f"""
WITH {_accepted_rows_cte("staged_listings")}
SELECT {natural_key}, created_at, false AS is_new FROM {table} UNION ALL
SELECT {natural_key}, min(loaded_at), true FROM accepted ANTI JOIN {table} USING ({natural_key}) GROUP BY {natural_key}"""


LOCATIONS_WITHOUT_IDS = _merge_dimension_sql("dim_location", "city, district")

PROPERTY_TYPES_WITHOUT_IDS = _merge_dimension_sql("dim_property_type", "property_type")

LISTINGS_WITHOUT_IDS = f"WITH {LOADED_CTE} SELECT * EXCLUDE (batch_date) FROM listings"

PRICES_WITHOUT_IDS = f"WITH {LOADED_CTE} SELECT * FROM prices"

_STORED_PRICES_JOIN = """fact_price_history JOIN dim_listing USING (listing_id)
    JOIN dim_location USING (location_id) JOIN dim_property_type USING (property_type_id)"""

REFRESH_WEEKLY_REPORT = f"""
WITH {LOADED_CTE},
before AS ({weekly_report_sql(_STORED_PRICES_JOIN)}),
after AS ({weekly_report_sql("prices JOIN listings USING (source_url)")})
SELECT week_start, city, property_type, before.avg_price_per_sqm AS old_avg, after.avg_price_per_sqm AS new_avg,
       CASE WHEN old_avg IS NULL THEN 'added' WHEN new_avg IS NULL THEN 'removed'
            WHEN old_avg = new_avg THEN 'same' ELSE 'changed' END AS change
FROM before FULL JOIN after USING (week_start, city, property_type)
WHERE city IS NOT NULL AND property_type IS NOT NULL"""


def _count_rows_with_nulls(columns: str) -> str:
    return f"count(*) FILTER ({' OR '.join(f'{column} IS NULL' for column in columns.split())})"


def _count_orphans(parent_table: str) -> str:
    id_column = _ID_COLUMNS[parent_table]
    return f"count({id_column}) - count(*) FILTER ({id_column} IN (SELECT {id_column} FROM {parent_table}))"


_VIOLATION_CHECKS = (
    *(
        (table, "primary_key", f"count(*) - count(DISTINCT row({id_column}))")
        for table, id_column in _ID_COLUMNS.items()
    ),
    (
        "dim_location",
        "not_null",
        _count_rows_with_nulls("location_id city district created_at"),
    ),
    ("dim_location", "unique", "count(*) - count(DISTINCT row(city, district))"),
    (
        "dim_property_type",
        "not_null",
        _count_rows_with_nulls("property_type_id property_type created_at"),
    ),
    ("dim_property_type", "unique", "count(*) - count(DISTINCT row(property_type))"),
    (
        "dim_listing",
        "not_null",
        _count_rows_with_nulls(
            "listing_id source_url title location_id property_type_id "
            "first_seen_date last_seen_date created_at updated_at"
        ),
    ),
    ("dim_listing", "unique", "count(*) - count(DISTINCT row(source_url))"),
    ("dim_listing", "location_reference", _count_orphans("dim_location")),
    ("dim_listing", "type_reference", _count_orphans("dim_property_type")),
    (
        "fact_price_history",
        "not_null",
        _count_rows_with_nulls(
            "price_history_id listing_id observed_date price_egp created_at"
        ),
    ),
    (
        "fact_price_history",
        "unique",
        "count(*) - count(DISTINCT row(listing_id, observed_date))",
    ),
    ("fact_price_history", "listing_reference", _count_orphans("dim_listing")),
)
_RULE_RESULTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS checked_rows, {count_sql} AS violations FROM {table}"
    for table, rule, count_sql in _VIOLATION_CHECKS
)

WAREHOUSE_INTEGRITY_AUDIT = (
    f"SELECT *, violations = 0 AS passed FROM ({_RULE_RESULTS_SQL})"
)

LISTING_HISTORY_AUDIT = """
WITH findings AS (
    SELECT listing_id, source_url, price_history_id, unnest([
        if(observed_date < first_seen_date, 'before_first_seen', NULL),
        if(observed_date > last_seen_date, 'after_last_seen', NULL),
        if(price_egp <= 0, 'price_not_positive', NULL),
        if(abs(price_per_sqm::DECIMAL(24, 2) * area_sqm - price_egp) > 0.01 * abs(price_egp),
           'unit_price_mismatch', NULL),
        if(price_history_id IS NULL, 'no_facts', NULL)]) AS issue
    FROM dim_listing LEFT JOIN fact_price_history USING (listing_id))
SELECT listing_id, issue, source_url, count(price_history_id) AS facts
FROM findings WHERE issue IS NOT NULL GROUP BY ALL"""

MERGE_CASE_VARIANT_LISTINGS = """
WITH members AS (
    SELECT listing_id, last_seen_date, first_value(listing_id) OVER (
        PARTITION BY lower(source_url) ORDER BY first_seen_date, listing_id) AS survivor
    FROM dim_listing),
united AS (SELECT survivor, max(last_seen_date) AS last_seen, count(*) AS merged_listings FROM members GROUP BY ALL),
kept AS (
    SELECT survivor, price_egp FROM fact_price_history JOIN members USING (listing_id)
    QUALIFY row_number() OVER (
        PARTITION BY survivor, observed_date ORDER BY created_at DESC, price_history_id DESC) = 1)
SELECT listing_id, source_url, first_seen_date, last_seen AS last_seen_date, merged_listings,
       count(price_egp) AS facts, sum(price_egp)::DECIMAL(24, 2) AS price_sum
FROM dim_listing JOIN united ON listing_id = survivor LEFT JOIN kept USING (survivor) GROUP BY ALL"""

COMPACT_WAREHOUSE = f"""
WITH {LOADED_CTE},
held(table_name, month, value) AS (
    SELECT 'fact_price_history', strftime(observed_date, '%Y-%m'), price_egp FROM prices
    UNION ALL SELECT 'fact_price_history', strftime(observed_date, '%Y-%m'), price_egp
              FROM fact_price_history ANTI JOIN dim_listing USING (listing_id)
    UNION ALL SELECT 'dim_listing', strftime(last_seen_date, '%Y-%m'), area_sqm FROM listings
    UNION ALL SELECT 'dim_location', 'all', NULL
              FROM (SELECT city, district FROM dim_location UNION SELECT city, district FROM accepted)
    UNION ALL SELECT 'dim_property_type', 'all', NULL
              FROM (SELECT property_type FROM dim_property_type UNION SELECT property_type FROM accepted))
SELECT table_name, month, count(*) AS row_count, count(*) AS stored_rows, sum(value)::DECIMAL(24, 2) AS value_sum
FROM held GROUP BY ALL"""

REPAIR_WAREHOUSE_REFERENCES = """
WITH judged AS (
    SELECT listing_id, source_url,
           CASE WHEN location_id NOT IN (SELECT location_id FROM dim_location) THEN 'missing_location'
                WHEN property_type_id NOT IN (SELECT property_type_id FROM dim_property_type) THEN 'missing_type'
           END AS reason
    FROM dim_listing)
SELECT 'dim_listing' AS table_name, listing_id AS row_id, * FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT 'fact_price_history', price_history_id, listing_id, source_url,
       if(reason IS NULL, 'missing_listing', 'listing_set_aside')
FROM fact_price_history LEFT JOIN judged USING (listing_id) WHERE source_url IS NULL OR reason IS NOT NULL"""
