"""DuckDB reference queries for the expected output of the streaming jobs after all input is processed."""

from homeledger.plans.cleaning_sql import (
    CLEAN_COLUMNS_SQL,
    OBSERVATIONS_CTE,
    TYPED_ROWS_CTE,
    trim,
)
from homeledger.plans.loading_sql import (
    ATTRIBUTE_COLUMNS_SQL,
    LOADED_CTE,
    weekly_report_sql,
)
from homeledger.plans.reports_sql import PRICES_WITH_DIMENSIONS

STREAM_LOAD_WAREHOUSE = f"""
WITH {LOADED_CTE}
SELECT source_url, {ATTRIBUTE_COLUMNS_SQL}, count(price_egp) AS facts, sum(price_egp)::DECIMAL(24, 2) AS price_sum,
       arg_max(price_egp, observed_date) AS latest_price
FROM listings LEFT JOIN prices USING (source_url) GROUP BY ALL"""

STREAM_LATEST_LISTINGS = f"""
WITH {TYPED_ROWS_CTE}
SELECT url_key, {CLEAN_COLUMNS_SQL}, count(*) OVER (PARTITION BY url_key) AS sightings FROM sound
QUALIFY row_number() OVER (
    PARTITION BY url_key ORDER BY listing_date DESC, source_url DESC, batch_date DESC, ingest_seq DESC) = 1"""

STREAM_NEW_LISTING_VOLUME = f"""
WITH {OBSERVATIONS_CTE},
days AS (SELECT DISTINCT *, min(batch_date) OVER (PARTITION BY url_key) AS debut FROM sightings),
stored AS (SELECT lower({trim("source_url")}) AS url_key FROM dim_listing)
SELECT batch_date, count(*) AS adverts,
       count(*) FILTER (batch_date = debut AND url_key NOT IN (SELECT url_key FROM stored)) AS new_adverts
FROM days GROUP BY ALL"""

STREAM_LISTING_SPELLS = f"""
WITH {OBSERVATIONS_CTE},
days AS (
    SELECT url_key, batch_date, count(*) AS n,
           batch_date - lag(batch_date) OVER (PARTITION BY url_key ORDER BY batch_date) AS gap
    FROM sightings GROUP BY url_key, batch_date),
spells AS (SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY url_key ORDER BY batch_date) AS spell FROM days)
SELECT url_key, min(batch_date) AS spell_start, max(batch_date) AS spell_end, count(*)::INT AS days_seen,
       sum(n)::BIGINT AS sightings
FROM spells GROUP BY url_key, spell"""

STREAM_WEEKLY_PRICE_PER_SQM = weekly_report_sql(
    PRICES_WITH_DIMENSIONS, "count(price_per_sqm) AS observations,"
)

STREAM_PRICE_ALERTS = """
WITH arrivals AS (
    SELECT DATE '-infinity' AS batch_date, source_url, max(observed_date) AS listing_date,
           arg_max(price_egp, observed_date)::VARCHAR::DOUBLE AS price_egp
    FROM dim_listing JOIN fact_price_history USING (listing_id) GROUP BY source_url
    UNION ALL SELECT batch_date, source_url, listing_date, price_egp FROM staged_listings),
heeded AS (
    SELECT * FROM arrivals
    QUALIFY listing_date = max(listing_date) OVER (PARTITION BY source_url ORDER BY batch_date))
SELECT *, lag(listing_date) OVER listing AS previous_date, lag(price_egp) OVER listing AS previous_price
FROM heeded WINDOW listing AS (PARTITION BY source_url ORDER BY batch_date)
QUALIFY previous_price <> price_egp"""
