"""DuckDB reference queries for the matching plans. Brute-force pairwise comparison is acceptable for validation."""

from homeledger.plans.reports_sql import PRICES_WITH_LOCATION, latest_facts_sql

_PRICED_LISTINGS_CTE = f"priced AS (SELECT * FROM dim_listing JOIN {latest_facts_sql()} USING (listing_id))"
_SAME_ROOMS_CONDITION = "a.bedrooms IS NOT DISTINCT FROM b.bedrooms AND a.bathrooms IS NOT DISTINCT FROM b.bathrooms"

NEAR_DUPLICATE_LISTINGS = f"""
WITH {_PRICED_LISTINGS_CTE}, homes AS (SELECT * FROM priced WHERE area_sqm > 0 AND price_egp > 0)
SELECT a.listing_id, count(*) AS matches,
       arg_min(b.listing_id, (abs(a.price_egp - b.price_egp), b.listing_id)) AS closest_listing_id
FROM homes a JOIN homes b USING (location_id, property_type_id)
WHERE a.listing_id <> b.listing_id AND {_SAME_ROOMS_CONDITION} AND abs(a.area_sqm - b.area_sqm) <= 2
  AND least(a.price_egp, b.price_egp) >= 0.95 * greatest(a.price_egp, b.price_egp)
  AND a.first_seen_date <= b.last_seen_date AND b.first_seen_date <= a.last_seen_date
GROUP BY ALL"""

COMPARABLE_LISTINGS = f"""
WITH {_PRICED_LISTINGS_CTE},
pairs AS (
    SELECT a.listing_id, b.listing_id AS comparable_id, abs(a.area_sqm - b.area_sqm) AS area_gap,
           b.price_egp AS comparable_price
    FROM priced a JOIN priced b USING (location_id, property_type_id)
    WHERE a.listing_id <> b.listing_id AND area_gap IS NOT NULL)
SELECT listing_id,
       (row_number() OVER (PARTITION BY listing_id ORDER BY area_gap, comparable_id))::INT AS position,
       comparable_id, area_gap, comparable_price
FROM pairs QUALIFY position <= 5"""

RESOLVE_PROPERTY_IDENTITY = f"""
WITH RECURSIVE {_PRICED_LISTINGS_CTE},
spokes AS (
    SELECT listing_id, min(listing_id) OVER (PARTITION BY lower(source_url)) AS hub FROM dim_listing
    UNION SELECT listing_id, min(listing_id) OVER (PARTITION BY source_listing_id)
    FROM dim_listing WHERE source_listing_id IS NOT NULL
    UNION SELECT listing_id, min(listing_id) OVER (
        PARTITION BY location_id, property_type_id, area_sqm, bedrooms, bathrooms, price_egp)
    FROM priced),
links AS (SELECT listing_id AS a, hub AS b FROM spokes UNION SELECT hub, listing_id FROM spokes),
reached(listing_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION SELECT b, origin FROM reached JOIN links ON a = listing_id WHERE b > origin)
SELECT listing_id, min(origin) AS property_id, count(*) OVER (PARTITION BY min(origin)) AS property_size
FROM reached GROUP BY listing_id"""

RELISTING_CHAINS = f"""
WITH RECURSIVE homes AS (
    SELECT * FROM dim_listing JOIN (
        SELECT listing_id, arg_min(price_egp, observed_date) AS opening, arg_max(price_egp, observed_date) AS closing
        FROM fact_price_history GROUP BY ALL) USING (listing_id)
    WHERE area_sqm IS NOT NULL AND first_seen_date <= last_seen_date),
links AS (
    SELECT b.listing_id, first(a.listing_id ORDER BY a.last_seen_date DESC, a.listing_id) AS predecessor_id
    FROM homes a JOIN homes b USING (location_id, property_type_id, area_sqm)
    WHERE {_SAME_ROOMS_CONDITION} AND a.closing = b.opening AND b.first_seen_date - a.last_seen_date BETWEEN 1 AND 30
    GROUP BY ALL),
chains(listing_id, predecessor_id, original_id, reposts, since) AS (
    SELECT listing_id, NULL::BIGINT, listing_id, 0, first_seen_date FROM homes ANTI JOIN links USING (listing_id)
    UNION ALL
    SELECT links.listing_id, links.predecessor_id, original_id, reposts + 1, since
    FROM chains JOIN links ON links.predecessor_id = chains.listing_id)
SELECT listing_id, predecessor_id, original_id, reposts, (last_seen_date - since + 1)::INT AS total_days
FROM chains JOIN homes USING (listing_id)"""

MATCHED_PRICE_INDEX = f"""
WITH monthly AS (
    SELECT city, listing_id, date_trunc('month', observed_date)::DATE AS month_start,
           arg_max(price_egp, observed_date) AS price
    FROM {PRICES_WITH_LOCATION} WHERE price_egp > 0 GROUP BY ALL),
calendar AS (
    SELECT city, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM monthly GROUP BY city),
ratios AS (
    SELECT city, b.month_start, b.price / a.price AS ratio
    FROM monthly a JOIN monthly b USING (city, listing_id)
    WHERE a.month_start + INTERVAL 1 MONTH = b.month_start AND b.price BETWEEN 0.5 * a.price AND 2 * a.price),
links AS (
    SELECT city, month_start, count(ratio) AS pairs, coalesce(geomean(ratio), 1) AS link
    FROM calendar LEFT JOIN ratios USING (city, month_start) GROUP BY ALL)
SELECT *, 100 * product(link) OVER (PARTITION BY city ORDER BY month_start) AS price_index FROM links"""
