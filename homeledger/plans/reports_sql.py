"""DuckDB reference queries for the expected output of the report plans."""

from homeledger.plans.loading_sql import BACKFILLED_CTE, mean_money, weekly_report_sql

LISTINGS_WITH_DIMENSIONS = "dim_listing JOIN dim_location USING (location_id) JOIN dim_property_type USING (property_type_id)"
LISTINGS_WITH_LOCATION = "dim_listing JOIN dim_location USING (location_id)"
PRICES_WITH_DIMENSIONS = (
    f"{LISTINGS_WITH_DIMENSIONS} JOIN fact_price_history USING (listing_id)"
)
PRICES_WITH_LOCATION = (
    f"{LISTINGS_WITH_LOCATION} JOIN fact_price_history USING (listing_id)"
)
WEEK_START = "date_trunc('week', observed_date)::DATE"
HISTORY_WINDOW = "WINDOW history AS (PARTITION BY listing_id ORDER BY observed_date)"


def median_money(amount: str) -> str:
    """Return SQL for an exact median using whole cents as doubles, as DuckDB truncates decimal medians to 2 places."""
    return f"median(({amount} * 100)::BIGINT::DOUBLE) / 100"


def latest_facts_sql(condition: str = "true") -> str:
    return f"""(SELECT listing_id, price_egp, price_per_sqm FROM fact_price_history WHERE {condition}
                QUALIFY observed_date = max(observed_date) OVER (PARTITION BY listing_id))"""


def _median_report_sql(from_clause: str) -> str:
    return f"""
SELECT city, property_type, {median_money("price_egp")} AS median_price_egp, count(*) AS observations
FROM {from_clause} GROUP BY ALL ORDER BY median_price_egp DESC, city, property_type"""


MEDIAN_PRICE_BY_CITY_TYPE = _median_report_sql(PRICES_WITH_DIMENSIONS)

RAW_TO_MEDIAN_REPORT = f"WITH {BACKFILLED_CTE} {_median_report_sql('listings JOIN prices USING (source_url)')}"

WEEKLY_PRICE_PER_SQM = f"{weekly_report_sql(PRICES_WITH_DIMENSIONS)} ORDER BY ALL"

REPRICED_LISTINGS = """
SELECT source_url, title, len(prices) AS distinct_prices,
       list_min(prices) AS lowest_price, list_max(prices) AS highest_price
FROM (SELECT listing_id, list(DISTINCT price_egp) AS prices FROM fact_price_history GROUP BY ALL)
JOIN dim_listing USING (listing_id) WHERE len(prices) > 1 ORDER BY distinct_prices DESC, source_url"""

WEEKLY_NEW_LISTINGS = """
SELECT date_trunc('week', first_seen_date)::DATE AS week_start, count(*) AS new_listings
FROM dim_listing GROUP BY ALL"""

MARKET_ROLLUP = f"""
SELECT CASE grouping(city, district, property_type)
           WHEN 0 THEN 'type' WHEN 1 THEN 'district' WHEN 3 THEN 'city' ELSE 'market' END AS level,
       city, district, property_type, count(*) AS observations, count(DISTINCT listing_id) AS listings,
       {median_money("price_egp")} AS median_price, {mean_money("price_per_sqm")} AS avg_price_per_sqm
FROM {PRICES_WITH_DIMENSIONS} GROUP BY ROLLUP (city, district, property_type) HAVING count(*) > 0"""

DISTRICT_PRICE_RANKING = f"""
WITH listings AS (SELECT * FROM {LISTINGS_WITH_LOCATION} JOIN {latest_facts_sql("price_per_sqm IS NOT NULL")} USING (listing_id)),
districts AS (
    SELECT city, district, count(*) AS listings, {median_money("price_per_sqm")} AS district_median
    FROM listings GROUP BY ALL),
cities AS (SELECT city, {median_money("price_per_sqm")} AS city_median FROM listings GROUP BY ALL)
SELECT *, (rank() OVER (PARTITION BY city ORDER BY district_median DESC))::INT AS price_rank,
       district_median / nullif(city_median, 0) AS ratio_to_city
FROM districts JOIN cities USING (city)"""

PRICE_BY_BEDROOMS = f"""
SELECT city, property_type, count(*) AS listings,
       {median_money("if(bedrooms = 1, price_egp, NULL)")} AS beds_1,
       {median_money("if(bedrooms = 2, price_egp, NULL)")} AS beds_2,
       {median_money("if(bedrooms = 3, price_egp, NULL)")} AS beds_3,
       {median_money("if(bedrooms = 4, price_egp, NULL)")} AS beds_4,
       {median_money("if(bedrooms >= 5, price_egp, NULL)")} AS beds_5_plus,
       {median_money("if(bedrooms > 0, NULL, price_egp)")} AS beds_other
FROM {LISTINGS_WITH_DIMENSIONS} JOIN {latest_facts_sql()} USING (listing_id) GROUP BY ALL"""

PRICE_BAND_DISTRIBUTION = f"""
WITH bands AS (
    SELECT city, floor(price_egp / 1000000)::BIGINT * 1000000 AS band_start, count(*) AS listings
    FROM {LISTINGS_WITH_LOCATION} JOIN {latest_facts_sql()} USING (listing_id) GROUP BY ALL)
SELECT *, listings / sum(listings) OVER (PARTITION BY city) AS share,
       sum(listings) OVER (PARTITION BY city ORDER BY band_start)
           / sum(listings) OVER (PARTITION BY city) AS cumulative_share
FROM bands"""

UNIT_PRICE_OUTLIERS = f"""
WITH observations AS (SELECT *, (price_per_sqm * 100)::BIGINT::DOUBLE AS cents FROM {PRICES_WITH_DIMENSIONS}),
quartiles AS (
    SELECT city, property_type, quantile_cont(cents, 0.25) AS low, quantile_cont(cents, 0.75) AS high
    FROM observations GROUP BY ALL)
SELECT listing_id, observed_date, city, property_type, price_per_sqm, low / 100 AS q1, high / 100 AS q3,
       if(cents < low, 'low', 'high') AS side
FROM observations JOIN quartiles USING (city, property_type)
WHERE cents NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)"""

ROLLING_PRICE_TREND = f"""
WITH weeks AS (
    SELECT {WEEK_START} AS week_start, city, property_type, sum(price_per_sqm)::DOUBLE AS total, count(*) AS n
    FROM {PRICES_WITH_DIMENSIONS} WHERE price_per_sqm IS NOT NULL GROUP BY ALL)
SELECT this.week_start, city, property_type, any_value(this.total / this.n) AS week_avg,
       sum(past.total) / sum(past.n) AS four_week_avg, sum(past.n)::BIGINT AS four_week_observations,
       any_value(this.total / this.n / nullif(past.total / past.n, 0))
           FILTER (past.week_start = this.week_start - 7) AS week_ratio
FROM weeks this JOIN weeks past USING (city, property_type)
WHERE this.week_start - past.week_start BETWEEN 0 AND 21 GROUP BY ALL"""

WEEKLY_PRICE_CUTS = f"""
WITH moves AS (SELECT *, lag(price_egp) OVER history AS before FROM {PRICES_WITH_LOCATION} {HISTORY_WINDOW})
SELECT {WEEK_START} AS week_start, city, count(*) AS comparisons,
       count(*) FILTER (price_egp < before) AS cuts, count(*) FILTER (price_egp > before) AS rises,
       median((before - price_egp) / before) FILTER (price_egp < before) AS median_cut
FROM moves WHERE before > 0 GROUP BY ALL"""

MONTH_END_MARKET = f"""
WITH months AS (
    SELECT *, last_day(unnest(generate_series(
        date_trunc('month', first_seen_date), last_seen_date, INTERVAL 1 MONTH))) AS month_end
    FROM {LISTINGS_WITH_DIMENSIONS})
SELECT month_end, city, property_type, count(*) AS listings, {median_money("price_egp")} AS median_price,
       sum(price_egp)::DECIMAL(24, 2) AS total_value
FROM months m ASOF JOIN fact_price_history f ON f.listing_id = m.listing_id AND observed_date <= month_end
WHERE month_end <= last_seen_date GROUP BY ALL"""

CURRENT_ASKING_PRICES = """
SELECT listing_id, source_url, city, district, property_type, max(observed_date) AS latest_date,
       last(price_egp ORDER BY observed_date) AS price_egp,
       last(price_per_sqm ORDER BY observed_date) AS price_per_sqm,
       first(price_egp ORDER BY observed_date) AS first_price, count(*) AS observations
FROM fact_price_history JOIN dim_listing USING (listing_id)
LEFT JOIN dim_location USING (location_id) LEFT JOIN dim_property_type USING (property_type_id)
GROUP BY ALL"""

PRICE_CHANGE_EVENTS = f"""
WITH steps AS (
    SELECT *, lag(observed_date) OVER history AS previous_date, lag(price_egp) OVER history AS previous_price
    FROM fact_price_history {HISTORY_WINDOW})
SELECT listing_id, observed_date, (row_number() OVER history)::INT AS change_number, previous_date,
       previous_price, price_egp, price_egp - previous_price AS change_egp,
       price_egp / nullif(previous_price, 0) AS price_ratio
FROM steps WHERE price_egp <> previous_price {HISTORY_WINDOW}"""

PRICE_PERIODS = f"""
WITH runs AS (
    SELECT *, lead(observed_date) OVER history AS next_date, row_number() OVER history
        - row_number() OVER (PARTITION BY listing_id, price_egp ORDER BY observed_date) AS run
    FROM fact_price_history {HISTORY_WINDOW})
SELECT listing_id, min(observed_date) AS valid_from, last(next_date ORDER BY observed_date) AS valid_to,
       max(observed_date) AS last_observed, price_egp, count(*) AS observations
FROM runs GROUP BY listing_id, price_egp, run"""

TOP_PRICE_DROPS = f"""
WITH listings AS (
    SELECT city, listing_id, source_url, max(price_egp) AS peak_price,
           arg_max(price_egp, observed_date) AS latest_price
    FROM {PRICES_WITH_LOCATION} GROUP BY ALL),
drops AS (
    SELECT *, ((peak_price - latest_price) * 100)::BIGINT / (peak_price * 100)::BIGINT AS drop_share
    FROM listings WHERE latest_price > 0 AND latest_price < peak_price AND 2 * latest_price >= peak_price)
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY drop_share DESC, listing_id))::INT AS position,
       listing_id, source_url, peak_price, latest_price, drop_share
FROM drops QUALIFY position <= 10"""

WEEKLY_ACTIVE_INVENTORY = f"""
WITH spans AS (
    SELECT city, date_trunc('week', first_seen_date) AS arrives, date_trunc('week', last_seen_date) AS leaves
    FROM {LISTINGS_WITH_LOCATION} WHERE first_seen_date <= last_seen_date),
weeks AS (SELECT *, unnest(generate_series(arrives, leaves, INTERVAL 7 DAY))::DATE AS week_start FROM spans)
SELECT week_start, city, count(*) AS active_listings, count(*) FILTER (week_start = arrives) AS new_listings,
       count(*) FILTER (week_start = leaves) AS last_seen_listings
FROM weeks GROUP BY ALL"""

DAYS_ON_MARKET = f"""
SELECT city, property_type, count(*) AS listings, avg(days) AS mean_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days, max(days)::INT AS max_days
FROM (SELECT *, last_seen_date - first_seen_date + 1 AS days FROM {LISTINGS_WITH_DIMENSIONS}) WHERE days > 0 GROUP BY ALL"""

LISTING_SURVIVAL_CURVE = """
WITH listings AS (
    SELECT property_type, (last_seen_date - first_seen_date + 1)::INT AS days,
           (SELECT max(last_seen_date) FROM dim_listing) - last_seen_date > 28 AS has_ended
    FROM dim_listing JOIN dim_property_type USING (property_type_id) WHERE first_seen_date <= last_seen_date),
steps AS (
    SELECT property_type, days,
           (sum(count(*)) OVER (PARTITION BY property_type ORDER BY days DESC))::BIGINT AS at_risk,
           count(*) FILTER (has_ended) AS ended, count(*) FILTER (NOT has_ended) AS running
    FROM listings GROUP BY property_type, days)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY property_type ORDER BY days) AS survival FROM steps"""
