"""DuckDB reference queries for the extraction plans, except those that parse HTML or malformed CSV, which SQL cannot."""

from homeledger.plans.cleaning_sql import trim

PAGES_TO_REFETCH = f"""
WITH urls AS (SELECT crawl_id, max_pages, unnest(string_split(start_urls, ',')) AS url FROM crawl_runs),
planned AS (
    SELECT DISTINCT crawl_id, {trim("url")} AS start_url,
           unnest(generate_series(1, coalesce(max_pages, 5)))::INT AS page_number
    FROM urls WHERE start_url <> ''),
fetched AS (
    SELECT crawl_id, start_url, page_number, count(DISTINCT page_id) AS attempts,
           arg_max(http_status, page_id) AS last_status, arg_max(coalesce(length(html), 0), page_id) AS size
    FROM result_pages GROUP BY ALL)
SELECT crawl_id, start_url, page_number,
       CASE WHEN last_status IS NULL THEN 'missing' WHEN last_status >= 400 THEN 'error'
            WHEN size = 0 THEN 'empty' END AS reason,
       coalesce(attempts, 0) AS attempts, last_status
FROM planned LEFT JOIN fetched USING (crawl_id, start_url, page_number) WHERE reason IS NOT NULL"""
