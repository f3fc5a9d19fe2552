"""Price indices built from repeat observations of the same listings, to control for changes in the listing mix."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    exp,
    lead,
    log,
    max_by,
    months_between,
    when,
    zeroifnull,
)

from homeledger.execution import register_module_by_value
from homeledger.functions.dates import month_start, week_start
from homeledger.reports.history import add_previous_observation
from homeledger.warehouse.model import Tables

register_module_by_value(__name__)

# Price changes of more than this factor are treated as data entry errors.
MAX_RATIO = 2


def _period_prices(tables: Tables, period: Column) -> DataFrame:
    """Return each listing's last positive price per period, with its city and its previous period.

    The periods are stored in ``observed_date`` and ``previous_date``. ``log_ratio`` is null unless the two
    prices are within a factor of :data:`MAX_RATIO` of each other.
    """
    closing_prices = (
        tables.prices.where("price_egp > 0")
        .repartition("listing_id")
        .groupBy("listing_id", period.alias("period"))
        .agg(max_by("price_egp", "observed_date").alias("price_egp"))
        .withColumnRenamed("period", "observed_date")
    )
    price = col("price_egp")
    previous_price = col("previous_price")
    is_plausible = (price <= previous_price * MAX_RATIO) & (
        previous_price <= price * MAX_RATIO
    )
    return (
        add_previous_observation(closing_prices)
        .withColumn(
            "log_ratio", when(is_plausible, log(price.cast("double") / previous_price))
        )
        .join(tables.with_location(tables.listings), "listing_id")
    )


def matched_price_index(tables: Tables) -> DataFrame:
    """Chain a monthly index per city from the geometric mean price ratio of listings priced in consecutive months."""
    monthly_log_ratio = when(
        add_months("previous_date", 1) == col("observed_date"), col("log_ratio")
    )
    window = Window.partitionBy("city").orderBy("month")
    monthly_index = (
        _period_prices(tables, month_start("observed_date"))
        .groupBy("city", col("observed_date").alias("month"))
        .agg(
            count(monthly_log_ratio).alias("pairs"),
            zeroifnull(avg(monthly_log_ratio)).alias("log_link"),
        )
        .withColumns(
            {
                "price_index": 100 * exp(F.sum("log_link").over(window)),
                "silent_months": zeroifnull(
                    months_between(lead("month").over(window), "month").cast("int") - 1
                ),
            }
        )
    )
    return monthly_index.selectExpr(
        "*", "explode(sequence(0, silent_months)) AS later"
    ).selectExpr(
        "city",
        "add_months(month, later) AS month_start",
        "if(later = 0, pairs, 0) AS pairs",
        "if(later = 0, exp(log_link), 1) AS link",
        "price_index",
    )


def _fit_weekly_levels(links: pd.DataFrame) -> pd.DataFrame:
    """Solve one city's normal equations for the connected component that contains its earliest week."""
    weeks, (from_idx, to_idx) = np.unique(
        links[["previous_date", "observed_date"]].T, return_inverse=True
    )
    pair_counts, log_ratios = np.zeros((2, len(weeks), len(weeks)))
    pair_counts[from_idx, to_idx], log_ratios[from_idx, to_idx] = (
        links["pairs"],
        links["log_ratios"],
    )
    pair_counts = pair_counts + pair_counts.T

    reachable = np.arange(len(weeks)) == 0
    while (frontier := pair_counts[reachable].any(axis=0) & ~reachable).any():
        reachable |= frontier
    free_idx = np.flatnonzero(reachable)[1:]
    laplacian = np.diag(pair_counts.sum(axis=0)) - pair_counts
    log_levels = np.zeros(len(weeks))
    log_levels[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)],
        (log_ratios - log_ratios.T).sum(axis=0)[free_idx],
    )
    return pd.DataFrame(
        {
            "city": links["city"].iloc[0],
            "week_start": weeks,
            "pairs": pair_counts.sum(axis=0).astype(np.int64),
            "price_index": 100 * np.exp(log_levels),
        }
    )[reachable]


def repeat_price_index(tables: Tables) -> DataFrame:
    """Compute a weekly repeat-sales index per city (Bailey, Muth and Nourse, 1963), with the first week at 100.

    Least squares needs only the pair count and summed log ratio for each pair of weeks, so the size of each
    city's task is bounded by the number of weeks rather than the number of listings.
    """
    return (
        _period_prices(tables, week_start("observed_date"))
        .where("log_ratio IS NOT NULL")
        .groupBy("city", "previous_date", "observed_date")
        .agg(count("*").alias("pairs"), F.sum("log_ratio").alias("log_ratios"))
        .groupBy("city")
        .applyInPandas(
            _fit_weekly_levels,
            "city string, week_start date, pairs long, price_index double",
        )
    )
