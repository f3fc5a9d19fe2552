"""Forecast each city's weekly median price per square metre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    greatest,
    lit,
    log,
    zeroifnull,
)

from homeledger.execution import materialize
from homeledger.functions.dates import week_start
from homeledger.operators.quantiles import exact_median
from homeledger.warehouse.model import Tables

# Weekly weights decay with this half-life. The minimum weight retains cities that have no recent data.
HALF_LIFE_WEEKS = 12
MIN_WEIGHT = 1e-6

# Typical weekly change in log price. The noisier a slope is relative to this, the more it shrinks toward zero.
TYPICAL_TREND = 0.005
# Noise is the residual variance plus this per-observation variance, which covers cities with few weeks of data.
OBSERVATION_VARIANCE = 0.125
# Listings stay active for weeks, so weekly medians are autocorrelated; this many count as one independent sample.
WEEKS_PER_SAMPLE = 2


def _fit_trend_lines(history: DataFrame) -> DataFrame:
    """Fit a trend line per city, as a ``slope`` through the point (``t`` weeks from the origin, log price ``y``)."""
    week = datediff("week_start", "origin") / 7
    log_price = log("actual")
    weight = col("observations") * greatest(
        F.pow(2, week / HALF_LIFE_WEEKS), lit(MIN_WEIGHT)
    )
    terms = {
        "t": week,
        "y": log_price,
        "tt": week * week,
        "ty": week * log_price,
        "yy": log_price * log_price,
    }
    weighted_means = (
        (F.sum(weight * term) / F.sum(weight)).alias(name)
        for name, term in terms.items()
    )
    noise_sql = (
        f"scatter * {WEEKS_PER_SAMPLE} / weeks + {OBSERVATION_VARIANCE} / weight"
    )
    return (
        history.groupBy("city", "origin")
        .agg(count("*").alias("weeks"), F.sum(weight).alias("weight"), *weighted_means)
        .selectExpr(
            "*", "ty - t * y AS covariance", "greatest(tt - t * t, 1e-9) AS spread"
        )
        .selectExpr(
            "*", "greatest(yy - y * y - covariance * covariance / spread, 0) AS scatter"
        )
        .selectExpr(
            "*",
            f"covariance / (spread + ({noise_sql}) / pow({TYPICAL_TREND}, 2)) AS slope",
        )
    )


def weekly_price_forecast(
    tables: Tables, test_weeks: int = 4, weeks_ahead: int = 4
) -> DataFrame:
    """Forecast the latest ``test_weeks``, which are held out of training, and the following ``weeks_ahead``.

    The model is a linear trend fitted to each city's log medians, weighted by observation count and recency.
    """
    observed = tables.prices.filter("price_per_sqm > 0").join(
        tables.with_location(tables.listings), "listing_id"
    )
    weekly = observed.withColumn("week_start", week_start("observed_date"))
    medians = materialize(
        exact_median(weekly, ["city", "week_start"], "price_per_sqm", "actual"),
        "weekly-medians",
    )

    test_start = date_sub(
        medians.select(F.max("week_start")).scalar(), 7 * (test_weeks - 1)
    )
    trends = _fit_trend_lines(
        medians.withColumn("origin", test_start).filter("week_start < origin")
    )
    forecasts = trends.selectExpr(
        "*", f"explode(sequence(0, {test_weeks + weeks_ahead - 1})) AS ahead"
    ).selectExpr(
        "city",
        "date_add(origin, 7 * ahead) AS week_start",
        "exp(y + slope * (ahead - t)) AS forecast",
    )
    return forecasts.join(medians, ["city", "week_start"], "left").select(
        "city",
        "week_start",
        zeroifnull("observations").alias("observations"),
        "actual",
        "forecast",
    )
