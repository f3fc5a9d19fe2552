"""Decompose the price per square metre into location and property type effects."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, log

from homeledger.execution import materialize
from homeledger.reports.history import summarize_prices
from homeledger.warehouse.model import Tables

# Convergence threshold for each property type's mean residual, in log price.
TOLERANCE = 1e-13

# In exact arithmetic, the conjugate gradient method would need at most one iteration per property type.
MAX_STEPS_PER_TYPE = 5


def _group_mean(key: str, value: Column) -> Column:
    """Return the mean of ``value`` over cells with the same ``key``, weighted by listing count."""
    window = Window.partitionBy(key)
    return F.sum(col("listings") * value).over(window) / F.sum("listings").over(window)


def _location_term() -> Column:
    return _group_mean("location_id", col("log_price") - col("type_term"))


def _with_type_terms(
    cells: DataFrame, type_ids: pa.ChunkedArray, terms: np.ndarray
) -> DataFrame:
    table = pa.table({"property_type_id": type_ids, "type_term": terms})
    return cells.join(cells.sparkSession.createDataFrame(table), "property_type_id")


def _aggregate_by_type(cells: DataFrame, value: Column) -> pa.Table:
    """Return each type's ``listings`` count and weighted ``total`` deviation from location means, sorted by type."""
    demeaned = cells.withColumn(
        "excess", col("listings") * (value - _group_mean("location_id", value))
    )
    totals = demeaned.groupBy("property_type_id").agg(
        F.sum("listings").alias("listings"), F.sum("excess").alias("total")
    )
    return totals.toArrow().sort_by("property_type_id")


def _solve_type_terms(cells: DataFrame) -> DataFrame:
    """Add ``type_term``, solved with the preconditioned conjugate gradient method.

    Demeaning both sides by location eliminates the location terms (Frisch and Waugh, 1933). Each iteration
    is one Spark pass over the cells, and the driver holds only a few values per property type.
    """
    totals = _aggregate_by_type(cells, col("log_price"))
    type_ids = totals["property_type_id"]
    weights = totals["listings"].to_numpy()
    residual = totals["total"].to_numpy()
    terms = np.zeros(len(weights))
    direction = 0
    squared_norm = np.inf
    for _ in range(MAX_STEPS_PER_TYPE * len(weights) + 1):
        # Re-centre the residuals: they sum to zero except for rounding error, which iterating cannot remove.
        residual = residual - weights * residual.sum() / max(weights.sum(), 1)
        errors = residual / weights
        if (np.abs(errors) <= TOLERANCE).all():
            return _with_type_terms(cells, type_ids, terms)
        direction = errors + residual @ errors / squared_norm * direction
        squared_norm = residual @ errors
        matvec = _aggregate_by_type(
            _with_type_terms(cells, type_ids, direction), col("type_term")
        )["total"].to_numpy()
        step_size = squared_norm / (direction @ matvec)
        terms = terms + step_size * direction
        residual = residual - step_size * matvec
    raise ArithmeticError("The price factors did not converge")


def location_type_factors(tables: Tables) -> DataFrame:
    """Return the geometric mean of the latest unit prices and its least-squares fit, per location and type.

    The fit pools information across the location's other types and the type's other locations, so even
    combinations with a single listing get a sensible estimate. Only the mean of each such cell is needed.
    """
    cells = (
        summarize_prices(tables.prices.filter("price_per_sqm > 0"))
        .join(tables.listings, "listing_id")
        .groupBy("location_id", "property_type_id")
        .agg(count("*").alias("listings"), avg(log("price_per_sqm")).alias("log_price"))
    )
    return _solve_type_terms(materialize(cells, "price-cells")).select(
        "location_id",
        "property_type_id",
        "listings",
        exp("log_price").alias("observed_price_per_sqm"),
        exp(_location_term() + col("type_term")).alias("fitted_price_per_sqm"),
    )
