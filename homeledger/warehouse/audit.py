"""Data quality checks for constraints that a database would enforce but plain files cannot."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from homeledger.warehouse.model import (
    FOREIGN_KEYS,
    NULLABLE_COLUMNS,
    TABLES,
    Table,
    Tables,
)

# Unit price times area may differ from the price by a relative error of up to 1 / UNIT_PRICE_TOLERANCE.
UNIT_PRICE_TOLERANCE = 100


def _build_audit_rows(
    table: Table, counts_df: DataFrame, **violations: Column
) -> DataFrame:
    """Build one audit row per rule from pre-aggregated rows with a ``count`` column."""
    totals = counts_df.agg(
        lit(table.name).alias("table_name"),
        zeroifnull(F.sum("count")).alias("checked_rows"),
        *(
            zeroifnull(F.sum(violation_count)).alias(rule)
            for rule, violation_count in violations.items()
        ),
    )
    return totals.unpivot(
        ["table_name", "checked_rows"], list(violations), "rule", "violations"
    )


def _aggregate_by_foreign_key(
    counts_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Sum ``count`` and ``repeats`` by foreign key. ``dangling`` counts the rows with no match in ``parent_df``."""
    # Aggregating the union avoids a join, and partial aggregation reduces hot keys before the shuffle.
    combined_df = counts_df.select(key, "count", "repeats").union(
        parent_df.selectExpr(key, "0", "0")
    )
    orphan_count = when((F.min("count") > 0) & isnotnull(key), F.sum("count"))
    sum_exprs = (F.sum(name).alias(name) for name in ("count", "repeats"))
    return combined_df.groupBy(key).agg(*sum_exprs, orphan_count.alias("dangling"))


def _check_foreign_key(
    tables: Tables, rule: str, table: Table, parent: Table
) -> DataFrame:
    counts_df = tables[table].selectExpr(parent.id_column, "1 AS count", "0 AS repeats")
    return _build_audit_rows(
        table,
        _aggregate_by_foreign_key(counts_df, tables[parent], parent.id_column),
        **{rule: col("dangling")},
    )


def _build_report(results: Iterable[DataFrame]) -> DataFrame:
    columns = (
        "table_name",
        "rule",
        "checked_rows",
        "violations",
        "violations = 0 AS passed",
    )
    return reduce(DataFrame.union, results).selectExpr(*columns)


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Return only the foreign key rows of the :func:`check_integrity` report."""
    return _build_report(
        _check_foreign_key(tables, *foreign_key) for foreign_key in FOREIGN_KEYS
    )


def check_integrity(tables: Tables) -> DataFrame:
    """Return the violation count for each table and rule (not null, primary key, unique, foreign keys).

    Prices are scanned twice: once for nulls and primary keys, and once for natural keys and foreign keys.
    """
    duplicate_count, results = col("count") - 1, []
    for table in TABLES:
        has_missing_value = greatest(
            *(
                isnull(name)
                for name in table.schema.names
                if name not in NULLABLE_COLUMNS
            )
        )
        count_exprs = count("*").alias("count"), count_if(has_missing_value).alias(
            "nulls"
        )
        id_counts = tables[table].groupBy(table.id_column).agg(*count_exprs)
        results.append(
            _build_audit_rows(
                table, id_counts, not_null=col("nulls"), primary_key=duplicate_count
            )
        )

        key_counts = (
            tables[table]
            .groupBy(*table.natural_key)
            .count()
            .withColumn("repeats", duplicate_count)
        )
        rules = {"unique": col("repeats")}
        for rule, child, parent in FOREIGN_KEYS:
            if child is table and parent.id_column in table.natural_key:
                key_counts, rules[rule] = _aggregate_by_foreign_key(
                    key_counts, tables[parent], parent.id_column
                ), col("dangling")
            elif child is table:
                results.append(_check_foreign_key(tables, rule, table, parent))
        results.append(_build_audit_rows(table, key_counts, **rules))
    return _build_report(results)


def check_listing_history(tables: Tables) -> DataFrame:
    """Check listings against their price history and return the number of affected facts per listing and issue."""
    observed_date = col("observed_date")
    price = col("price_egp")
    implied_price = col("price_per_sqm") * col("area_sqm")
    issues = {
        "before_first_seen": observed_date < col("first_seen_date"),
        "after_last_seen": observed_date > col("last_seen_date"),
        "price_not_positive": price <= 0,
        "unit_price_mismatch": F.abs(implied_price - price) * UNIT_PRICE_TOLERANCE
        > F.abs(price),
        "no_facts": isnull(observed_date),
    }
    return (
        tables.listings.join(tables.prices, "listing_id", "left")
        .filter(greatest(*issues.values()))
        .groupBy("listing_id", "source_url")
        .agg(*(count_if(condition).alias(issue) for issue, condition in issues.items()))
        .unpivot(["listing_id", "source_url"], list(issues), "issue", "rows")
        .filter("rows > 0")
        .select(
            "listing_id",
            "issue",
            "source_url",
            when(col("issue") == "no_facts", 0).otherwise(col("rows")).alias("facts"),
        )
    )
