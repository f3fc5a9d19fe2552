"""Impute missing listing attributes."""

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, lit, when, zeroifnull

from homeledger.execution import materialize
from homeledger.models import learning
from homeledger.models.learning import (
    log_bucket_feature,
    categorical_feature,
    feature_tokens,
)
from homeledger.schemas import UNKNOWN
from homeledger.warehouse.model import Tables

# Areas that differ from the geometric mean by more than this factor are treated as data entry errors.
MAX_AREA_FACTOR = 20


def _assign_split(is_missing: Column, listings: DataFrame, missing_role: str) -> Column:
    return (
        when(is_missing, missing_role)
        .when(learning.is_recent(listings), "test")
        .otherwise("train")
    )


def _build_examples(
    listings: DataFrame, target: str, role: Column, tokens: Column
) -> DataFrame:
    examples = listings.select(
        "listing_id", role.alias("role"), target, tokens.alias("traits")
    )
    return materialize(examples, "examples").withColumn(
        "is_training", col("role") == "train"
    )


def estimate_areas(listings: DataFrame) -> DataFrame:
    """Estimate every listing's area from its property type, room counts, location and title."""
    tokens = feature_tokens(
        categorical_feature("type", "property_type_id"),
        categorical_feature("location", "location_id"),
        categorical_feature("rooms", "bedrooms", "bathrooms"),
        categorical_feature("type-bedrooms", "property_type_id", "bedrooms"),
        categorical_feature("type-bathrooms", "property_type_id", "bathrooms"),
    )
    role = _assign_split(zeroifnull("area_sqm") <= 0, listings, "missing")
    examples = _build_examples(listings, "area_sqm", role, tokens)
    predictions = learning.estimate_positive(examples, "area_sqm", MAX_AREA_FACTOR)
    return predictions.selectExpr(
        "listing_id", "role", "area_sqm", "estimate AS estimated_area"
    )


def infer_property_types(tables: Tables) -> DataFrame:
    """Predict every listing's property type with naive Bayes on its title, area, room counts and location."""
    tokens = feature_tokens(
        categorical_feature("location", "location_id"),
        categorical_feature("rooms", "bedrooms", "bathrooms"),
        log_bucket_feature("area", "area_sqm", 4),
    )
    role = _assign_split(col("property_type") == UNKNOWN, tables.listings, "unknown")
    examples = _build_examples(
        tables.with_type(tables.listings), "property_type", role, tokens
    )
    columns = ("listing_id", "role", "property_type")

    known_types = learning.collect_distinct_values(
        examples.filter("is_training").select("property_type")
    )
    if not known_types:
        return examples.select(
            *columns, lit(None).cast("string").alias("predicted_type")
        )
    type_array = lit(known_types)
    labelled = examples.withColumn(
        "label", array_position(type_array, col("property_type")) - 1.0
    )
    predictions = learning.fit_and_transform(
        NaiveBayes(smoothing=0.1), learning.with_features(labelled)
    )
    return predictions.select(
        *columns, get(type_array, col("prediction").cast("int")).alias("predicted_type")
    )
