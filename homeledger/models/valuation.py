"""Estimate each listing's asking price and its probability of a price cut."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    floor,
    greatest,
    lit,
    min_by,
    when,
)

from homeledger.execution import materialize
from homeledger.models import learning
from homeledger.models.learning import (
    log_bucket_feature,
    categorical_feature,
    feature_tokens,
)
from homeledger.reports.history import get_listings_with_area_and_price
from homeledger.warehouse.model import Tables

# Unit prices that differ from the geometric mean by more than this factor are treated as data entry errors.
MAX_UNIT_PRICE_FACTOR = 10

# A price cut counts only if it occurs within this many days of the first price.
CUT_HORIZON_DAYS = 28
# Listings first priced fewer than this many days ago are held out of training for evaluation.
CUT_TRAINING_AGE_DAYS = 70
# L2 regularization strength for the price cut model, expressed as an equivalent number of rows.
CUT_PENALTY_ROWS = 30


def _with_price_features(tables: Tables, listings: DataFrame) -> DataFrame:
    return tables.with_location(listings, "left").withColumn(
        "traits",
        feature_tokens(
            categorical_feature("city", "city"),
            categorical_feature("location", "location_id"),
            categorical_feature("type", "property_type_id"),
            categorical_feature("bedrooms", "bedrooms"),
            categorical_feature("bathrooms", "bathrooms"),
            log_bucket_feature("area", "area_sqm", 3),
            categorical_feature("period", "period"),
        ),
    )


def estimate_asking_prices(tables: Tables) -> DataFrame:
    """Value listings that have an area and a price, using a unit price model with the newest listings held out."""
    latest_date = tables.listings.select(F.max("first_seen_date")).scalar()
    age = floor(datediff(latest_date, "first_seen_date") / learning.TEST_DAYS)
    # Held-out listings are valued at the price level of the latest training period.
    listings = get_listings_with_area_and_price(tables).withColumns(
        {"is_training": age > 0, "period": greatest(age, lit(1))}
    )
    examples = _with_price_features(tables, listings).selectExpr(
        "listing_id",
        "is_training",
        "traits",
        "area_sqm",
        "price_egp",
        "double(price_egp) / area_sqm AS unit_price",
    )
    valuations = learning.estimate_positive(
        materialize(examples, "valuation"), "unit_price", MAX_UNIT_PRICE_FACTOR
    )
    return valuations.selectExpr(
        "listing_id",
        "NOT is_training AS held_out",
        "price_egp AS actual_price",
        "estimate * area_sqm AS predicted_price",
    )


def _label_price_cuts(prices: DataFrame) -> DataFrame:
    """Return the first observation, its ``age`` and a ``cut`` label for each listing with a positive first price."""
    latest_date = prices.select(F.max("observed_date")).scalar()
    return (
        prices.selectExpr(
            "*", "min(observed_date) OVER (PARTITION BY listing_id) AS first_date"
        )
        .filter(datediff("observed_date", "first_date") <= CUT_HORIZON_DAYS)
        .groupBy("listing_id", "first_date")
        .agg(
            min_by("price_egp", "observed_date").alias("first_price"),
            min_by("price_per_sqm", "observed_date").cast("double").alias("unit_price"),
            F.min("price_egp").alias("lowest_price"),
        )
        .filter("first_price > 0")
        .withColumns(
            {
                "age": datediff(latest_date, "first_date"),
                "cut": expr("lowest_price < first_price"),
            }
        )
    )


def price_cut_risk(tables: Tables) -> DataFrame:
    """Predict the probability that each listing's first price is cut within four weeks.

    Features include the title and the first price's premium over the listing's estimated value.
    """
    age = col("age")
    role = (
        when(age < CUT_HORIZON_DAYS, "open")
        .when(age < CUT_TRAINING_AGE_DAYS, "test")
        .otherwise("train")
    )
    listings = (
        _label_price_cuts(tables.prices)
        .join(tables.listings, "listing_id")
        .withColumns({"role": role, "period": floor(age / CUT_HORIZON_DAYS)})
    )
    examples = _with_price_features(tables, listings).selectExpr(
        "listing_id",
        "role",
        "if(role = 'open', NULL, cut) AS was_cut",
        "unit_price",
        "traits",
    )
    # First prices are known from each listing's first day, so the valuation model can train on all splits.
    first_prices = materialize(examples, "first-prices").withColumn(
        "is_training", col("unit_price") > 0
    )
    valuations = learning.estimate_positive(
        first_prices, "unit_price", MAX_UNIT_PRICE_FACTOR
    )
    # Multiply by 10 so the premium is on the same scale as the other features and is regularized similarly.
    premium = expr("coalesce(10 * tanh(log(unit_price / estimate)), 0)")
    scored = valuations.select(
        "listing_id", "role", "was_cut", "traits", premium.alias("excess")
    )
    labelled = materialize(scored, "cut-risk").withColumns(
        {"is_training": col("role") == "train", "label": col("was_cut").cast("double")}
    )
    return _with_cut_probability(labelled).select(
        "listing_id", "role", "was_cut", "cut_probability"
    )


def _with_cut_probability(df: DataFrame) -> DataFrame:
    train_count, cut_count = (
        df.filter("is_training").select(count("*"), count_if("was_cut")).first()
    )
    if cut_count in (0, train_count):
        # Fall back to the smoothed base rate when the training set is empty or has only one class.
        return df.withColumn(
            "cut_probability", lit((cut_count + 1) / (train_count + 2))
        )
    features_df = learning.with_features(df).withColumnRenamed(
        "features", "trait_features"
    )
    assembled = VectorAssembler(
        inputCols=["trait_features", "excess"], outputCol="features"
    ).transform(features_df)
    classifier = LogisticRegression(
        standardization=False,
        regParam=CUT_PENALTY_ROWS / train_count,
        maxIter=25,
        tol=1e-4,
        aggregationDepth=4,
    )
    return learning.fit_and_transform(classifier, assembled).withColumn(
        "cut_probability", vector_to_array("probability")[1]
    )
