"""Shared ML helpers for encoding listings as feature tokens, fitting on training rows and scoring all rows."""

from pyspark.ml import Estimator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    concat,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    transform,
    xxhash64,
)

# Listings first seen in the last TEST_DAYS days of data form the test set.
TEST_DAYS = 28

# Number of hash buckets reserved for title words. Regardless of vocabulary size, every word contributes and none
# displaces a named feature such as location or property type.
WORD_FEATURES = 2**18


def categorical_feature(name: str, *values: Column | str) -> Column:
    """Build a feature token such as ``rooms:3:2``. Null is treated as its own category."""
    return array_join(array(lit(name), *(concat(value) for value in values)), ":", "?")


def log_bucket_feature(
    name: str, value: Column | str, buckets_per_log_unit: float
) -> Column:
    """Build a feature token by bucketing a positive number on a log scale."""
    return categorical_feature(name, floor(log(value) * buckets_per_log_unit))


def feature_tokens(*named_features: Column) -> Column:
    """Return the given feature tokens plus a hashed token for each lower-cased title word."""
    words = regexp_extract_all(lower("title"), lit(r"[\p{L}\p{N}-]+"), 0)
    hashed = transform(
        words,
        lambda word: categorical_feature(
            "word", pmod(xxhash64(word), lit(WORD_FEATURES))
        ),
    )
    return concat(array(*named_features), hashed)


def is_recent(listings: DataFrame) -> Column:
    """Return whether a listing was first seen within :data:`TEST_DAYS` of the newest one in ``listings``."""
    return (
        datediff(listings.select(F.max("first_seen_date")).scalar(), "first_seen_date")
        < TEST_DAYS
    )


def collect_distinct_values(df: DataFrame) -> list:
    """Collect a single column's sorted distinct values. Cardinality must be bounded by lookup tables or a hash range."""
    return sorted(value for (value,) in df.distinct().collect())


def with_features(df: DataFrame) -> DataFrame | None:
    """Vectorize ``traits`` into ``features`` using the ``is_training`` rows' vocabulary; return None if it is empty."""
    vocabulary = collect_distinct_values(
        df.filter("is_training").select(explode("traits"))
    )
    if not vocabulary:
        return None
    return CountVectorizerModel.from_vocabulary(
        vocabulary, "traits", "features", binary=True
    ).transform(df)


def fit_and_transform(estimator: Estimator, features_df: DataFrame) -> DataFrame:
    """Fit on the ``is_training`` rows and transform all rows. Only training labels are read."""
    return estimator.fit(
        features_df.filter("is_training").select("features", "label")
    ).transform(features_df)


def estimate_positive(df: DataFrame, target: str, max_factor: float) -> DataFrame:
    """Add an ``estimate`` of a positive ``target``, using ridge regression of its logarithm on the feature tokens.

    Labels that differ from the geometric mean by more than ``max_factor`` are treated as data entry errors and
    clipped to that range. The estimate is null only if there are no training rows.
    """
    features_df = with_features(df)
    if features_df is None:
        return df.withColumn("estimate", lit(None).cast("double"))
    count, geometric_mean = (
        df.filter("is_training").select(F.count("*"), exp(avg(log(target)))).first()
    )
    clipped = least(
        greatest(target, lit(geometric_mean / max_factor)),
        lit(geometric_mean * max_factor),
    )
    # The L2 penalty is equivalent to a fixed number of rows, so it only matters for rare features.
    ridge = LinearRegression(
        solver="l-bfgs",
        standardization=False,
        regParam=1 / count,
        tol=1e-5,
        aggregationDepth=4,
    )
    return fit_and_transform(
        ridge, features_df.withColumn("label", log(clipped))
    ).withColumn("estimate", exp("prediction"))
