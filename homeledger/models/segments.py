"""Cluster listings into market segments of similar size and price level."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, get, lit, log, stddev_pop, struct

from homeledger.execution import materialize
from homeledger.reports.history import get_listings_with_area_and_price
from homeledger.warehouse.model import Tables

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def market_segments(tables: Tables, num_segments: int = 8, seed: int = 1) -> DataFrame:
    """Cluster listings that have an area and a price, using k-means on standardized log area and log unit price.

    Segments are numbered in ascending order of area.
    """
    listings = materialize(
        get_listings_with_area_and_price(tables).select(
            "listing_id", "area_sqm", "price_egp"
        ),
        "segments",
    )
    features = (log("area_sqm"), log(col("price_egp").cast("double") / col("area_sqm")))
    stats = listings.select(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled = [
        (feature - mean) / std
        for feature, (mean, std) in zip(features, stats)
        if (std or 0) > _MIN_STDDEV
    ]
    if not scaled:
        return listings.withColumn("segment", lit(0))
    feature_vector = array_to_vector(array(*scaled))

    # Many listings share the same area and price, so fitting on weighted distinct points scans far fewer rows.
    points = (
        listings.groupBy("area_sqm", "price_egp")
        .count()
        .select(feature_vector.alias("features"), "count")
    )
    kmeans = KMeans(k=num_segments, seed=seed, weightCol="count", maxIter=50, tol=0.01)
    model = kmeans.fit(points)
    segment_ids = (
        np.argsort([centroid[0] for centroid in model.clusterCenters()])
        .argsort()
        .tolist()
    )
    clustered = model.transform(listings.withColumn("features", feature_vector))
    return clustered.select(
        *listings.columns, get(lit(segment_ids), "prediction").alias("segment")
    )
