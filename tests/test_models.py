"""Test models against dense least-squares solutions and holdout baselines, and check for data leakage."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, upper, when

from homeledger.models import factors, forecast, gaps, valuation
from homeledger.plans import inputs, models
from homeledger.plans.reports_sql import (
    PRICES_WITH_LOCATION,
    WEEK_START,
    latest_facts_sql,
    median_money,
)
from homeledger.warehouse.model import LISTINGS, PRICES, Tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    may,
    run_sql,
    write_tables,
)

RECENT_PREDICATE = (
    "(SELECT max(first_seen_date) FROM dim_listing) - first_seen_date < 28"
)
VALID_LISTINGS_SQL = f"dim_listing JOIN {latest_facts_sql()} USING (listing_id) WHERE area_sqm > 0 AND price_egp > 0"
WEEKLY_MEDIANS_SQL = f"""
    SELECT city, {WEEK_START} AS week_start, count(*) AS observations, {median_money("price_per_sqm")} AS actual
    FROM {PRICES_WITH_LOCATION} WHERE price_per_sqm > 0 GROUP BY ALL"""


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def tables(spark, data_root) -> Tables:
    return inputs.tables(spark, str(data_root / "sf0.01"))


def fit_least_squares(design: pd.DataFrame, target: pd.Series) -> pd.Series:
    return pd.Series(
        np.linalg.lstsq(design.to_numpy(float), target.to_numpy(float), rcond=1e-10)[0],
        design.columns,
    )


def median_relative_error(predicted: pd.Series, actual: pd.Series) -> float:
    return (predicted / actual.astype(float) - 1).abs().median()


def assert_finite_and_positive(df, column: str) -> None:
    assert df.where(
        f"({column} > 0 AND {column} < double('inf')) IS NOT true"
    ).isEmpty()


def test_repeat_price_index_matches_least_squares(spark, data_dir):
    pairs = run_sql(
        data_dir,
        f"""SELECT city, week, lag(week) OVER history AS before, price / lag(price) OVER history AS ratio
            FROM (SELECT city, listing_id, {WEEK_START} AS week, arg_max(price_egp, observed_date) AS price
                  FROM {PRICES_WITH_LOCATION} WHERE price_egp > 0 GROUP BY ALL)
            WINDOW history AS (PARTITION BY listing_id ORDER BY week) QUALIFY ratio BETWEEN 0.5 AND 2""",
    ).to_pandas()
    expected = []
    for city, city_pairs in pairs.groupby("city"):
        weeks = [city_pairs.before.min()]
        for week in weeks:
            weeks += (
                set(city_pairs.week[city_pairs.before == week])
                | set(city_pairs.before[city_pairs.week == week])
            ) - set(weeks)
        design = pd.DataFrame(
            {
                week: (city_pairs.week == week) * 1 - (city_pairs.before == week)
                for week in weeks
            }
        )
        log_levels = fit_least_squares(
            design.drop(columns=weeks[0]), np.log(city_pairs.ratio)
        )
        for week in weeks:
            price_index = 100 * np.exp(log_levels.get(week, 0.0))
            expected.append(
                {
                    "city": city,
                    "week_start": week,
                    "pairs": int(design[week].abs().sum()),
                    "price_index": price_index,
                }
            )
    assert_same_rows(models.repeat_price_index(spark, data_dir), expected)


def test_price_factors_match_least_squares(spark, data_dir):
    group_cols = ["location_id", "property_type_id"]
    listings = run_sql(
        data_dir,
        f"""SELECT location_id, property_type_id, ln(price_per_sqm) AS level
            FROM dim_listing JOIN {latest_facts_sql("price_per_sqm > 0")} USING (listing_id)""",
    ).to_pandas()
    design = pd.get_dummies(listings[group_cols].astype(str), dtype=float)
    groups = listings.assign(
        fitted=design @ fit_least_squares(design, listings.level)
    ).groupby(group_cols)
    expected = np.exp(groups.mean()).set_axis(
        ["observed_price_per_sqm", "fitted_price_per_sqm"], axis=1
    )
    expected = expected.assign(listings=groups.size()).reset_index().to_dict("records")
    assert_same_rows(models.location_type_price_factors(spark, data_dir), expected)


def create_market_tables(spark, output_dir, listings: list[dict]) -> Tables:
    """Create tables where each listing has an area of 1 sqm and a single ``price``. Only the last listing is recent."""
    rows = [
        listing
        | {
            "listing_id": listing_id,
            "area_sqm": Decimal(1),
            "first_seen_date": may(99 if listing_id == len(listings) else 1),
        }
        for listing_id, listing in enumerate(listings, 1)
    ]
    for row in rows:
        row |= {
            "observed_date": may(1),
            **dict.fromkeys(
                ("price_egp", "price_per_sqm"), Decimal(row.get("price", 1))
            ),
        }
    type_ids = {row["property_type_id"] for row in rows}
    type_rows = [
        {"property_type_id": type_id, "property_type": f"Type {type_id}"}
        for type_id in type_ids
    ]
    return Tables.read(
        spark,
        write_tables(
            output_dir,
            dim_listing=rows,
            fact_price_history=rows,
            dim_property_type=type_rows,
        ),
    )


def test_factor_solver_fits_many_types_and_raises_on_non_convergence(
    spark, tmp_path, monkeypatch
):
    type_location_pairs = [
        (type_id, (type_id * step + step) % 23)
        for type_id in range(600)
        for step in range(1, 9)
    ]
    listings = [
        {
            "property_type_id": type_id,
            "location_id": location_id,
            "price": (type_id + 1) * (location_id + 1),
        }
        for type_id, location_id in type_location_pairs
    ]
    tables = create_market_tables(spark, tmp_path, listings)
    for row in factors.location_type_factors(tables).collect():
        assert row.fitted_price_per_sqm == pytest.approx(
            (row.property_type_id + 1) * (row.location_id + 1), rel=1e-10
        )
    monkeypatch.setattr(factors, "MAX_STEPS_PER_TYPE", 0)
    with pytest.raises(ArithmeticError):
        factors.location_type_factors(tables)


def test_valuation_keeps_location_features_with_large_title_vocabulary(spark, tmp_path):
    titles = [
        " ".join(f"word{title_idx}x{word_idx}" for word_idx in range(520))
        for title_idx in range(10)
    ]
    listings = [
        {
            "title": title,
            "location_id": location_id,
            "property_type_id": 1,
            "price": 1000 + 50 * location_id,
        }
        for location_id in range(40)
        for title in titles * 2
    ]
    tables = create_market_tables(spark, tmp_path, [*listings, listings[0]])
    mean_predictions_df = (
        valuation.estimate_asking_prices(tables)
        .groupBy("actual_price")
        .avg("predicted_price")
    )
    actual, predicted = np.array(sorted(mean_predictions_df.collect()), float).T
    # With 20 listings per location, the ridge penalty shrinks each estimate toward the mean by about 1/7.
    assert (
        len(actual) == 40
        and (np.diff(np.log(predicted)) > 0.8 * np.diff(np.log(actual))).all()
    )


def test_type_inference_handles_hundreds_of_classes(spark, tmp_path):
    listings = [
        {
            "title": f"kind{type_id} sort{type_id}",
            "location_id": 1,
            "property_type_id": type_id,
        }
        for type_id in range(300)
    ]
    predictions = gaps.infer_property_types(
        create_market_tables(spark, tmp_path, listings * 3)
    ).collect()
    assert len(predictions) == 900 and all(
        row.predicted_type == row.property_type for row in predictions
    )


def test_valuation_covers_all_listings_with_area_and_price(spark, data_dir):
    predictions_df = models.asking_price_model(spark, data_dir)
    expected_sql = f"SELECT listing_id, {RECENT_PREDICATE} AS held_out, price_egp AS actual_price FROM {VALID_LISTINGS_SQL}"
    assert_matches_sql(predictions_df.drop("predicted_price"), data_dir, expected_sql)
    assert_finite_and_positive(predictions_df, "predicted_price")


def test_valuation_beats_median_unit_price_baseline(spark, large_dir):
    predictions_df = models.asking_price_model(spark, large_dir).join(
        inputs.tables(spark, large_dir).listings, "listing_id"
    )
    columns = (
        "held_out",
        "predicted_price",
        "double(actual_price) AS price",
        "double(area_sqm) AS area",
    )
    pdf = predictions_df.selectExpr(*columns).toPandas()
    train = pdf[~pdf.held_out]
    test = pdf[pdf.held_out]
    baseline_error = median_relative_error(
        test.area * (train.price / train.area).median(), test.price
    )
    assert (
        median_relative_error(test.predicted_price, test.price) <= 0.6 * baseline_error
    )


def test_held_out_prices_do_not_leak_into_valuation(tables):
    original_df = valuation.estimate_asking_prices(tables)
    is_held_out = col("listing_id").isin(
        [row.listing_id for row in original_df.where("held_out").collect()]
    )
    doubled_prices = {
        name: when(is_held_out, 2).otherwise(1) * col(name)
        for name in ("price_egp", "price_per_sqm")
    }
    refit_df = valuation.estimate_asking_prices(
        tables.replacing({PRICES: tables.prices.withColumns(doubled_prices)})
    )
    assert_same_rows(refit_df.drop("actual_price"), original_df.drop("actual_price"))


def test_area_estimates_cover_all_listings(spark, data_dir):
    estimates_df = models.estimate_missing_area(spark, data_dir)
    expected_sql = f"""SELECT listing_id, if(area_sqm > 0, if({RECENT_PREDICATE}, 'test', 'train'), 'missing') AS role, area_sqm
               FROM dim_listing"""
    assert_matches_sql(estimates_df.drop("estimated_area"), data_dir, expected_sql)
    assert_finite_and_positive(estimates_df, "estimated_area")


def test_area_estimates_beat_per_type_median_baseline(spark, large_dir):
    types_df = inputs.tables(spark, large_dir).listings.select(
        "listing_id", "property_type_id"
    )
    pdf = (
        models.estimate_missing_area(spark, large_dir)
        .join(types_df, "listing_id")
        .toPandas()
        .astype({"area_sqm": float})
    )
    train = pdf[pdf.role == "train"]
    test = pdf[pdf.role == "test"]
    baseline_areas = test.property_type_id.map(
        train.groupby("property_type_id").area_sqm.median()
    ).fillna(train.area_sqm.median())
    assert median_relative_error(
        test.estimated_area, test.area_sqm
    ) <= 0.8 * median_relative_error(baseline_areas, test.area_sqm)


def test_held_out_areas_do_not_leak_into_estimates(tables):
    original_df = gaps.estimate_areas(tables.listings)
    is_held_out = col("listing_id").isin(
        [row.listing_id for row in original_df.where("role = 'test'").collect()]
    )
    perturbed_df = tables.listings.withColumn(
        "area_sqm", when(is_held_out, 1).otherwise(col("area_sqm"))
    )
    assert_same_rows(
        gaps.estimate_areas(perturbed_df).drop("area_sqm"), original_df.drop("area_sqm")
    )


def test_type_inference_assigns_training_label_to_all_typed_listings(spark, data_dir):
    predictions_df = models.infer_property_type(spark, data_dir)
    expected_sql = f"""SELECT listing_id, if(property_type = 'Unknown', 'unknown', if({RECENT_PREDICATE}, 'test', 'train')) AS role,
               property_type FROM dim_listing JOIN dim_property_type USING (property_type_id)"""
    assert_matches_sql(predictions_df.drop("predicted_type"), data_dir, expected_sql)
    train_labels_df = predictions_df.where("role = 'train'").select("property_type")
    assert predictions_df.select("predicted_type").subtract(train_labels_df).isEmpty()


def test_type_inference_beats_majority_class_baseline(spark, large_dir):
    pdf = models.infer_property_type(spark, large_dir).toPandas()
    majority_class = pdf.property_type[pdf.role == "train"].mode()[0]
    test = pdf[pdf.role == "test"]
    assert (test.predicted_type == test.property_type).mean() >= (
        test.property_type == majority_class
    ).mean() + 0.25


def test_type_inference_ignores_held_out_labels_and_title_casing(tables):
    original_df = gaps.infer_property_types(tables)
    is_held_out = col("listing_id").isin(
        [row.listing_id for row in original_df.where("role = 'test'").collect()]
    )
    masked_type_id = when(
        is_held_out, tables.property_types.first().property_type_id
    ).otherwise(col("property_type_id"))
    perturbed_df = tables.listings.withColumns(
        {"property_type_id": masked_type_id, "title": upper("title")}
    )
    refit_df = gaps.infer_property_types(tables.replacing({LISTINGS: perturbed_df}))
    assert_same_rows(
        *(df.select("listing_id", "predicted_type") for df in (refit_df, original_df))
    )


def test_price_cut_risk_covers_all_priced_listings(spark, data_dir):
    risk_df = models.price_cut_risk(spark, data_dir)
    expected_sql = """
        WITH openings AS (
            SELECT *, (SELECT max(observed_date) FROM fact_price_history) - observed_date AS age
            FROM fact_price_history SEMI JOIN dim_listing USING (listing_id)
            QUALIFY observed_date = min(observed_date) OVER (PARTITION BY listing_id) AND price_egp > 0)
        SELECT listing_id, CASE WHEN age < 28 THEN 'open' WHEN age < 70 THEN 'test' ELSE 'train' END AS role,
               if(age < 28, NULL, EXISTS (FROM fact_price_history f WHERE f.listing_id = o.listing_id
                   AND f.observed_date <= o.observed_date + 28 AND f.price_egp < o.price_egp)) AS was_cut
        FROM openings o"""
    assert_matches_sql(risk_df.drop("cut_probability"), data_dir, expected_sql)
    assert risk_df.where("(cut_probability BETWEEN 0 AND 1) IS NOT true").isEmpty()


def test_price_cut_risk_meets_auc_threshold(spark, large_dir):
    test = models.price_cut_risk(spark, large_dir).where("role = 'test'").toPandas()
    margins = np.subtract.outer(
        *(
            test.cut_probability[test.was_cut == label].to_numpy()
            for label in (True, False)
        )
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.62


def test_later_held_out_prices_do_not_leak_into_price_cut_risk(tables):
    original_df = valuation.price_cut_risk(tables)
    is_held_out = col("listing_id").isin(
        [row.listing_id for row in original_df.where("role != 'train'").collect()]
    )
    is_later_held_out = is_held_out & expr(
        "observed_date > min(observed_date) OVER (PARTITION BY listing_id)"
    )
    masked_prices = {
        name: when(is_later_held_out, 1).otherwise(col(name))
        for name in ("price_egp", "price_per_sqm")
    }
    refit_df = valuation.price_cut_risk(
        tables.replacing({PRICES: tables.prices.withColumns(masked_prices)})
    )
    before, after = (
        dict(df.select("listing_id", "cut_probability").collect())
        for df in (original_df, refit_df)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_market_segments_form_compact_clusters(spark, data_dir):
    segments_df = models.market_segments(spark, data_dir)
    assert_matches_sql(
        segments_df.drop("segment"),
        data_dir,
        f"SELECT listing_id, area_sqm, price_egp FROM {VALID_LISTINGS_SQL}",
    )
    pdf = segments_df.toPandas().astype(float)
    features = np.log(pd.concat([pdf.area_sqm, pdf.price_egp / pdf.area_sqm], axis=1))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf.segment).mean()
    assert (
        list(centroids.index) == list(range(8))
        and centroids.area_sqm.is_monotonic_increasing
    )
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        squared_distances[pdf.index, pdf.segment.astype(int)].sum()
        <= 0.3 * (features.to_numpy() ** 2).sum()
    )


def test_forecast_covers_eight_weeks_per_city(spark, data_dir):
    forecast_df = models.weekly_price_forecast(spark, data_dir)
    expected_sql = f"""
        WITH medians AS ({WEEKLY_MEDIANS_SQL}),
        cities AS (
            SELECT DISTINCT city, (SELECT max(week_start) - 21 FROM medians) AS origin
            FROM medians WHERE week_start < origin),
        weeks AS (SELECT city, origin + 7 * unnest(range(8))::INT AS week_start FROM cities)
        SELECT city, week_start, coalesce(observations, 0) AS observations, actual
        FROM weeks LEFT JOIN medians USING (city, week_start)"""
    assert_matches_sql(forecast_df.drop("forecast"), data_dir, expected_sql)
    assert_finite_and_positive(forecast_df, "forecast")


def test_forecast_beats_historical_mean_baseline(spark, large_dir):
    pdf = models.weekly_price_forecast(spark, large_dir).toPandas()
    medians = run_sql(large_dir, WEEKLY_MEDIANS_SQL).to_pandas()
    city_means = (
        medians[medians.week_start < pdf.week_start.min()].groupby("city").actual.mean()
    )
    test = pdf[pdf.observations >= 30]
    assert (test.forecast / test.actual - 1).abs().mean() <= 0.9 * (
        test.city.map(city_means) / test.actual - 1
    ).abs().mean()


def test_held_out_weeks_do_not_leak_into_forecast(tables):
    original_df = forecast.weekly_price_forecast(tables)
    is_held_out = (
        col("observed_date") >= original_df.select(F.min("week_start")).first()[0]
    )
    perturbed_df = tables.prices.withColumn(
        "price_per_sqm", when(is_held_out, 1).otherwise(col("price_per_sqm"))
    )
    refit_df = forecast.weekly_price_forecast(tables.replacing({PRICES: perturbed_df}))
    assert_same_rows(
        *(df.select("city", "week_start", "forecast") for df in (refit_df, original_df))
    )
