"""Estimate a listing's fair price from its attributes and location.

Price effects are multiplicative: a villa costs some multiple of a flat in any city. The model is
therefore a ridge regression of log price on listing features.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from staylens.functions.text import amenity_list
from staylens.models.hashing import build_hashing_pipeline
from staylens.models.holdout import train_test_split_sql
from staylens.operators.rows import cached
from staylens.plans.tables import Tables
from staylens.workspace import checkpoint_with_metrics

# Ridge penalty, expressed as a pseudo-count of listings in which no feature has an effect.
RIDGE_PRIOR_LISTINGS = 10

# Cauchy weight scale, in log price. Larger residuals are increasingly downweighted in the next fit.
RESIDUAL_SCALE = 0.5
NUM_REFITS = 2


def estimate_fair_prices(listings: DataFrame) -> DataFrame:
    """Fit on the training rows and return each listing's ``split``, ``price`` and ``fair_price``.

    Features unseen in training have no effect. Predictions are clipped to the training price range.
    """
    features, train_metrics = checkpoint_with_metrics(
        _build_features(listings),
        rows="count_if(split = 'train')",
        lowest="min(if(split = 'train', price, NULL))",
        highest="max(if(split = 'train', price, NULL))",
    )
    if train_metrics["lowest"] == train_metrics["highest"]:
        constant_price = train_metrics["lowest"] or "NULL"
        return features.selectExpr(
            "id", "split", "price", f"double({constant_price}) AS fair_price"
        )
    train_df = features.filter("split = 'train'").selectExpr("*", "ln(price) AS label")
    encoder = Pipeline(
        stages=[
            build_hashing_pipeline("traits", "has_trait"),
            VectorAssembler(
                inputCols=["has_trait", "log_guests"], outputCol="features"
            ),
        ]
    ).fit(train_df)
    with cached(encoder.transform(train_df).select("features", "label")) as examples:
        model = _fit_robust_regression(examples, train_metrics["rows"])
    clipped_price = f"least(greatest(exp(prediction), {train_metrics['lowest']}), {train_metrics['highest']})"
    return model.transform(encoder.transform(features)).selectExpr(
        "id", "split", "price", f"{clipped_price} AS fair_price"
    )


def _build_features(listings: DataFrame) -> DataFrame:
    categorical_features = """concat(
        array(concat('city:', coalesce(lower(city), '')),
              concat('area:', coalesce(lower(city), ''), '/', coalesce(lower(neighbourhood), '')),
              concat('building:', property_type),
              concat('room:', coalesce(room_type, '')),
              if(accommodates > 0, 'guests:known', 'guests:')),
        coalesce(transform(amenities, name -> concat('has:', name)), array('has:')))"""
    columns = [
        "city",
        "neighbourhood",
        "property_type",
        "room_type",
        "accommodates",
        "amenities",
    ]
    return (
        listings.select("id", "price", *columns)
        .distinct()
        .withColumn("amenities", amenity_list("amenities"))
        .selectExpr(
            "id",
            train_test_split_sql("price > 0", otherwise="unpriced"),
            "price",
            f"{categorical_features} AS traits",
            "ln(if(accommodates > 0, accommodates, 2)) AS log_guests",
        )
    )


def _fit_robust_regression(examples: DataFrame, num_rows: int) -> LinearRegressionModel:
    """Fit by iteratively reweighted least squares to limit the influence of outliers.

    This is needed because a price like ``$85`` is parsed a hundred times too low.
    """
    regression = LinearRegression(
        regParam=RIDGE_PRIOR_LISTINGS / num_rows / 2, weightCol="trust"
    )
    model = regression.fit(examples.selectExpr("*", "1D AS trust"))
    for _ in range(NUM_REFITS):
        weight = f"1 / (1 + power((label - prediction) / {RESIDUAL_SCALE}, 2)) AS trust"
        model = regression.fit(
            model.transform(examples).selectExpr("features", "label", weight)
        )
    return model


def fair_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fair prices for finding underpriced listings and imputing missing prices."""
    return estimate_fair_prices(Tables(spark, data_dir).listings)
