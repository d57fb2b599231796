"""A linear model of the daily rate, fitted on the rental table with Spark ML.

Ordinary least squares with an intercept and no regularisation or scaling: the
normal-equation solver aggregates the Gram matrix across the cluster in one pass
and solves the small (features x features) system on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATE_FEATURES = ["year", "rating", "rentertripstaken", "reviewcount"]
RATE_LABEL = "rate_daily"


def fit_linear_model(df: DataFrame, features: Sequence[str], label: str) -> LinearRegressionModel:
    """Least-squares fit of ``label`` on ``features`` over every row (NULLs must be absent)."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        df.select(*[F.col(c).cast("double") for c in features], F.col(label).cast("double").alias("_label"))
    )
    estimator = LinearRegression(
        featuresCol="_features",
        labelCol="_label",
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
    )
    return estimator.fit(assembled)


def coefficient_table(spark: SparkSession, model: LinearRegressionModel, features: Sequence[str]) -> DataFrame:
    """One row per term (``intercept`` and each feature) plus ``r2`` on the training rows."""
    rows = [("intercept", float(model.intercept))]
    rows += [(name, float(value)) for name, value in zip(features, model.coefficients.toArray())]
    rows.append(("r2", float(model.summary.r2)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def score(model: LinearRegressionModel, df: DataFrame, features: Sequence[str] = RATE_FEATURES) -> DataFrame:
    """Add ``prediction`` to each row with the kept model."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        df.withColumns({c: F.col(c).cast("double") for c in features})
    )
    return model.transform(assembled).drop("_features")


def train_rate_model(
    rentals: DataFrame, model_path: str, coefficients_path: str, features: Sequence[str] = RATE_FEATURES
) -> DataFrame:
    """Fit the daily-rate model, keep it for scoring at ``model_path`` and write its
    coefficients table for reporting at ``coefficients_path``; return that table."""
    spark = rentals.sparkSession
    model = fit_linear_model(rentals, features, RATE_LABEL)
    model.write().overwrite().save(model_path)
    table = coefficient_table(spark, model, features)
    table.write.mode("overwrite").parquet(coefficients_path)
    return spark.read.parquet(coefficients_path)
