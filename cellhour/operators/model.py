"""A logistic model of the chance that a daytime cell-hour holds a collision.

Every feature is categorical (weather category, hour of day, grid cell), so the
cell-hours are first reduced to one row per feature combination with its
exposure n and occupied count k.  The fit then runs on two weighted rows per
combination (label 1 with weight k, label 0 with weight n - k), which has
exactly the likelihood of the row-level fit but millions of rows instead of
billions.  Spark ML's distributed L-BFGS does the fit.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["weather_category", "hour", "cell"]


def feature_groups(marked: DataFrame) -> DataFrame:
    """Exposure and occupied counts per (category, hour, cell).

    ``marked`` holds exposure observations with a boolean ``occupied``.
    """
    return marked.groupBy(
        "weather_category",
        F.hour("weather_timestamp").cast("string").alias("hour"),
        F.format_string("%.0f:%.0f", "weather_latitude", "weather_longitude").alias("cell"),
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if("occupied").alias("k"))


def weighted_rows(groups: DataFrame) -> DataFrame:
    """Two rows per group: label 1 weighted by k, label 0 weighted by n - k."""
    outcomes = F.explode(
        F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("k").cast("double").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("k")).cast("double").alias("weight")),
        )
    ).alias("o")
    return groups.select(*FEATURES, outcomes).select(*FEATURES, "o.label", "o.weight").where(F.col("weight") > 0)


def model_pipeline(reg_param: float = 1e-3, max_iter: int = 100) -> Pipeline:
    """One-hot encoding of the three features and a weighted logistic regression.

    The small ridge penalty keeps coefficients finite for cells or hours that
    never (or always) hold a collision.
    """
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_index", stringOrderType="alphabetAsc", handleInvalid="keep")
        for c in FEATURES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in FEATURES], outputCols=[f"{c}_vec" for c in FEATURES], dropLast=True
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in FEATURES], outputCol="features")
    regression = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight",
        regParam=reg_param, elasticNetParam=0.0, standardization=False, maxIter=max_iter,
    )
    return Pipeline(stages=[*indexers, encoder, assembler, regression])


def coefficients(model, spark) -> DataFrame:
    """One row per model term: the intercept, then every level of every feature
    with its coefficient and odds ratio.

    All levels are encoded (only the slot for unseen levels is dropped), so the
    terms are identified by the ridge penalty rather than by reference levels.
    """
    indexers = model.stages[: len(FEATURES)]
    regression = model.stages[-1]
    weights = regression.coefficients.toArray().tolist()
    rows = [("intercept", "", float(regression.intercept))]
    offset = 0
    for feature, indexer in zip(FEATURES, indexers):
        levels = list(indexer.labels)
        # dropLast=True drops the last index, the "keep" slot for unseen levels.
        for level in levels:
            rows.append((feature, level, float(weights[offset])))
            offset += 1
    frame = spark.createDataFrame(rows, "term string, level string, coefficient double")
    return frame.withColumn("odds_ratio", F.exp("coefficient"))


def held_out_auc(model, rows: DataFrame) -> float:
    """Weighted area under the ROC curve on ``rows``."""
    evaluator = BinaryClassificationEvaluator(labelCol="label", weightCol="weight", metricName="areaUnderROC")
    return evaluator.evaluate(model.transform(rows))
