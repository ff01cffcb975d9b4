"""Resampling and model jobs, checked against brute-force versions and on
held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cellhour.operators import exposure as ex
from cellhour.operators import model, resampling
from cellhour.plans.inputs import AnalysisInputs


def _per_cell(spark, data_dir):
    inputs = AnalysisInputs(spark, data_dir)
    by = [
        F.col("weather_latitude").alias("latitude_rounded"),
        F.col("weather_longitude").alias("longitude_rounded"),
        "weather_category",
    ]
    return ex.occupancy_counts(inputs.observations, inputs.incidents, by)


def test_poisson_weights_have_mean_and_variance_one(spark):
    pairs = spark.range(200).select(
        (F.col("id") % 20).cast("double").alias("latitude_rounded"),
        (F.col("id") / 20).cast("int").cast("double").alias("longitude_rounded"),
        F.explode(F.sequence(F.lit(1), F.lit(100))).alias("replicate"),
    )
    weights = pairs.select(resampling.poisson_weight(resampling.CELL, F.col("replicate"), 17).alias("w"))
    stats = weights.agg(F.mean("w"), F.var_pop("w"), F.min("w")).first()
    assert abs(stats[0] - 1.0) < 0.05
    assert abs(stats[1] - 1.0) < 0.1
    assert stats[2] == 0


def test_replicates_match_brute_force(spark, small_dir):
    per_cell = _per_cell(spark, small_dir).cache()
    replicates, seed = 50, 17
    spark_sums = resampling.replicate_counts(per_cell, replicates, seed).toPandas()
    cells = per_cell.select(*resampling.CELL).distinct()
    weights = cells.select(
        *resampling.CELL, F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate")
    ).withColumn("weight", resampling.poisson_weight(resampling.CELL, F.col("replicate"), seed)).toPandas()
    counts = per_cell.toPandas()
    joined = counts.merge(weights, on=resampling.CELL)
    joined["wn"] = joined["weight"] * joined["weather_count"]
    joined["wk"] = joined["weight"] * joined["accident_count"]
    brute = joined.groupby(["replicate", "weather_category"], as_index=False)[["wn", "wk"]].sum()
    merged = brute.merge(spark_sums, on=["replicate", "weather_category"], how="outer")
    assert len(merged) == len(brute) == len(spark_sums)
    assert (merged["wn"] == merged["weighted_count"]).all()
    assert (merged["wk"] == merged["weighted_accidents"]).all()

    result = resampling.bootstrap_intervals(per_cell, replicates, 0.95, seed).toPandas().set_index("weather_category")
    brute["rate"] = brute["wk"] / brute["wn"].where(brute["wn"] > 0)
    for category, group in brute.dropna(subset=["rate"]).groupby("weather_category"):
        rates = group["rate"].to_numpy()
        row = result.loc[category]
        assert row["replicates"] == len(rates)
        assert np.isclose(row["boot_ci_low"], np.percentile(rates, 2.5))
        assert np.isclose(row["boot_ci_high"], np.percentile(rates, 97.5))
        assert np.isclose(row["boot_standard_error"], np.std(rates, ddof=1))
    per_cell.unpersist()


def _marked(spark, data_dir):
    inputs = AnalysisInputs(spark, data_dir)
    return ex.mark_occupied(inputs.observations, inputs.incidents)


def test_weighted_groups_fit_like_row_level_rows(spark, small_dir):
    marked = _marked(spark, small_dir).cache()
    grouped = model.weighted_rows(model.feature_groups(marked))
    one_per_cell_hour = marked.select(
        "weather_category",
        F.hour("weather_timestamp").cast("string").alias("hour"),
        F.format_string("%.0f:%.0f", "weather_latitude", "weather_longitude").alias("cell"),
        F.col("occupied").cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    a = model.coefficients(model.model_pipeline().fit(grouped), spark).toPandas()
    b = model.coefficients(model.model_pipeline().fit(one_per_cell_hour), spark).toPandas()
    pd.testing.assert_frame_equal(a[["term", "level"]], b[["term", "level"]])
    assert np.allclose(a["coefficient"], b["coefficient"], atol=1e-3)
    marked.unpersist()


def test_model_beats_chance_on_held_out_cell_hours(spark, small_dir):
    marked = _marked(spark, small_dir)
    fold = F.pmod(F.xxhash64("weather_latitude", "weather_longitude", "weather_timestamp"), F.lit(4))
    train = model.weighted_rows(model.feature_groups(marked.where(fold != 0)))
    test = model.weighted_rows(model.feature_groups(marked.where(fold == 0)))
    fitted = model.model_pipeline().fit(train)
    assert model.held_out_auc(fitted, test) > 0.55
