"""Volatility forecasts and random portfolio draws."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from eodlake.operators.volatility import volatility_forecasts
from eodlake.plans.analysis_path import AnalysisPath, holdout_split
from eodlake.plans.portfolio_path import resampled_backtests


def test_forecasts_use_the_past_and_beat_the_last_month(spark, sf001, tmp_path):
    AnalysisPath(spark, sf001).returns().write.parquet(f"{tmp_path}/r")
    returns = spark.read.parquet(f"{tmp_path}/r")
    found = volatility_forecasts(returns).toPandas()
    assert len(found) > 100 and found["month"].nunique() == 12 and (found["forecast"] > 0).all()
    error = lambda c: np.abs(np.log(found[c] / found["actual"])).mean()
    assert error("forecast") < 0.95 * error("previous")
    monthly = returns.groupBy("symbol", F.trunc("date", "month").alias("month")).agg(F.stddev_samp("ret").alias("sd")).toPandas()
    sd = {(r.symbol, r.month): r.sd for r in monthly.itertuples()}
    assert all(r.actual == pytest.approx(sd[r.symbol, r.month]) for r in found.itertuples())
    # Other returns from September on leave the forecasts up to September as they are.
    changed = returns.withColumn("ret", F.when(F.col("date") >= "2020-09-01", F.col("ret") * 7 + F.rand(1) / 50).otherwise(F.col("ret")))
    again = volatility_forecasts(changed).toPandas()
    early = lambda df: df[df["month"].astype(str) <= "2020-09-01"].sort_values(["symbol", "month"])[["symbol", "month", "forecast"]]
    both = early(found).merge(early(again), on=["symbol", "month"])
    assert len(both) > 50 and np.allclose(both["forecast_x"], both["forecast_y"], rtol=1e-9)
    assert volatility_forecasts(returns.limit(0)).count() == 0
