"""Forecasting and clustering models trained on claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimyard.operators import forecast, segments
from claimyard.operators.calendar import filter_to_calendar_range
from claimyard.plans.layers import Layers


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast payments per procedure code for the next twelve months.

    The model is a linear trend with additive monthly seasonality, fitted on complete months.
    ``training_rmse`` measures the in-sample error. Forecasts are never negative.
    """
    return forecast.forecast_spend(
        filter_to_calendar_range(Layers(spark, data_dir).claims)
    )


def provider_mix_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster billing providers into eight peer groups by service mix, with outlier scores.

    The clusters are based on what providers actually bill, so they also work for providers whose
    registered specialty is missing or misleading.
    """
    return segments.cluster_by_service_mix(Layers(spark, data_dir).claims)
