"""Verification of published forecasts against observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isopleth.functions.columns import alias_columns
from isopleth.functions.numeric import round_float_noise
from isopleth.operators.dedup import deduplicate_observations
from isopleth.operators.metrics import error_metrics, with_average_row
from isopleth.plans.forecasts.published import get_latest_versions
from isopleth.schema import HORIZONS
from isopleth.sources.tables import read_tables

COMPARED_MODELS = ("hourly", "daily")


def _join_actuals(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Add ``horizon`` and ``actual``, keeping only forecasts one to five days ahead that have an observed temp."""
    actuals = (
        deduplicate_observations(daily)
        .selectExpr("station_id", "datetime AS target_date", "temp AS actual")
        .dropna()
    )
    return (
        forecasts.withColumn("horizon", F.datediff("target_date", "issued_on"))
        .where(F.col("horizon").isin(*HORIZONS))
        .join(actuals, ["station_id", "target_date"])
    )


def compute_forecast_errors(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute error metrics per station, model and horizon. Horizon 0 is the unweighted mean over the horizons."""
    errors_df = (
        _join_actuals(
            get_latest_versions(forecasts).where("temp_avg IS NOT NULL"), daily
        )
        .groupBy("station_id", "model", "horizon")
        .agg(
            F.count("*").alias("n_forecasts"), *alias_columns(error_metrics("temp_avg"))
        )
    )
    return with_average_row(
        errors_df, ["station_id", "model"], "horizon", 0, summed=["n_forecasts"]
    )


def compare_models(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Compare the models' errors per horizon on the cases that both forecast. Horizon 0 is the unweighted mean."""
    latest_temp_sql = (
        "max_by(temp_avg, forecast_id) FILTER (WHERE model = '{0}') AS {0}"
    )
    latest_temps = [F.expr(latest_temp_sql.format(model)) for model in COMPARED_MODELS]
    paired_df = (
        forecasts.groupBy("station_id", "issued_on", "target_date")
        .agg(*latest_temps)
        .dropna()
    )
    metrics = {model: error_metrics(model) for model in COMPARED_MODELS}
    metric_cols = {
        f"{name}_{model}": metrics[model][name]
        for name in ("mae", "rmse", "r2")
        for model in COMPARED_MODELS
    }
    errors_df = (
        _join_actuals(paired_df, daily)
        .groupBy("horizon")
        .agg(F.count("*").alias("n_cases"), *alias_columns(metric_cols))
    )

    model_a, model_b = COMPARED_MODELS
    rmse_diff = round_float_noise(f"rmse_{model_b}") - round_float_noise(
        f"rmse_{model_a}"
    )
    winner = (
        F.when(rmse_diff > 0, model_a).when(rmse_diff < 0, model_b).otherwise("tie")
    )
    return with_average_row(errors_df, [], "horizon", 0, summed=["n_cases"]).withColumn(
        "winner", winner
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error metrics of published forecasts per station, model and horizon."""
    return compute_forecast_errors(
        *read_tables(spark, data_dir, "issued_forecasts", "obs_daily")
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the hourly or the daily model has the lower RMSE at each horizon."""
    return compare_models(
        *read_tables(spark, data_dir, "issued_forecasts", "obs_daily")
    )
