"""Point-in-time station context as of a forecast's issue date.

A forecast's *history* is its station's days through the issue date. Its *pool* is the history in the target date's
calendar month of any year, or all history if that month has no data yet. Both depend only on the station, the issue
date and the target month. They are computed once per such *context key*, whose cardinality is bounded by the
calendar, and then joined to the forecasts, so reissued forecasts do not repeat the work.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isopleth.operators.joins import HotKeys
from isopleth.plans.history.climate import ALL_MONTHS, explode_month_pools
from isopleth.plans.history.relations import SIMILARITY_WEIGHTS

CONTEXT_KEY = ["station_id", "issued_on", "month"]
POOL_KEY = ["station_id", "pool_month"]
CONTEXT_MEASURES = ("temp", "humidity", "solarradiation", "cloudcover", "windspeed")
BASELINE_DAYS = 7


def _cumulative_window(*keys: str) -> WindowSpec:
    window = Window.partitionBy("station_id", *keys).orderBy(
        "issued_on", F.asc_nulls_last("is_day")
    )
    return window.rowsBetween(Window.unboundedPreceding, 0)


def build_forecast_context(forecasts: DataFrame, days: DataFrame) -> DataFrame:
    """Return one row per context key that has history in ``days``, the output of ``deduplicate_days_by_station``.

    Each row holds ``base``, the mean temp of the last seven days; ``latest_<measure>``, the last day's values;
    ``usual_<measure>``, the pool's means; ``range_min`` and ``range_max``, the pool's extremes of temp; and
    ``pool_month``. Context keys are unioned with the days and get their values from cumulative windows, which takes
    one pass and avoids a range join.
    """
    observations_df = days.selectExpr(
        "station_id",
        "datetime AS issued_on",
        "month(datetime) AS month",
        "true AS is_day",
        *CONTEXT_MEASURES,
    )
    keys_df = forecasts.selectExpr(
        "station_id", "issued_on", "month(target_date) AS month"
    ).distinct()
    # With both sides partitioned by station, the union keeps that partitioning and the days are not shuffled again.
    timeline_df = observations_df.unionByName(
        keys_df.repartition("station_id"), allowMissingColumns=True
    ).repartition("station_id")

    history_window = _cumulative_window()
    month_window = _cumulative_window("month")
    baseline_window = (
        Window.partitionBy("station_id", "is_day")
        .orderBy("issued_on")
        .rowsBetween(1 - BASELINE_DAYS, 0)
    )
    has_month_history = F.count("is_day").over(month_window) > 0

    def get_latest_value(col_name: str) -> Column:
        return F.max_by(col_name, F.when(F.col("is_day"), F.col("issued_on"))).over(
            history_window
        )

    def aggregate_over_pool(agg_expr: Column) -> Column:
        return F.when(has_month_history, agg_expr.over(month_window)).otherwise(
            agg_expr.over(history_window)
        )

    return (
        timeline_df.withColumn("base", F.avg("temp").over(baseline_window))
        .select(
            *CONTEXT_KEY,
            "is_day",
            F.count("is_day").over(history_window).alias("n_days"),
            get_latest_value("base").alias("base"),
            *[
                get_latest_value(measure).alias(f"latest_{measure}")
                for measure in CONTEXT_MEASURES
            ],
            *[
                aggregate_over_pool(F.avg(measure)).alias(f"usual_{measure}")
                for measure in CONTEXT_MEASURES
            ],
            aggregate_over_pool(F.min("temp")).alias("range_min"),
            aggregate_over_pool(F.max("temp")).alias("range_max"),
            F.when(has_month_history, F.col("month"))
            .otherwise(ALL_MONTHS)
            .alias("pool_month"),
        )
        .where("is_day IS NULL AND n_days > 0")
        .drop("is_day", "n_days")
    )


def join_forecast_context(
    forecasts: DataFrame, context_df: DataFrame, pooled_days: DataFrame | None = None
) -> DataFrame:
    """Join each forecast to its context, dropping forecasts that have no history.

    If ``pooled_days`` is given, also add ``pool``, the pool's days with a non-null temp: typically at most 31 per year
    of history. Pools are joined last so that each is shuffled once rather than with every context row that uses it.
    """
    hot_keys = HotKeys.among(forecasts, "forecast_id")
    # Force a sort-merge join: Spark's size estimate assumes one element per array, so it could wrongly broadcast.
    joined_df = hot_keys.join(
        forecasts.withColumn("month", F.month("target_date")),
        context_df.hint("merge"),
        CONTEXT_KEY,
    )
    if pooled_days is None:
        return joined_df
    with_pools_df = hot_keys.join(
        joined_df, _collect_month_pools(pooled_days).hint("merge"), POOL_KEY
    )
    return with_pools_df.withColumn(
        "pool", F.filter("pool", lambda day: day["datetime"] <= F.col("issued_on"))
    )


def _collect_month_pools(days: DataFrame) -> DataFrame:
    day_struct = F.when(
        F.col("temp").isNotNull(), F.struct("datetime", *SIMILARITY_WEIGHTS)
    )
    return (
        explode_month_pools(days)
        .groupBy(*POOL_KEY)
        .agg(F.collect_list(day_struct).alias("pool"))
    )
