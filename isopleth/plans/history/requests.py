"""Batch processing of client requests for historical date ranges.

Joining requests to daily observations on station alone would compare each request with the station's full history.
Instead, each request is exploded into the months it covers and joined on station and month, with salting for hot keys.

Joins to the observation history use a sort-merge hint. Spark estimates its size from the compressed files and counts
an array as one element, so it might otherwise broadcast a table many times larger than the broadcast threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isopleth.functions.columns import alias_columns, make_struct
from isopleth.functions.numeric import round_half_up
from isopleth.operators.dedup import (
    deduplicate_observations,
    drop_undated,
    deduplicate_days_by_station,
)
from isopleth.operators.joins import HotKeys
from isopleth.operators.series import Series
from isopleth.plans.history.climate import summarize_recent_weather
from isopleth.plans.history.heat import (
    HOT_TEMP_THRESHOLD,
    MIN_RUN_LENGTH,
    find_hot_runs,
)
from isopleth.plans.history.rollups import AVERAGED_MEASURES
from isopleth.sources.tables import read_tables

LISTED_MEASURES = ("temp", "tempmin", "tempmax", *AVERAGED_MEASURES)
# Degrees subtracted from a day's temperature to get the base value of its basic explanation.
BASE_OFFSET = 2.0


def _month_index(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)


def _join_by_month(
    requests_df: DataFrame, daily_df: DataFrame, by_month_df: DataFrame
) -> DataFrame:
    """Explode each request into the months it covers and join to ``by_month_df`` on station and ``month_no``.

    Null or out-of-range bounds are first clamped to the station's available date range.
    """
    hot_keys = HotKeys.among(requests_df, "request_id")
    date_ranges_df = (
        drop_undated(daily_df)
        .groupBy("station_id")
        .agg(F.min("datetime").alias("_first"), F.max("datetime").alias("_last"))
    )
    request_months_df = (
        hot_keys.join(requests_df, date_ranges_df, ["station_id"])
        .withColumns(
            {
                "start_date": F.greatest("start_date", "_first"),
                "end_date": F.least("end_date", "_last"),
            }
        )
        .where("start_date <= end_date")
        .withColumn(
            "month_no",
            F.explode(F.sequence(_month_index("start_date"), _month_index("end_date"))),
        )
    )
    return hot_keys.join(
        request_months_df, by_month_df.hint("merge"), ["station_id", "month_no"]
    )


def _with_hot_streaks(daily_df: DataFrame) -> DataFrame:
    """Add ``hot_since`` and ``hot_before``, the start dates of trailing windows in which every day is hot.

    The windows span MIN_RUN_LENGTH and MIN_RUN_LENGTH + 1 rows respectively. Each column is null unless its whole
    window is hot. Within any date range, a heatwave has exactly one day whose hot_since is in the range and whose
    hot_before is not, so heatwaves can be counted by summing over days.
    """
    series = Series(daily_df)

    def build_streak_start_sql(n_days: int) -> str:
        hot_count_sql = f"count_if(tempmax > {HOT_TEMP_THRESHOLD}) {series.over(f'ROWS {n_days - 1} PRECEDING')}"
        return f"if({hot_count_sql} = {n_days}, lag(datetime, {n_days - 1}) {series.over()}, NULL)"

    return series.add(
        {
            "hot_since": build_streak_start_sql(MIN_RUN_LENGTH),
            "hot_before": build_streak_start_sql(MIN_RUN_LENGTH + 1),
        }
    ).rows


def _compute_partial_aggregates(
    requests_df: DataFrame,
    daily_df: DataFrame,
    averaged_measures: Sequence[str],
    count_waves: bool = False,
) -> DataFrame:
    """Return partial aggregates for each request: one row per fully covered month and one per remaining day."""
    deduped_df = deduplicate_days_by_station(daily_df)
    dependency_date = F.col("datetime")
    day_fields = {"first_date": F.col("datetime"), "n_days": F.lit(1).cast("long")}
    day_fields |= {"tempmin": F.col("tempmin"), "tempmax": F.col("tempmax")}
    month_aggs = {"first_date": F.min("datetime"), "n_days": F.count("*")}
    month_aggs |= {"tempmin": F.min("tempmin"), "tempmax": F.max("tempmax")}
    for name in averaged_measures:
        day_fields |= {
            f"{name}_sum": F.col(name),
            f"{name}_count": F.col(name).isNotNull().cast("long"),
        }
        month_aggs |= {f"{name}_sum": F.sum(name), f"{name}_count": F.count(name)}
    if count_waves:
        # A month's heatwave count is only valid for ranges that also cover streaks carried over from earlier months.
        deduped_df = _with_hot_streaks(deduped_df)
        dependency_date = F.least("datetime", "hot_since", "hot_before")
        day_fields |= {
            "n_waves": day_fields["n_days"],
            "hot_since": F.col("hot_since"),
            "hot_before": F.col("hot_before"),
        }
        n_waves = F.count_if(F.expr("hot_since IS NOT NULL AND hot_before IS NULL"))
        month_aggs |= {
            "n_waves": n_waves,
            "hot_since": F.min("hot_since"),
            "hot_before": F.lit(None).cast("date"),
        }
    monthly_df = deduped_df.groupBy(
        "station_id", _month_index("datetime").alias("month_no")
    ).agg(
        make_struct(**month_aggs).alias("total"),
        F.min(dependency_date).alias("reaches_back_to"),
        F.max("datetime").alias("last_date"),
        F.collect_list(make_struct(**day_fields)).alias("days"),
    )
    is_fully_covered = F.expr("start_date <= reaches_back_to AND last_date <= end_date")
    return (
        _join_by_month(requests_df, daily_df, monthly_df)
        .select(
            *requests_df.columns,
            F.inline(
                F.when(is_fully_covered, F.array("total")).otherwise(F.col("days"))
            ),
        )
        .where("first_date BETWEEN start_date AND end_date")
    )


def _mean_from_partials(measure: str) -> Column:
    return round_half_up(
        F.try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))
    )


def list_days(requests_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return one row per daily history request and day in its range. A null bound leaves that end unbounded."""
    daily_requests_df = requests_df.where(
        "endpoint = 'history' AND (group_by IS NULL OR group_by = 'daily')"
    )
    observations_df = deduplicate_observations(daily_df).select(
        "station_id",
        _month_index("datetime").alias("month_no"),
        "datetime",
        F.date_format("datetime", "MMM dd").alias("display_date"),
        *[round_half_up(measure).alias(measure) for measure in LISTED_MEASURES],
    )
    return (
        _join_by_month(daily_requests_df, daily_df, observations_df)
        .where("datetime BETWEEN start_date AND end_date")
        .select(
            "request_id", "station_id", "datetime", "display_date", *LISTED_MEASURES
        )
    )


def roll_up_periods(requests_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Aggregate each history request's range by month ('monthly') or year (any other grouping except 'daily')."""
    rollup_requests_df = requests_df.where(
        "endpoint = 'history' AND group_by != 'daily'"
    )
    month = F.date_format("first_date", "yyyy-MM")
    year = F.date_format("first_date", "yyyy")
    period = F.when(F.col("group_by") == "monthly", month).otherwise(year)
    return (
        _compute_partial_aggregates(
            rollup_requests_df, daily_df, ("temp", *AVERAGED_MEASURES)
        )
        .groupBy("request_id", "station_id", period.alias("period"))
        .agg(
            F.min("first_date").alias("first_date"),
            F.sum("n_days").alias("n_days"),
            _mean_from_partials("temp").alias("temp"),
            round_half_up(F.min("tempmin")).alias("tempmin"),
            round_half_up(F.max("tempmax")).alias("tempmax"),
            *alias_columns(
                {measure: _mean_from_partials(measure) for measure in AVERAGED_MEASURES}
            ),
        )
    )


def _with_heatwaves(requests_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Add ``waves``: heatwaves clipped to the request's range, keeping those with at least MIN_RUN_LENGTH days left."""
    days_agg = F.collect_list(F.struct("datetime", "tempmax")).alias("days")
    heatwaves_df = find_hot_runs(
        Series(deduplicate_days_by_station(daily_df)), "tempmax", days_agg
    )
    by_station_df = heatwaves_df.groupBy("station_id").agg(
        F.collect_list("days").alias("waves")
    )

    def is_in_range(day: Column) -> Column:
        date = day["datetime"]
        return date.between(
            F.coalesce("start_date", date), F.coalesce("end_date", date)
        )

    clipped_waves = F.transform("waves", lambda wave: F.filter(wave, is_in_range))
    joined_df = HotKeys.among(requests_df, "request_id").join(
        requests_df, by_station_df.hint("merge"), ["station_id"], "left"
    )
    return joined_df.withColumn(
        "waves", F.filter(clipped_waves, lambda wave: F.size(wave) >= MIN_RUN_LENGTH)
    )


def list_heatwaves(requests_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return one row per stats request and heatwave counted in its response, clipped to the requested range."""
    heatwaves_df = _with_heatwaves(requests_df.where("endpoint = 'stats'"), daily_df)
    return heatwaves_df.withColumn("wave", F.explode("waves")).select(
        "request_id",
        "station_id",
        F.array_min("wave.datetime").alias("start_date"),
        F.array_max("wave.datetime").alias("end_date"),
        F.size("wave").cast("long").alias("n_days"),
        F.array_max("wave.tempmax").alias("peak_tempmax"),
    )


def summarize_ranges(requests_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return one row per stats request. A heatwave counts if at least MIN_RUN_LENGTH of its days are in range."""
    stats_requests_df = requests_df.where("endpoint = 'stats'")
    is_first_streak_in_range = F.expr(
        "hot_since >= start_date AND (hot_before >= start_date) IS NOT TRUE"
    )
    totals_df = (
        _compute_partial_aggregates(
            stats_requests_df, daily_df, ["temp"], count_waves=True
        )
        .groupBy("request_id")
        .agg(
            F.sum("n_days").alias("count_days"),
            _mean_from_partials("temp").alias("avg_temp"),
            round_half_up(F.max("tempmax")).alias("peak_tempmax"),
            round_half_up(F.min("tempmin")).alias("lowest_tempmin"),
            F.sum(F.when(is_first_streak_in_range, F.col("n_waves"))).alias(
                "heatwaves"
            ),
        )
    )
    result_df = stats_requests_df.select("request_id", "station_id").join(
        totals_df, "request_id", "left"
    )
    return result_df.fillna(0, ["count_days", "heatwaves"])


def explain_days(requests_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return one row per explain request, using that day's observation or else the station's latest 7-day mean."""
    observations_df = deduplicate_observations(daily_df).selectExpr(
        "station_id", "datetime AS on_date", "temp", "true AS is_known"
    )
    recent_df = summarize_recent_weather(deduplicate_observations(daily_df)).select(
        "station_id", "last_date", "temp_mean_7"
    )
    basis = (
        F.when(F.col("is_known"), "day")
        .when(F.col("last_date").isNotNull(), "recent")
        .otherwise("no_data")
    )
    temp = F.when(F.col("is_known"), F.col("temp")).otherwise(F.col("temp_mean_7"))
    explain_requests_df = requests_df.where("endpoint = 'explain'")
    hot_keys = HotKeys.among(explain_requests_df, "request_id")
    joined_df = hot_keys.join(
        hot_keys.join(
            explain_requests_df, observations_df, ["station_id", "on_date"], "left"
        ),
        recent_df,
        ["station_id"],
        "left",
    )
    return joined_df.select(
        "request_id",
        "station_id",
        basis.alias("basis"),
        round_half_up(temp - BASE_OFFSET).alias("base_value"),
        round_half_up(temp).alias("final_prediction"),
    )


def history_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results for all daily history requests."""
    return list_days(*read_tables(spark, data_dir, "history_requests", "obs_daily"))


def history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results for all monthly and yearly history requests."""
    return roll_up_periods(
        *read_tables(spark, data_dir, "history_requests", "obs_daily")
    )


def history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, min and max temperature and the heatwave count for each stats request."""
    return summarize_ranges(
        *read_tables(spark, data_dir, "history_requests", "obs_daily")
    )


def history_heatwaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and peak temperatures of the heatwaves in each requested range, for chart annotations."""
    return list_heatwaves(
        *read_tables(spark, data_dir, "history_requests", "obs_daily")
    )


def explain_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basic single-day explanation for each explain request."""
    return explain_days(*read_tables(spark, data_dir, "history_requests", "obs_daily"))
