"""Forecast explanations: feature contributions, historical ranges and similar past days."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isopleth.functions.columns import make_struct
from isopleth.functions.numeric import (
    clamp,
    nearest_whole,
    quantile_of_sorted,
    round_half_up,
    round_float_noise,
)
from isopleth.functions.scales import change_label
from isopleth.functions.text import (
    format_forecast_day,
    signed_change_text,
    signed_percent_text,
    temperature_text,
)
from isopleth.operators.dedup import deduplicate_days_by_station
from isopleth.plans.forecasts.context import (
    join_forecast_context,
    build_forecast_context,
)
from isopleth.plans.forecasts.seasonal import seasonal_forecast
from isopleth.plans.history.relations import SIMILARITY_WEIGHTS
from isopleth.session import materialize, new_work_dir
from isopleth.sources.tables import read_table, read_tables

# Explained features in display order. Each entry holds the name, waterfall label, coefficient (degrees per unit
# above the average), description and unit.
EXPLAINED_FEATURES = (
    ("temp_lag1", "Yesterday", 0.6, "Yesterday's Temp", "°C"),
    ("humidity", "Humidity", -0.03, "Humidity", "%"),
    ("solarradiation", "Sunshine", 0.01, "Solar Radiation", "W/m²"),
    ("cloudcover", "Cloud cover", -0.02, "Cloud Cover", "%"),
    ("windspeed", "Wind", -0.02, "Wind Speed", "km/h"),
    ("forecast_delta", "Forecast", 0.4, "Model Adjustment", "°C"),
)
_NAMES, _STEP_NAMES, _SCALES, _DESCRIPTIONS, _UNITS = map(
    list, zip(*EXPLAINED_FEATURES)
)

N_SIMILAR_DAYS = 2
N_TOP_EFFECTS = 3
NEARLY_IDENTICAL_THRESHOLD = 0.5


def _build_contribution_array(comparisons: dict[str, tuple[Column, Column]]) -> Column:
    """Build an array of contributions from each feature's actual and average value, skipping null actuals."""
    terms = [
        make_struct(
            pos=_NAMES.index(feature) + 1,
            feature=feature,
            actual=actual,
            average=average,
        )
        for feature, (actual, average) in comparisons.items()
    ]

    def compute_contribution(term: Column) -> Column:
        deviation = term["actual"] - term["average"]
        return make_struct(
            pos=term["pos"],
            feature=term["feature"],
            actual=round_half_up(term["actual"]),
            average=round_half_up(term["average"]),
            impact=round_half_up(
                F.coalesce(
                    F.element_at(F.lit(_SCALES), term["pos"]) * deviation, F.lit(0.0)
                )
            ),
            vs_average_pct=round_half_up(
                F.when(F.abs(term["average"]) > 1e-9, 100 * deviation / term["average"])
            ),
        )

    return F.transform(
        F.filter(F.array(*terms), lambda term: term["actual"].isNotNull()),
        compute_contribution,
    )


def _build_context_with_effects(forecasts: DataFrame, days: DataFrame) -> DataFrame:
    """Build the context with ``effects``, the weather contributions shared by all forecasts of a context key."""
    temp_average = F.coalesce("base", "usual_temp")
    comparisons = {"temp_lag1": (F.coalesce("latest_temp", temp_average), temp_average)}
    for measure in _NAMES[1:-1]:
        comparisons[measure] = F.coalesce(
            f"latest_{measure}", f"usual_{measure}"
        ), F.col(f"usual_{measure}")
    return build_forecast_context(forecasts, days).withColumn(
        "effects", _build_contribution_array(comparisons)
    )


def _with_effects_and_pools(
    forecasts: DataFrame, daily: DataFrame, format_effect: Callable[[Column], Column]
) -> DataFrame:
    """Add ``pool`` and ``effects`` to the forecasts. ``format_effect`` is applied to each effect once per context key."""
    days = deduplicate_days_by_station(daily)
    context_df = _build_context_with_effects(forecasts, days).withColumn(
        "effects", F.transform("effects", format_effect)
    )
    return join_forecast_context(forecasts, context_df, pooled_days=days)


def _forecast_contribution() -> Column:
    """Return the only contribution that depends on the forecast itself, as an array to append to ``effects``."""
    return _build_contribution_array(
        {"forecast_delta": (F.col("temp_avg"), F.col("base"))}
    )


def _nearest_pool_days(k: int) -> Column:
    """Return the ``k`` pool days nearest to the forecast temperature and the latest humidity and cloud cover."""

    def score_day(day: Column) -> Column:
        distance = SIMILARITY_WEIGHTS["temp"] * F.abs(day["temp"] - F.col("temp_avg"))
        for measure in ("humidity", "cloudcover"):
            abs_diff = F.abs(day[measure] - F.col(f"latest_{measure}"))
            distance += SIMILARITY_WEIGHTS[measure] * F.coalesce(abs_diff, F.lit(0.0))
        return make_struct(
            score=round_float_noise(distance),
            analogue_date=day["datetime"],
            actual_temp=day["temp"],
        )

    limit = F.when(F.col("temp_avg").isNotNull(), k).otherwise(0)
    return F.slice(F.sort_array(F.transform("pool", score_day)), 1, limit)


def _similarity_score(distance: Column) -> Column:
    return nearest_whole(F.greatest(100 - distance, F.lit(0))).cast("int")


def compute_contributions(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Return one row per forecast and feature with the latest value's deviation from average and its impact in degrees."""
    joined_df = join_forecast_context(
        forecasts,
        _build_context_with_effects(forecasts, deduplicate_days_by_station(daily)),
    )
    return joined_df.select(
        "forecast_id", F.inline(F.concat("effects", _forecast_contribution()))
    )


def select_top_effects(
    forecasts: DataFrame, daily: DataFrame, n: int = N_TOP_EFFECTS
) -> DataFrame:
    """Select each forecast's top ``n`` weather features by absolute impact, plus humidity regardless of its rank."""
    sorted_effects = F.sort_array(
        F.transform(
            "effects",
            lambda effect: make_struct(size=-F.abs(effect["impact"]), effect=effect),
        )
    )
    context_df = _build_context_with_effects(
        forecasts, deduplicate_days_by_station(daily)
    ).withColumn("effects", sorted_effects)
    return (
        join_forecast_context(forecasts, context_df)
        .select("forecast_id", F.posexplode("effects.effect").alias("index", "effect"))
        .selectExpr(
            "forecast_id",
            "effect.pos",
            "effect.feature",
            "effect.impact",
            "index + 1 AS rank_no",
        )
        .where((F.col("rank_no") <= n) | (F.col("feature") == "humidity"))
    )


def build_waterfall_steps(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Build each forecast's waterfall chart steps: the weather contributions, then the total change from the baseline."""
    steps = F.transform(
        "effects",
        lambda effect: make_struct(pos=effect["pos"], amount=effect["impact"]),
    )
    total_change = F.coalesce(
        round_half_up(round_half_up("temp_avg") - round_half_up("base")), F.lit(0.0)
    )
    final_pos = len(EXPLAINED_FEATURES)
    max_magnitude = F.greatest(
        F.array_max("steps.amount"), -F.array_min("steps.amount"), F.lit(1.0)
    )
    kind = (
        F.when(F.col("pos") == final_pos, "final")
        .when(F.col("amount") >= 0, "warming")
        .otherwise("cooling")
    )
    context_df = _build_context_with_effects(
        forecasts, deduplicate_days_by_station(daily)
    ).withColumn(
        "contribution_sum",
        round_half_up(
            F.aggregate("effects.impact", F.lit(0.0), lambda acc, impact: acc + impact)
        ),
    )
    return (
        join_forecast_context(forecasts, context_df)
        .withColumn(
            "steps",
            F.array_append(steps, make_struct(pos=final_pos, amount=total_change)),
        )
        .withColumn("extent", round_half_up(max_magnitude + 0.5))
        .select("forecast_id", "contribution_sum", "extent", F.inline_outer("steps"))
        .select(
            "forecast_id",
            "pos",
            F.element_at(F.lit(_STEP_NAMES), F.col("pos")).alias("step_name"),
            kind.alias("kind"),
            "amount",
            signed_change_text("amount").alias("label"),
            "contribution_sum",
            "extent",
        )
    )


def build_takeaways(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Label each forecast's change from the seven-day baseline and compute its position (0-100) in the pool's range."""
    temp = F.col("temp_avg")
    base = round_half_up(F.coalesce("base", "temp_avg"))
    span = F.col("range_max") - F.col("range_min")
    position = 100 * (temp - F.col("range_min")) / F.when(span == 0, 1).otherwise(span)
    return (
        join_forecast_context(
            forecasts.where(temp.isNotNull()),
            build_forecast_context(forecasts, deduplicate_days_by_station(daily)),
        )
        .withColumns({"base_value": base, "delta": round_half_up(temp - base)})
        .select(
            "forecast_id",
            "station_id",
            "base_value",
            "delta",
            change_label("delta").alias("takeaway"),
            "range_min",
            "range_max",
            clamp(position, 0, 100).alias("range_position"),
        )
    )


def find_similar_past_days(
    forecasts: DataFrame, daily: DataFrame, k: int = N_SIMILAR_DAYS
) -> DataFrame:
    """Find the ``k`` most similar days in each forecast's pool, breaking ties by earliest date."""
    temp_diff = round_float_noise(F.col("day.actual_temp") - F.col("temp_avg"))
    comparison = F.when(
        F.abs(temp_diff) < NEARLY_IDENTICAL_THRESHOLD, "nearly identical"
    ).when(temp_diff > 0, "warmer")
    days = deduplicate_days_by_station(daily)
    return (
        join_forecast_context(
            forecasts, build_forecast_context(forecasts, days), pooled_days=days
        )
        .select(
            "forecast_id",
            "temp_avg",
            F.posexplode(_nearest_pool_days(k)).alias("index", "day"),
        )
        .select(
            "forecast_id",
            (F.col("index") + 1).alias("rank_no"),
            "day.analogue_date",
            "day.actual_temp",
            "day.score",
            _similarity_score(F.col("day.score")).alias("similarity"),
            comparison.otherwise("cooler").alias("verdict"),
        )
    )


def build_explanations(
    forecasts: DataFrame,
    daily: DataFrame,
    key: Sequence[str] = ("forecast_id", "station_id"),
) -> DataFrame:
    """Build one nested record per forecast with history: its label, contributions, historical range and similar days."""
    historical_range = make_struct(
        temp_min=round_half_up("range_min"),
        temp_p25=round_half_up(quantile_of_sorted("temps", 0.25)),
        temp_avg=round_half_up("usual_temp"),
        temp_p75=round_half_up(quantile_of_sorted("temps", 0.75)),
        temp_max=round_half_up("range_max"),
    )

    def format_effect(effect: Column) -> Column:
        fields = {name: effect[name] for name in ("feature", "actual", "average")}
        return make_struct(
            **fields,
            vs_average=signed_percent_text(effect["vs_average_pct"]),
            impact=effect["impact"],
        )

    def format_analogue(day: Column) -> Column:
        fields = {name: day[name] for name in ("analogue_date", "actual_temp")}
        return make_struct(**fields, similarity=_similarity_score(day["score"]))

    joined_df = _with_effects_and_pools(forecasts, daily, format_effect).withColumn(
        "temps", F.sort_array("pool.temp")
    )
    return joined_df.select(
        *key,
        "target_date",
        format_forecast_day("target_date", "temp_avg").alias("label"),
        round_half_up("base").alias("base_value"),
        round_half_up("temp_avg").alias("final_prediction"),
        F.concat("effects", F.transform(_forecast_contribution(), format_effect)).alias(
            "features"
        ),
        F.when(F.size("temps") > 0, historical_range).alias("historical_range"),
        F.transform(_nearest_pool_days(N_SIMILAR_DAYS), format_analogue).alias(
            "analogues"
        ),
    )


def build_captions(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Build the display text for each ``build_explanations`` record: feature values and similar-day comparisons."""

    def format_effect(effect: Column) -> Column:
        unit = F.element_at(F.lit(_UNITS), effect["pos"])
        percent = effect["vs_average_pct"]
        percent_suffix = F.when(
            percent.isNotNull(), F.format_string("(%s)", signed_percent_text(percent))
        )
        typical_text = F.format_string("Typical: %.1f %s", effect["average"], unit)
        return make_struct(
            feature=effect["feature"],
            description=F.element_at(F.lit(_DESCRIPTIONS), effect["pos"]),
            unit=unit,
            current_text=F.concat_ws(
                " ",
                F.format_string("Current: %.1f %s", effect["actual"], unit),
                percent_suffix,
            ),
            typical_text=F.when(effect["average"].isNotNull(), typical_text),
        )

    def format_analogue(day: Column) -> Column:
        date = day["analogue_date"]
        temp_diff = round_float_noise(day["actual_temp"] - F.col("temp_avg"))
        direction = F.when(temp_diff > 0, " warmer than forecast").otherwise(
            " cooler than forecast"
        )
        near_match_text = F.when(
            F.abs(temp_diff) < NEARLY_IDENTICAL_THRESHOLD,
            "Nearly identical to current forecast",
        )
        comparison = near_match_text.otherwise(
            F.concat(temperature_text(F.abs(temp_diff)), direction)
        )
        return make_struct(
            analogue_date=date,
            date_label=F.date_format(date, "MMMM dd, yyyy"),
            comparison=comparison,
        )

    return _with_effects_and_pools(forecasts, daily, format_effect).select(
        "forecast_id",
        "station_id",
        "target_date",
        F.concat("effects", F.transform(_forecast_contribution(), format_effect)).alias(
            "features"
        ),
        F.transform(_nearest_pool_days(N_SIMILAR_DAYS), format_analogue).alias(
            "analogues"
        ),
    )


def explain_served_forecast(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    """Run ``build_explanations`` on a newly generated forecast, whose rows are keyed by station and horizon."""
    issued_df = forecast.withColumns(
        {
            "forecast_id": F.xxhash64("station_id", "horizon"),
            "issued_on": F.date_sub("target_date", F.col("horizon")),
        }
    )
    return build_explanations(
        materialize(issued_df), daily, key=["station_id", "horizon", "source"]
    )


def publish_explanations(
    forecasts: DataFrame, daily: DataFrame, output_dir: str
) -> DataFrame:
    """Write the explanations as JSON Lines, including null fields, and return them."""
    explanations = materialize(build_explanations(forecasts, daily))
    explanations.write.json(output_dir, ignoreNullFields=False)
    return explanations


def _read_forecasts_and_daily(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "issued_forecasts", "obs_daily")


def feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each forecast by the latest weather's deviation from its historical average."""
    return compute_contributions(*_read_forecasts_and_daily(spark, data_dir))


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three weather features with the largest impact on each forecast, plus humidity."""
    return select_top_effects(*_read_forecasts_and_daily(spark, data_dir))


def forecast_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast's contributions as warming and cooling steps of a waterfall chart."""
    return build_waterfall_steps(*_read_forecasts_and_daily(spark, data_dir))


def forecast_takeaway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each forecast's change from the recent baseline and its position in the month's historical range."""
    return build_takeaways(*_read_forecasts_and_daily(spark, data_dir))


def analogue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the two past days most similar to each forecast day, at the same station and time of year."""
    return find_similar_past_days(*_read_forecasts_and_daily(spark, data_dir))


def forecast_deep_dive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the explanation job: build one nested record per forecast day and also write the records as JSON."""
    return publish_explanations(
        *_read_forecasts_and_daily(spark, data_dir), new_work_dir(spark, "deep-dives")
    )


def deep_dive_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display text for each forecast's explanation: descriptions, units, values and similar-day labels."""
    return build_captions(*_read_forecasts_and_daily(spark, data_dir))


def seasonal_deep_dive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each day of today's seasonal forecast before it is published, for every station with history."""
    return explain_served_forecast(
        seasonal_forecast(spark, data_dir), read_table(spark, data_dir, "obs_daily")
    )
