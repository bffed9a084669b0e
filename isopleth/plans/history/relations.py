"""Pairwise relationships between measures and nearest-neighbour search for similar days."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isopleth.functions.columns import map_lookup, make_struct
from isopleth.operators.dedup import deduplicate_observations
from isopleth.operators.neighbours import find_cross_station_neighbours
from isopleth.sources.tables import read_current_daily, read_table

# Plot axis range for each measure.
AXIS_BOUNDS = {
    "temp": (20, 38),
    "humidity": (50, 95),
    "cloudcover": (10, 90),
    "solarradiation": (100, 350),
    "windspeed": (3, 25),
}
# Per-unit weight of each measure in the distance between two days.
SIMILARITY_WEIGHTS = {"temp": 6.0, "humidity": 0.3, "cloudcover": 0.2}
BLUE_HUE = 240


def build_scatter_points(
    daily_df: DataFrame, x: str = "cloudcover", y: str = "temp", color: str = "humidity"
) -> DataFrame:
    """Build one point per day. Hue scales from blue to red across the ``color`` axis bounds and is not clamped."""
    low, high = AXIS_BOUNDS[color]
    normalized_color = (F.col(color) - low) / (high - low)
    return daily_df.select(
        "station_id",
        "datetime",
        F.col(x).alias("x_value"),
        F.col(y).alias("y_value"),
        F.col(color).alias("color_value"),
        normalized_color.alias("color_share"),
        (BLUE_HUE * (1 - normalized_color)).alias("hue"),
    )


def fit_pairwise_regressions(daily_df: DataFrame) -> DataFrame:
    """Fit a least-squares line per station and ordered pair of measures, using days where both are non-null.

    Both orderings of a pair have the same moments, so only unordered pairs are aggregated.
    """
    pairs = list(combinations(AXIS_BOUNDS, 2))
    stack_args = ", ".join(
        f"{i}, nvl2({b}, {a}, NULL), nvl2({a}, {b}, NULL)"
        for i, (a, b) in enumerate(pairs)
    )

    def build_moments(index: int, col_name: str) -> Column:
        variance = F.when(F.min(col_name) < F.max(col_name), F.var_pop(col_name))
        measure = F.get(F.lit([pair[index] for pair in pairs]), "pair")
        return make_struct(
            measure=measure, mean=F.avg(col_name), variance=variance
        ).alias(col_name)

    moments_df = (
        daily_df.selectExpr(
            "station_id", f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)"
        )
        .groupBy("station_id", "pair")
        .agg(
            F.count("a").alias("n_pairs"),
            F.covar_pop("a", "b").alias("covariance"),
            build_moments(0, "a"),
            build_moments(1, "b"),
        )
        .selectExpr(
            "station_id", "n_pairs", "covariance", "stack(2, a, b, b, a) AS (x, y)"
        )
    )
    slope = F.expr("try_divide(nvl2(y.variance, covariance, 0), x.variance)")
    intercept = F.col("y.mean") - slope * F.col("x.mean")
    x_bounds = map_lookup(
        "x.measure", {measure: list(bounds) for measure, bounds in AXIS_BOUNDS.items()}
    )
    return moments_df.select(
        "station_id",
        F.col("x.measure").alias("x_measure"),
        F.col("y.measure").alias("y_measure"),
        "n_pairs",
        slope.alias("slope"),
        intercept.alias("intercept"),
        (intercept + slope * x_bounds[0]).alias("y_at_low"),
        (intercept + slope * x_bounds[1]).alias("y_at_high"),
    )


def find_cross_station_similar_days(
    daily_df: DataFrame, k: int = 2, tolerance: float = 1.0
) -> DataFrame:
    """For each day, find the ``k`` most similar days at other stations in the same calendar month."""
    return find_cross_station_neighbours(
        daily_df.withColumn("month", F.month("datetime")),
        "month",
        SIMILARITY_WEIGHTS,
        k,
        tolerance,
    )


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily scatter plot points of temperature against cloud cover, coloured by humidity."""
    return build_scatter_points(
        deduplicate_observations(read_table(spark, data_dir, "obs_daily"))
    )


def measure_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a linear regression for each station and pair of main measures."""
    return fit_pairwise_regressions(read_current_daily(spark, data_dir))


def approx_network_analogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's two approximate nearest neighbours at other stations, within 1.0 of the optimal distance."""
    return find_cross_station_similar_days(read_current_daily(spark, data_dir))
