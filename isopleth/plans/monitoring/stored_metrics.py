"""Read the model metrics stored by retraining runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isopleth.functions.columns import make_struct
from isopleth.functions.parsing import json_number, parse_json_object
from isopleth.operators.dedup import first_row_per_key
from isopleth.operators.metrics import SPLITS
from isopleth.schema import HORIZONS
from isopleth.sources.tables import read_table, read_tables

# Fallback for stations whose stored metrics are missing or cannot be parsed.
DEFAULT_METRICS = {
    "train": {"rmse": 0.8, "mae": 0.6, "r2": 0.71},
    "test": {"rmse": 0.78, "mae": 0.62, "r2": 0.71},
}


def _get_latest_successful_runs(runs_df: DataFrame) -> DataFrame:
    successful_runs_df = runs_df.where("status = 'success' AND finished_at IS NOT NULL")
    return first_row_per_key(
        successful_runs_df, ["station_id"], F.desc("finished_at"), F.desc("run_id")
    )


def get_latest_metrics(stations_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return a train and a test row per station from its latest successful run, never falling back to older runs."""
    summaries_df = _get_latest_successful_runs(runs_df).select(
        "station_id", "run_id", parse_json_object("metrics_json").alias("summary")
    )
    has_stored_metrics = F.col("summary").isNotNull()

    def build_split_metrics(split: str) -> Column:
        stored_metrics = F.try_element_at("summary", F.lit(split))
        metric_cols = {
            name: F.when(
                has_stored_metrics,
                json_number(F.try_variant_get(stored_metrics, f"$.{name}", "variant")),
            ).otherwise(default)
            for name, default in DEFAULT_METRICS[split].items()
        }
        origin = F.when(has_stored_metrics, "stored").otherwise("default")
        return make_struct(
            split=split, run_id=F.col("run_id"), origin=origin, **metric_cols
        )

    joined_df = stations_df.join(summaries_df, "station_id", "left")
    return joined_df.select(
        "station_id", F.inline(F.array(*map(build_split_metrics, DEFAULT_METRICS)))
    )


def extract_horizon_metrics(runs_df: DataFrame) -> DataFrame:
    """Return one row per successful run, horizon and split with stored metrics. Non-numeric values become null."""

    def build_horizon_metrics(horizon: int, split: str) -> Column:
        scores = F.try_variant_get(
            "per_target", f"$['temp_t+{horizon}'].{split}", "map<string, variant>"
        )
        return make_struct(horizon=horizon, split=split, scores=scores)

    run_keys = ["run_id", "station_id", "finished_at"]
    per_target = F.try_element_at(
        parse_json_object("metrics_json"), F.lit("per_target")
    )
    metric_cols = (
        json_number(F.try_element_at("scores", F.lit(name))).alias(name)
        for name in ("rmse", "mae", "r2", "mse")
    )
    return (
        runs_df.where("status = 'success'")
        .join(
            _get_latest_successful_runs(runs_df).selectExpr(
                *run_keys, "true AS is_latest"
            ),
            run_keys,
            "left",
        )
        .withColumns(
            {"is_latest": F.col("is_latest").isNotNull(), "per_target": per_target}
        )
        .select(
            *run_keys,
            "is_latest",
            F.inline(
                F.array(
                    *(
                        build_horizon_metrics(h, split)
                        for h in HORIZONS
                        for split in SPLITS
                    )
                )
            ),
        )
        .where("scores IS NOT NULL")
        .select(*run_keys, "is_latest", "horizon", "split", *metric_cols)
    )


def stored_horizon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-horizon train and test metrics for all successful runs, flagging each station's latest run."""
    return extract_horizon_metrics(read_table(spark, data_dir, "retrain_log"))


def latest_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest stored model metrics, or defaults if they are missing or cannot be parsed."""
    return get_latest_metrics(*read_tables(spark, data_dir, "stations", "retrain_log"))
