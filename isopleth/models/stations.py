"""Per-station training and scoring, with one model for each of the five forecast horizons.

A station has at most one example per calendar day, so its data fits in a single task and stations train in parallel.
Spark ML does not support per-group training. A few hundred examples support only very shallow trees, so the models
are gradient-boosted decision stumps.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isopleth.models.daily import spread_by_station, vector_examples
from isopleth.operators.series import UNBOUNDED_FRAME, Series
from isopleth.operators.splits import split_in_time
from isopleth.plans.features.daily import TARGETS
from isopleth.plans.monitoring.gates import MIN_SPAN_DAYS
from isopleth.schema import HORIZONS
from isopleth.session import new_work_dir
from isopleth.sources.store import StoredTable
from isopleth.sources.tables import read_current_daily

N_TREES = 60
LEARNING_RATE = 0.1
MIN_LEAF_ROWS = 20
# Number of top features per round that set the next round's pruning threshold, and its relative rounding tolerance.
_N_LEADERS, _ROUNDING_MARGIN = 4, 1e-6

_MODEL_SCHEMA = "offset double, trees array<struct<feature: int, threshold: float, low: double, high: double>>"
_REPORT_SCHEMA = (
    "station_id long, horizon int, n_train long, n_test long, train_rmse double, test_rmse double, test_mae double, "
    "baseline_train_rmse double, baseline_test_rmse double"
)


def _rmse(errors: np.ndarray) -> float:
    return float(np.sqrt(np.square(errors).mean()))


class StumpLearner:
    """Fits gradient-boosted decision stumps on a station's feature matrix ``x``, presorted once for all targets."""

    def __init__(self, x: np.ndarray):
        self._columns = np.ascontiguousarray(x.T)
        order = np.argsort(self._columns, axis=1, kind="stable")
        self._values = np.take_along_axis(self._columns, order, axis=1)
        self._order = np.ascontiguousarray(order[:, :-1])
        n_low = np.arange(1, len(x))
        can_split = (self._values[:, :-1] < self._values[:, 1:]) & (
            np.minimum(n_low, len(x) - n_low) >= MIN_LEAF_ROWS
        )
        self._weights = can_split / (n_low * (len(x) - n_low))

    def boost(self, residuals: np.ndarray) -> list[tuple[int, float, float, float]]:
        """Greedily fit stumps to the remaining residuals and return them as (feature, threshold, low, high).

        The square root of a split's gain changes by at most the standard deviation of the change in residuals. This
        gives an upper bound for pruning: a feature is re-evaluated only when it could have become the best one.
        """
        n_features = len(self._columns)
        stumps = []
        top_features = np.array([0])
        sqrt_gains = np.full(n_features, np.inf)
        last_eval_round = np.zeros(n_features, dtype=int)
        residual_history = np.empty((N_TREES, len(residuals)))
        for round_index in range(N_TREES if self._weights.any() else 0):
            residual_history[round_index] = centred_residuals = (
                residuals - residuals.mean()
            )
            change_std = np.sqrt(
                np.square(residual_history[: round_index + 1] - centred_residuals).mean(
                    axis=1
                )
            )
            prune_threshold = np.sqrt(
                self._gains(centred_residuals, top_features).max()
            ) * (1 - _ROUNDING_MARGIN)
            candidates = np.flatnonzero(
                ~(sqrt_gains + change_std[last_eval_round] < prune_threshold)
            )
            gains = self._gains(centred_residuals, candidates)
            max_gains = gains.max(axis=1)
            sqrt_gains[candidates], last_eval_round[candidates] = (
                np.sqrt(max_gains),
                round_index,
            )
            best_index = max_gains.argmax()
            top_features = candidates[max_gains.argsort()[-_N_LEADERS:]]
            if not max_gains[best_index]:
                break
            feature = candidates[best_index]
            threshold = self._values[feature, gains[best_index].argmax()]
            is_low = self._columns[feature] <= threshold
            low, high = (
                LEARNING_RATE * residuals[leaf_mask].mean()
                for leaf_mask in (is_low, ~is_low)
            )
            residuals = residuals - np.where(is_low, low, high)
            stumps.append((int(feature), float(threshold), low, high))
        return stumps

    def _gains(self, centred_residuals: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the variance reduction of every candidate split of the given features."""
        gains = centred_residuals.take(self._order[features])
        np.square(np.cumsum(gains, axis=1, out=gains), out=gains)
        return np.multiply(gains, self._weights[features], out=gains)


def _fit_station(examples: pa.Table) -> list[dict]:
    """Fit a station's models and return one record per horizon, or none if the train or test split is empty."""
    examples = examples.sort_by("datetime")
    is_train = np.asarray(examples["split"]) == "train"
    if is_train.all() or not is_train.any():
        return []
    x = np.stack(examples["x"].to_numpy())
    learner, records = StumpLearner(x[is_train]), []
    for horizon, target in zip(HORIZONS, TARGETS):
        labels = examples[target].to_numpy()
        offset = float(labels[is_train].mean())
        baseline_errors = labels - offset
        trees = learner.boost(baseline_errors[is_train])
        errors = baseline_errors - sum(
            np.where(x[:, feature] <= threshold, low, high)
            for feature, threshold, low, high in trees
        )
        records.append(
            {
                "horizon": horizon,
                "n_train": int(is_train.sum()),
                "n_test": int((~is_train).sum()),
                "train_rmse": _rmse(errors[is_train]),
                "test_rmse": _rmse(errors[~is_train]),
                "test_mae": float(np.abs(errors[~is_train]).mean()),
                "baseline_train_rmse": _rmse(baseline_errors[is_train]),
                "baseline_test_rmse": _rmse(baseline_errors[~is_train]),
                "offset": offset,
                "trees": trees,
            }
        )
    return records


def train_per_station(days: DataFrame, model_table: StoredTable) -> DataFrame:
    """Train models for each station with at least a year of history and return their error metrics.

    Overwrites ``model_table`` with one row per station and horizon, holding the model's ``offset`` and ``trees``. If
    training fails for a station, the error is recorded in ``failure`` and the other stations are unaffected.
    """
    schema = StructType.fromDDL(f"{_REPORT_SCHEMA}, {_MODEL_SCHEMA}, failure string")
    arrow_schema = to_arrow_schema(schema)

    def fit(examples: pa.Table) -> pa.Table:
        try:
            with np.errstate(over="raise", invalid="raise"):
                records = _fit_station(examples)
        except (ArithmeticError, ValueError, IndexError) as error:
            records = [{"failure": repr(error)}]
        station_key = {"station_id": examples["station_id"][0].as_py()}
        return pa.Table.from_pylist(
            [station_key | record for record in records], arrow_schema
        )

    series = Series(spread_by_station(days))
    full_window = series.over(UNBOUNDED_FRAME)
    eligible = series.where(
        f"datediff(max(datetime) {full_window}, min(datetime) {full_window}) >= {MIN_SPAN_DAYS}"
    )
    models_df = (
        vector_examples(split_in_time(eligible), ["split"])
        .groupBy("station_id")
        .applyInArrow(fit, schema)
    )
    return (
        model_table.replace(models_df)
        .read()
        .where("failure IS NULL")
        .drop("offset", "trees", "failure")
    )


def score_per_station(days: DataFrame, model_table: StoredTable) -> DataFrame:
    """Score each station's examples with its saved models, returning one row per example and horizon."""
    add_tree_expr = "(total, tree) -> total + if(x[tree.feature] <= tree.threshold, tree.low, tree.high)"
    return (
        vector_examples(days)
        .join(model_table.read().where("failure IS NULL"), "station_id")
        .selectExpr(
            "station_id",
            "datetime",
            "horizon",
            f"aggregate(trees, `offset`, {add_tree_expr}) AS predicted",
        )
    )


def train_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per horizon for each station with at least a year of history and return the error metrics."""
    model_table = StoredTable(spark, new_work_dir(spark, "station-models"))
    return train_per_station(read_current_daily(spark, data_dir), model_table)
