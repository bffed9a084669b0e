"""Reference pandas implementation of training example selection, used to verify the model jobs."""

from collections.abc import Callable

import numpy as np
import pandas as pd

from isopleth.plans.features.daily import MODEL_INPUTS
from isopleth.schema import HORIZONS

SplitSelector = Callable[[pd.DataFrame], pd.DataFrame]


def read_current_daily(data_dir: str) -> pd.DataFrame:
    rows = pd.read_parquet(f"{data_dir}/obs_daily.parquet").dropna(subset="datetime")
    return (
        rows.sort_values(["station_id", "datetime", "row_id"])
        .groupby(["station_id", "datetime"])
        .tail(1)
    )


def training_part(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.iloc[: len(rows) * 4 // 5]


def held_out_part(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.iloc[len(rows) * 4 // 5 :]


def get_fold_selectors(fold: int) -> tuple[SplitSelector, SplitSelector]:
    """Return the training and validation split selectors for a cross-validation fold."""

    def get_split_index(rows: pd.DataFrame, fold_number: int) -> int:
        return len(rows) - (5 - fold_number) * (len(rows) // 5)

    return (
        lambda rows: rows.iloc[: get_split_index(rows, fold)],
        lambda rows: rows.iloc[
            get_split_index(rows, fold) : get_split_index(rows, fold + 1)
        ],
    )


def apply_per_station(rows: pd.DataFrame, transform: SplitSelector) -> pd.DataFrame:
    return pd.concat(
        [transform(station_rows) for _, station_rows in rows.groupby("station_id")]
    )


def build_reference_examples(
    daily_df: pd.DataFrame, select_split: SplitSelector = lambda rows: rows
) -> pd.DataFrame:
    """Return the rows of each station's split for which all features can be computed, along with their targets."""

    def build_station_examples(rows: pd.DataFrame) -> pd.DataFrame:
        required_values = [
            rows["temp"].shift(lag) for lag in (-5, -4, -3, -2, -1, 0, 1, 2, 3, 5, 7)
        ]
        required_values += [
            (rows["sunset"] - rows["sunrise"]).shift(lag) for lag in (0, 1, 3, 5)
        ]
        is_example = (
            pd.concat(required_values, axis=1).notna().all(axis=1)
            & rows[MODEL_INPUTS].notna().any().all()
        )
        rows = rows.assign(
            last_week=rows["temp"].shift().rolling(7, min_periods=1).mean()
        )
        return rows.assign(**{f"target_{h}": rows["temp"].shift(-h) for h in HORIZONS})[
            is_example
        ]

    return apply_per_station(
        apply_per_station(daily_df, select_split), build_station_examples
    )


def rmse(errors: pd.Series | np.ndarray) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))
