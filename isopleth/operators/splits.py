"""Chronological train/test splits and cross-validation folds. Evaluation rows always follow the training rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isopleth.operators.series import Series

TRAIN_PERCENT = 80
N_FOLDS = 4


def split_in_time(
    series: Series, train_percent: int = TRAIN_PERCENT, output_col: str = "split"
) -> DataFrame:
    """Add ``pos`` and ``output_col``: 'train' for each series' first ``train_percent`` (rounded down), else 'test'."""
    is_train = F.expr(f"pos < length * {train_percent} div 100")
    numbered_df = series.numbered().rows
    return numbered_df.withColumn(
        output_col, F.when(is_train, "train").otherwise("test")
    ).drop("length", "_block")


def assign_folds(series: Series, n_folds: int = N_FOLDS) -> DataFrame:
    """Replicate each row into its expanding-window folds, adding a one-based ``fold``, ``pos`` and ``fold_role``.

    The end of each series is divided into ``n_folds`` equal validation windows. Each fold validates on one window
    and trains on all preceding rows. Series too short to put a row in every window are dropped.
    """
    return (
        series.numbered()
        .rows.where(F.col("length") > n_folds)
        .withColumn("_stretch", F.expr(f"length div {n_folds + 1}"))
        .withColumn("fold", F.explode(F.lit(list(range(1, n_folds + 1)))))
        .withColumn(
            "_cut", F.col("length") - (n_folds + 1 - F.col("fold")) * F.col("_stretch")
        )
        .where("pos < _cut + _stretch")
        .withColumn("fold_role", F.expr("if(pos < _cut, 'train', 'validate')"))
        .drop("length", "_stretch", "_cut", "_block")
    )
