"""Batch inference with externally trained ONNX models, stored as one file per horizon plus a JSON feature list."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isopleth.models.bundle import read_feature_list, target_name
from isopleth.models.serving import dated_predictions, scorable_days
from isopleth.operators.gaps import fill_forward
from isopleth.plans.features.daily import FEATURES
from isopleth.schema import HORIZONS
from isopleth.sources import files

FEATURE_LIST_FILE = "features.json"


def model_path(model_dir: str, horizon: int) -> str:
    return f"{model_dir}/{target_name(horizon)}.onnx"


def onnx_predictions(spark: SparkSession, model_dir: str) -> Column:
    """Return an array column of per-horizon predictions for feature vector ``x``, null where a model is missing."""
    paths = {
        index: model_path(model_dir, horizon) for index, horizon in enumerate(HORIZONS)
    }
    models = {
        index: files.read_bytes(spark, path)
        for index, path in paths.items()
        if files.exists(spark, path)
    }

    @F.arrow_udf("array<double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Imported lazily because onnxruntime is an optional dependency, needed only to score ONNX models.
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        sessions = {
            index: onnxruntime.InferenceSession(model, options)
            for index, model in models.items()
        }
        for batch in batches:
            x = batch.flatten().to_numpy().reshape(len(batch), -1)
            predictions = np.full((len(x), len(HORIZONS)), np.nan)
            for index, session in sessions.items():
                predictions[:, index] = session.run(
                    None, {session.get_inputs()[0].name: x}
                )[0].ravel()
            offsets = np.arange(0, predictions.size + 1, len(HORIZONS), dtype=np.int32)
            yield pa.ListArray.from_arrays(
                offsets, pa.array(predictions.ravel(), from_pandas=True)
            )

    return predict.asNondeterministic()("x")


def score_with_onnx(
    days: DataFrame, model_dir: str, feature_list_paths: Sequence[str] = ()
) -> DataFrame:
    """Return one prediction per horizon for each scorable day, using only data up to and including that day.

    Feature order comes from the feature list in ``model_dir``, falling back to the first readable file in
    ``feature_list_paths`` and then to the default ``FEATURES``.
    """
    spark = days.sparkSession
    features = (
        read_feature_list(
            spark, [f"{model_dir}/{FEATURE_LIST_FILE}", *feature_list_paths]
        )
        or FEATURES
    )
    features_df = scorable_days(
        days.withColumn("score_from", F.col("datetime")), features, fill_forward
    )
    return dated_predictions(
        features_df.withColumn("predictions", onnx_predictions(spark, model_dir))
    )
