"""Training, tuning, saving and serving the temperature models."""

import sys

from pyspark import cloudpickle

# Per-station models and ONNX scoring run Python on the executors. Pickle this package by value so that the
# library does not need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
