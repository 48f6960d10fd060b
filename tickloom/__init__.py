"""Market trade analytics on Spark: from raw feed frames to flagged bars, dashboards and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task-side functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
