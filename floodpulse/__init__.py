"""Seasonal public-health surveillance on Spark.

Use :mod:`floodpulse.jobs` to run end-to-end jobs on a directory of raw tables, or
:mod:`floodpulse.plans` to apply the same transformations to your own DataFrames.
"""

import sys

from pyspark import cloudpickle

from floodpulse.settings import DEFAULTS, Generation, Settings, Thresholds

__all__ = ["DEFAULTS", "Generation", "Settings", "Thresholds"]

# The few functions that run in Python workers are pickled by value, so executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
