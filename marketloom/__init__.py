"""Price indicators, news sentiment and next-day forecasts as PySpark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
