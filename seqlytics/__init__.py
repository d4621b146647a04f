"""Behaviour and event-sequence analytics on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's functions by value, so executors need only PySpark, numpy, pandas and pyarrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
