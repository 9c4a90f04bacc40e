"""Forecast daily closing prices for many symbols at once on Spark, and monitor the services that publish them."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's functions by value, so executors need NumPy and PyArrow installed but not closecast.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
