"""Hourly bike-share demand on Spark: datasets, forecasts, and their evaluation.

*Demand* is the number of rides that start at a station in an hour.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
