"""Rental-listing analytics on Spark: ingest, walk scores, rent models, monitoring and dashboards."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task-side helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
