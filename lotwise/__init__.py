"""Batch-record loading and production analytics for tablet and capsule plants, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
