"""PySpark jobs for movie catalogues, text, cluster metrics, visit counters and digit classifiers."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
