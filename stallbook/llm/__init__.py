"""Operators that turn a web crawl into training data for a language model.

Spark handles partitioning, joins and aggregation. Steps that SQL can't express run NumPy over Arrow batches.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
