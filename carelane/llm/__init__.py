"""Operators that turn a large text corpus into training data for language models.

Nothing else in carelane depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need carelane installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
