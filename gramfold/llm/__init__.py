"""Operators that prepare documents for training large language models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
