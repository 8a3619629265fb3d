"""Operators that prepare a text corpus for training language models.

This package is pickled by value with task closures, so it does not need installing on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
