"""Operators that turn raw web text into training data for language models.

Functions that run inside Spark tasks are sent along with the tasks, so the
executors need numpy, pandas and xxhash, but not this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
