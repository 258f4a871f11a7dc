"""Operators for preparing text corpora for language-model training.

Each module holds one operator: a general function over DataFrames and a
thin query that applies it to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks are shipped with them, so executors need
# Python and its libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
