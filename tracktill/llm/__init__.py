"""Prepare text corpora for language model training.

The operators take and return DataFrames. :mod:`tracktill.llm.queries` applies each of them to a
directory of corpus tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
