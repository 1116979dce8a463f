"""Preparing text corpora for language-model training.

Each module holds one operation on tables of documents or pages: it takes DataFrames and returns
a DataFrame. :mod:`bizhours.llm.jobs` runs each over a folder of stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their tasks; nothing is installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
