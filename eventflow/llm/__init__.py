"""Preparing text corpora for language-model training: deduplication, filtering, scoring and packing.

Every operator takes DataFrames and column names and keeps the rest of its input untouched;
``eventflow.llm.jobs`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
