"""Operators that prepare text corpora for language-model training."""

from pyspark import cloudpickle

import hangar

# Tasks get this library's functions by value, so executors need not have it installed.
cloudpickle.register_pickle_by_value(hangar)
