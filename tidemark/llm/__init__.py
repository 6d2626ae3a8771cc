"""Preparation of text corpora for language-model training: cleaning, deduplication, scoring, mixing, packing."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
