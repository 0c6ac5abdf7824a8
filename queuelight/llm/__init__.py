"""Text and vector preprocessing for LLM training: extraction, scoring, deduplication, search and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
