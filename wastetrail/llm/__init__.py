"""Preparing text for training language models: filtering, deduplication, mixing and packing.

Functions of this package that run in tasks travel to the executors by value,
so executors need not have it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
