"""Operators that prepare text for training language models. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy, pyarrow and xxhash installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
