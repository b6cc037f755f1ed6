"""Operators that prepare a text corpus for training a language model. See README.md in this folder."""

import sys

from pyspark import cloudpickle

# Pickle the array-processing code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
