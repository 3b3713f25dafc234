"""Operators that prepare text corpora for training language models.

All operators treat null text as an empty string. Duplicate rows and null ids get no special handling. Extra columns
pass through unchanged, unless an output column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
