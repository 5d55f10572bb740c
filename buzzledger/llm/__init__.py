"""Operators that prepare a text corpus for language model training. Nothing else in the library imports them.

Unless documented otherwise, an operator returns one row per input row, including duplicates, with its output columns
appended. Output columns replace input columns of the same name, and all other columns pass through unchanged. Empty
input produces an empty DataFrame with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
