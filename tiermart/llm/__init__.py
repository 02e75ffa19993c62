"""Text corpus preparation for language model training.

Unless documented otherwise, operators take DataFrames with `doc_id` and `text` columns and ignore
all other columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
