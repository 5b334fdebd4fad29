"""Operators that turn a raw text corpus into training data for language models.

Each operator reads only the columns listed in its docstring, so extra columns are safe regardless
of their names. Null text is treated as an empty string throughout.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
