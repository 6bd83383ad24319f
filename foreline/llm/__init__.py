"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, an operator takes documents with a ``text`` column, treats null text as
empty, and returns every row with its output columns added. An existing column with the same name
as an output column is overwritten; all others pass through regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
