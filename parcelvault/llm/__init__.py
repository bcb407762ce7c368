"""Text corpus preparation for language-model training: scoring, filtering, mixing and packing.

Nothing else in the library imports this package. It provides two kinds of operator:

* Per-text operators are column functions, such as ``quality_score``. They preserve every row and
  touch no other column, so they are safe with nulls, duplicate rows and arbitrary column names.
* Cross-document operators take and return DataFrames, and each specifies its document key.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
