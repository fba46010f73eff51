"""Text corpus preparation for language model training: filtering, deduplication, mixing,
tokenization and sharding.

The operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators
that add columns preserve the input columns, but overwrite any with the same name as an output
column. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
