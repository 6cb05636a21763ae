"""Text corpus preprocessing for language model training.

The operators work on *documents*: a table with an integer ``doc_id`` column, a ``text`` column and
any other columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
