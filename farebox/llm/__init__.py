"""Operators that turn a corpus of documents into training data.

The Python functions that run inside tasks travel with the tasks, so executors
need this package's dependencies but no copy of the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
