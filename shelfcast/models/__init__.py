"""Training, validation and persistence of the boosted-tree demand model."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
