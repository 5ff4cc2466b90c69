"""NumPy kernels that Spark tasks apply to one bounded block of rows.

These modules import nothing from the rest of the library and are pickled by value with the task, so executors do
not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
