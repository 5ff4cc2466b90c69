"""Operators that turn a web crawl into training data for language models.

Each operator reads the DataFrame columns listed in its docstring, ignores the rest, and returns its own schema.
Task code is pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
