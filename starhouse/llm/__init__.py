"""Operators that turn a text corpus into training data for language models.

Functions that run on executors are pickled by value and shipped with their tasks, so the package
only needs to be installed on the driver.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
