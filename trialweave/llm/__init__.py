"""Operators for preprocessing a text corpus for language model training.

``jobs`` applies each operator to a directory of tables. The rest of the library does not depend on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
