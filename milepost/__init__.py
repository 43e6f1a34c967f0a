"""Speed enforcement, accident detection and traffic analytics over vehicle position reports."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside Python tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
