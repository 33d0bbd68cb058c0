"""Sheetpress converts transposed questionnaire sheets into typed tables and localised reports on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
