"""Spark jobs that turn landed pages, workbooks and SDMX responses into statistical panels."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few helpers that run in Python workers are serialised with their tasks. The package
# then only needs to be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
