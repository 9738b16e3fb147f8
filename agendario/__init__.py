"""Spark jobs for an event catalog and the chat assistant that answers questions about it."""

import sys

from pyspark import cloudpickle

# Serialize the Python helpers that run inside tasks by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
