"""Multi-touch marketing attribution on Spark.

From sessions, session costs and conversions, the library builds the customer journey for each order,
distributes the order's credit across the journey's sessions, and reports spend, credit, cost per order
and return on ad spend by channel and day.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
