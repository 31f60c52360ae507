"""Online anomaly scores and one-step forecasts for fleets of sensors, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
