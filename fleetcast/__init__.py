"""fleetcast: equipment-failure forecasting for a fleet of machines on Apache Spark.

Joins sensor telemetry with error, maintenance and failure logs, derives rolling
statistics, event counters and look-ahead labels, trains and evaluates boosted-tree
models per machine, and scores live sensor messages with Structured Streaming using
the same feature definitions as batch training.
"""

import sys

from pyspark import cloudpickle

# Python functions that Spark runs in tasks (pandas UDFs, grouped maps, state
# functions) are shipped by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
