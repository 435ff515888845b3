"""ripplekit: batch and streaming analytics on Spark DataFrames.

Web-log metrics, IP geolocation, click-stream and order-stream jobs, text
streams, keyed windows and replay-safe sinks, all written as DataFrame / SQL /
Structured Streaming plans so Catalyst plans them and Spark distributes them.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python workers (the ordered scan's partition
# function, the registered aggregate) are shipped by value, so executors do
# not need this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
