"""meteostream: Spark jobs for weather-station readings.

Raw JSON messages become typed readings, readings travel as bare Avro
records, and per-station statistics are computed over event-time windows
and kept in a keyed measure table.  Every transform is a DataFrame to
DataFrame function, so the same code serves batch tables and Structured
Streaming queries.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package travel to the executors whole, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
