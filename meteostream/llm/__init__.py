"""Operators that turn a table of raw documents into training data for language models.

Every operator takes a DataFrame with ``doc_id`` and ``text`` (other columns are ignored or
passed through) and returns a DataFrame.  A null text counts as an empty one.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
