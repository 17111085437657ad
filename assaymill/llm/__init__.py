"""Prepare a text corpus for language model training.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. They select only
the columns they need, so extra columns never cause name collisions. Null text is treated as empty,
text is never truncated on read, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
