"""Operators that prepare a text corpus for training language models.

Unless stated otherwise, operators take *documents*: a DataFrame with ``doc_id`` and ``text`` columns. Operators that
annotate documents preserve all rows and columns, and an output column replaces an input column of the same name.
Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text positions are zero-based code point
offsets, and end offsets are exclusive.
"""

import sys

from pyspark import cloudpickle

# Serialise this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
