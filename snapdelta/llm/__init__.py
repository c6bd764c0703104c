"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with an integer `doc_id` and a `text` column. Null text is treated
as empty, a null id is treated like any other value, empty input produces empty output, and additional columns
may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
