"""Operators that turn crawled text into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` and read no other columns unless documented, so
additional columns may have any name. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
