"""Operators that turn a raw text corpus into training data for language models.

A document table has an integer ``doc_id`` column and a ``text`` column. Nothing else in the library depends
on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
