"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions on DataFrames; ``jobs`` applies
them to the stored ``documents`` and ``pages`` tables. Functions that run in
Python workers are sent by value, so the package need not be installed on the
executors.
"""

from edgetally.runtime import ship_by_value

ship_by_value(__name__)
