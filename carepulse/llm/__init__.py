"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies each
of them to the tables of a folder. Functions that run inside Spark's Python
workers travel with the job, so executors need no copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
