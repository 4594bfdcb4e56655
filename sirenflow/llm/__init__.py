"""Preparation of text corpora for language-model training on Spark.

Each module holds one operator over a DataFrame; `queries` applies them to
the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the functions of this package with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
