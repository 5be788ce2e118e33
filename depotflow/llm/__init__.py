"""Preparation of text corpora for language-model training.

Each module holds one operator on Spark DataFrames; ``queries.py`` applies them to the corpus tables
(``documents``, ``labels``, ``benchmark``, ``pages``) of a folder.
"""

import sys

from pyspark import cloudpickle

# Python workers get this package's functions with the task, so that a cluster needs no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
