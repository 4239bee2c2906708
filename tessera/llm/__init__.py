"""Operators for preparing text corpora and embeddings for model training.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them
to the ``documents`` and ``embeddings`` tables of a folder. A row is one document: where
an id occurs twice, both rows count and both come back. A NULL text reads as empty.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the functions of this package with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
