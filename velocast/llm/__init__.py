"""Operators that prepare text corpora for language-model training.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to a folder of tables. Documents are rows with ``doc_id`` and ``text``; a null
text counts as an empty one, and other columns are ignored unless an operator
says otherwise.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
