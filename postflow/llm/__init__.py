"""Prepare language model training data from a corpus.

The operators read documents with an integer ``doc_id`` and a string ``text``. They treat null
text as empty, process duplicate rows individually, and return no rows for empty input. Extra
input columns are ignored, regardless of their names.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
