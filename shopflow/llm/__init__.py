"""Operators for preparing language-model training data: documents, web pages, conversations and embeddings.

Functions that run in Python workers travel with their code, so executors need no copy of this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
