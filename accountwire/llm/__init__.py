"""Operators that prepare text, chats, web pages and vectors as training data for language models.

Nothing else in the library depends on this package. Its task code is pickled by value, so
executors need NumPy, PyArrow and the tokenizer libraries, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
