"""Operators that prepare text corpora for language-model training.

The functions that run inside Python workers travel with their code, so the
workers need no installed package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
