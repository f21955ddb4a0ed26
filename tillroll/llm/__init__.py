"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a folder.  Functions sent to Python workers are
pickled by value, so the workers need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
