"""Operators for preparing large text corpora: deduplication, filtering, masking, mixing, encoding.

Nothing else in the library depends on this subpackage.  Functions that run in
Python workers travel with the job, so executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
