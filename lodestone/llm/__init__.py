"""Preparation of text corpora for training language models.

Functions of this package that run inside Spark tasks are sent to the executors with the job, so
the executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
