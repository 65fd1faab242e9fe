"""Preparation of text corpora for training language models.

One module per operator; each takes DataFrames and returns DataFrames. The
functions that run in Spark tasks travel with the job, so executors need no
copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
