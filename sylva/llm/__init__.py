"""Preparing text corpora for language-model training.

Operators take a DataFrame with an integer id and a text column and return a
DataFrame.  Their Python kernels run inside Spark tasks on Arrow batches and
are shipped with the job, so executors need NumPy and PyArrow but not this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
