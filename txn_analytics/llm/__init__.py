"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` holds the named
jobs ``(spark, data_dir) -> DataFrame`` over a directory of stored tables.

Code that runs inside tasks travels with the job by value, so executors need not have this
package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
