"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns DataFrames.
`queries.py` applies them to a folder of tables.

The functions that run inside Python workers are shipped with the job by value,
so executors need this package's dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
