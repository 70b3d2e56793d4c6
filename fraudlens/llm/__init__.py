"""Operators that transform a web crawl into training data for language models.

All operators follow these conventions:

- Input columns are preserved, and an output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
- Results depend only on row values, never on row order or partitioning.
- Intermediate tables are stored as Parquet under ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy routines by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
