"""Operators that turn a web crawl into training data for language models.

All operators follow these conventions:

* Null text is treated as empty. Texts are always processed whole, so a task's memory usage scales with its longest
  text rather than its partition size.
* Ids may be null or duplicated. Rows with the same id and text get the same result.
* An operator that adds columns replaces input columns of the same name, and passes all others through.
* Intermediate results are checkpointed as Parquet tables under ``spark.checkpoint.dir``, so losing an executor only
  requires rerunning that executor's tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
