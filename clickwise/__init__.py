"""Distributed ranking and evaluation of promoted ads on Spark.

The library turns impression and click logs into typed tables, dictionary
codes, leakage-free splits, feature tables, model scores, per-display ad
rankings and ranking metrics.  Every public function takes and returns Spark
DataFrames (or writes to a path it is given); the caller owns the session.

Subpackages:

* ``functions``  column expressions (hashing, calendar buckets, id lists, sparse rows)
* ``operators``  DataFrame operators (dense codes, dictionaries, splits, top-k, imputation,
  ranking, metrics, relational helpers)
* ``models``     scorers: smoothed click rate, naive Bayes variants, seeded random scores,
  field-aware factorization machines
* ``sources``    CSV/JSON/Parquet/score-file readers and writers, declared schemas
* ``plans``      end-to-end jobs over the log tables
* ``streaming``  Structured Streaming and incremental batch jobs
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "models", "sources", "plans", "streaming"]
