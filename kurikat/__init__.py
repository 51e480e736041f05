"""kurikat: prepare, audit and search catalogs of items tagged against a taxonomy on Spark.

The package turns raw material and standard exports into a prepared catalog (snapshot),
answers faceted, accent- and case-insensitive searches over it, and reports on the data.

Layout:
    functions  column expressions (folding, trimming, list decoding, display text)
    sources    table, CSV, file fingerprint and snapshot readers/writers
    operators  DataFrame -> DataFrame building blocks (prepare, search, taxonomy, reports, ...)
    plans      end-to-end pipelines composed from the operators (build, batch search, cards)
    streaming  Structured Streaming versions of the incremental jobs
    jobs       runnable jobs that take (spark, tables_dir) and return a DataFrame
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python workers need the UDF code even when the package is not installed on them:
# pickle this package's functions by value so tasks carry them.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
