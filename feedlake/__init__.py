"""feedlake: news-feed ingestion, filtering and table maintenance on Spark.

The package turns raw feed fetches (JSON bodies) and delivered delimited article
files into typed article rows, filters and renders them, keeps them in keyed and
url-keyed tables, and runs the same transforms as Structured Streaming jobs.

Layout:

* ``sources``    readers of the raw tables and of delimited lines, the HTTP fetcher
* ``functions``  Column expressions (strict JSON, keyword match, rendering, ids, time)
* ``operators``  ``DataFrame -> DataFrame`` transforms that compose with ``df.transform``
* ``plans``      named jobs: each takes ``(spark, tables_dir, ...)`` and returns a DataFrame
* ``streaming``  Structured Streaming versions of the jobs
"""

import sys

from pyspark import cloudpickle

# Python code this package runs on executors (the NFKC UDF, the sketch and the
# HTTP fetcher) is shipped by value, so executors need not have the package
# installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
