"""wardstat: hospital capacity and demand analytics on Apache Spark.

The library turns landed public-health extracts (monthly admissions, amount
paid and mean stay per municipality, ICD-10 chapter counts, bed counts,
population records, territorial hierarchy documents, facility documents and
crosstab HTML pages) into a star schema, derives per-unit capacity indicators,
fits demand models and publishes reports, serving documents and data-quality
checks.  Every job is a DataFrame / Spark SQL plan so that Catalyst and AQE
choose the physical strategy.

Packages:
  functions  column expressions (rounding, months, text cleaning)
  sources    readers for landed tables, documents and pages; sinks; catalog
  operators  reusable Spark operators (global ranking, exact quantiles,
             least squares, clustering, silhouette, check rows)
  plans      the domain jobs (star schema, indicators, reports, models,
             quality, serving, facilities, whole refresh)
  streaming  Structured Streaming and incremental ingestion jobs
  jobs       one (spark, base_dir) -> DataFrame entry point per query
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's Python UDF and mapInPandas bodies by value, so Python
# workers do not need the package installed or on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
