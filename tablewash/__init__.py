"""tablewash: cleanse dirty order files into partitioned, queryable tables with Spark.

The library is a set of plain DataFrame functions:

* ``tablewash.sources``   - reading raw CSV, writing and reading the partitioned
  clean table, catalog registration and schema discovery.
* ``tablewash.functions`` - column expressions (trimming, null tokens, casing,
  date and number parsing, validation rules).
* ``tablewash.operators`` - DataFrame -> DataFrame steps built from those
  expressions, quality metrics and reports.
* ``tablewash.plans``     - the orders cleansing preset and the batch job.
* ``tablewash.streaming`` - file-arrival selection and Structured Streaming
  forms of the job.
"""

__version__ = "0.1.0"
