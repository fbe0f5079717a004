"""logpulse: web-server access-log analytics on Apache Spark.

The package turns raw access-log text into typed request tables, computes
request-rate, bandwidth and error metrics over gap-filled time buckets,
forecasts short-term load with Holt's linear smoothing, flags traffic spikes
and recommends instance counts under a cooldown policy, for many sites at
once, in batch and in Structured Streaming.

Layout:

* ``functions``  - Column -> Column expressions (parsing, status labels,
  utilisation estimates, display formats, time buckets).
* ``operators``  - DataFrame -> DataFrame transformations built from them.
* ``sources``    - readers and writers (log text, tables, JSON history
  documents, delimited exports).
* ``plans``      - ready-made jobs of the form ``job(spark, data_dir)`` that
  read the standard tables below ``data_dir`` and return a DataFrame.
* ``streaming``  - incremental versions of the monitoring and scaling jobs.
"""

__version__ = "0.1.0"
