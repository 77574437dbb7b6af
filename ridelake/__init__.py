"""Spark jobs for taxi ride records, in batch and as a stream.

The package decodes JSON trip messages, checks them against data-quality
rules, sets rejects aside, adds pickup and dropoff zones and stores the
result.  On the stored trips it computes the dashboard's filtered metrics,
zone centroids and map points, and it trains and evaluates a tip classifier
and a fare regressor with Spark ML.

Layout:

* ``functions`` - column expressions (parsing, calendar, formatting, geometry)
* ``sources``   - readers and writers (Parquet, CSV, JSON messages, JDBC, Kafka)
* ``operators`` - DataFrame-to-DataFrame transforms
* ``streaming`` - the Structured Streaming ingest and its micro-batch writer
* ``plans``     - named jobs that read a data folder and return a DataFrame
"""

__version__ = "0.1.0"
