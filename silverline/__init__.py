"""silverline: curation of raw retail feeds into clean, typed "silver" tables on Spark.

The package turns bronze deliveries (CSV, JSON lines, Avro messages, text and JDBC
tables) into current-state silver tables with keyed upserts, tombstone deletes,
masking of personal data, currency conversion and IP-range geolocation, and
derives reports from them. Every operator takes and returns DataFrames or Columns
built from native Spark expressions, so Catalyst plans the work and the same code
runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
