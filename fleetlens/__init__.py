"""fleetlens: vehicle-terminal telemetry analytics on Apache Spark.

The package turns raw position reports (JSON text lines and protobuf
messages from a message log), a geofence catalogue with its change log,
fence whitelists, probe lines and free text into analytic tables and
streaming jobs:

* ``functions``  column-level decoders and expressions (JSON reports,
  protobuf varint messages, probe ids, tokens, fence geometry, notices).
* ``operators``  reusable DataFrame operators (skew-safe presence scan,
  sharded top-k, size-checked broadcast joins, interval expansion,
  fence version history).
* ``sources``    table readers with explicit schemas, stream readers and
  JDBC readers for the fence catalogue.
* ``plans``      one function per analytic query, ``(spark, data_dir)``
  in, DataFrame out.
* ``streaming``  Structured Streaming jobs with checkpoints: ingestion,
  relay, presence with state, fence lookup with a timed table reload,
  windowed word counts and merge jobs.
"""

__version__ = "0.1.0"
