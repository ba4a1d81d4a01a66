"""tradeflow: Spark-native analytics for market trade streams.

The library turns raw exchange feed frames and topic messages into typed
trades, keeps an append-only trade log and a keyed trade table, maintains
per-symbol hourly trade counts and volumes (in batch or as a stream), and
reports on the most recent completed hours.  Every step is a DataFrame
transformation on built-in Spark operators, so the same code runs on a laptop
and on a large cluster.

Sub-packages:

* ``functions`` - column expressions (JSON decoding/encoding, time keys).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``sources``   - readers and writers for frames, topics, the trade log,
                  the keyed trade table and the rollup store.
* ``streaming`` - Structured Streaming jobs (ingest, keyed upsert, windowed
                  hourly rollup).
* ``plans``     - composed jobs that read a data folder and return a result.
"""

__version__ = "0.1.0"
