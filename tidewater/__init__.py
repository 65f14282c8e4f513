"""tidewater: passenger, sequence, file-tree and message-stream analytics on Spark.

The package is organised by what the code does:

* ``functions``  - column expressions (family hash, port codes, payloads, paths)
* ``sources``    - readers and writers (CSV and JSON text, file listings, topics)
* ``operators``  - DataFrame transformations (groupings, runs, dedup, rollups)
* ``plans``      - end-to-end jobs that read, transform and write
* ``streaming``  - Structured Streaming jobs with checkpoints

Every transformation takes and returns DataFrames and never collects its
input to the Spark driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
