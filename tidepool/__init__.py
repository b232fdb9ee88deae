"""tidepool: reusable Spark jobs for feeds, link graphs, registers and classifiers.

The package is organised by role:

* ``sources``   - reading tables, text lines and CSV; staging and sharding files.
* ``functions`` - column expressions (literal splitting, unit conversion, hashing).
* ``operators`` - DataFrame-to-DataFrame building blocks (windows, graphs, joins, models).
* ``streaming`` - file streams, sinks and bounded runs of Structured Streaming queries.
* ``plans``     - the named jobs, each a function ``(spark, data_dir, ...) -> DataFrame``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
