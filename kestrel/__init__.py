"""kestrel: log, order-stream and sales analytics expressed as Spark DataFrame jobs.

Sub-packages:

* ``sources`` - readers and writers (text lines, parquet tables, JDBC,
  JSON documents, message topics, file-backed streams).
* ``functions`` - column expressions (address parsing, tokenizing, URL parsing,
  number validation, text cleaning, the geometric-mean aggregate).
* ``operators`` - reusable relational building blocks that Spark lacks as a
  single call (bucketed range join, distributed ordinals, top-N per group,
  set algebra over keyed members, size-checked broadcast).
* ``plans`` - the batch jobs, one module per subject area.
* ``streaming`` - Structured Streaming jobs with checkpointed, replay-safe sinks.
"""

__all__ = ["session"]
