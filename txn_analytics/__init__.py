"""Payment-transaction analytics on Spark, for tables and Structured Streaming alike.

Records arrive on a message topic as JSON payloads. The library decodes and parses them
leniently against a fixed six-field schema, validates them by amount, keeps an audit trail
and a quarantine, and reports revenue and validity per micro-batch, together with a family
of batch analytics over the whole topic (revenue breakdowns, event-time windows, data
quality checks, sketches and simple models).

Every transformation is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so it serves a static table and a micro-batch the same way.

Layout:

* ``functions``  - column-level building blocks: decoding, parsing, time casts, formatting.
* ``operators``  - relational operators over typed rows: summaries, breakdowns, checks.
* ``sources``    - topic, table and generator inputs.
* ``sinks``      - audit log, quarantine, report, topic and cumulative-totals outputs.
* ``streaming``  - the streaming consumer and the other long-running queries.
* ``plans``      - named jobs, each ``(spark, data_dir) -> DataFrame`` over stored tables.
"""

__version__ = "0.1.0"
