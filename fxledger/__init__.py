"""fxledger: a Spark-native payments ledger.

Messages about payment operations and exchange rates arrive on one topic as
JSON. fxledger lands them in a replay-safe raw log, stages them into typed
tables while quarantining bad messages, and publishes a daily mart per
(business day, source currency) of base-currency turnover, transaction counts,
average amounts and active senders. Reports on top of the mart explain how
turnover moves and which currencies move it.

Layout:

* ``sources``   - reading and writing tables, the message stream and CSV files.
* ``functions`` - column expressions: lenient JSON values, timestamps, money.
* ``operators`` - pure ``DataFrame -> DataFrame`` transforms shared by batch
  and streaming jobs.
* ``plans``     - jobs that read a folder of tables and compose operators;
  every job takes ``(spark, root)``.
* ``streaming`` - Structured Streaming jobs over the message stream and the
  raw log.
"""

BASE_CURRENCY = 420
"""Currency the mart reports turnover in."""

DONE_STATUS = "done"
"""Status of a completed operation version."""

SYSTEM_ACCOUNT = -1
"""Sender account of system-generated movements, left out of the mart."""
