"""eventide: event-stream analytics on Spark.

Order records from a topic, trade ticks, login attempts, a trade log with its
read model and an order store with a transactional outbox, processed with the
DataFrame API in batch and with Structured Streaming.

Layout:

* ``sources``   - reading tables and streams, literal and generated tables.
* ``functions`` - Column expressions (wire format, strict parsing, time).
* ``operators`` - DataFrame -> DataFrame building blocks (keyed scans,
  windows, sequence patterns, order nesting, validation, sketches).
* ``sinks``     - replay-safe writers, printing, collecting, custom sinks.
* ``plans``     - complete jobs over named tables in one folder.
* ``streaming`` - the streaming jobs, with checkpoints and state.
"""

__version__ = "0.1.0"
