"""Live forms of the operators, on Structured Streaming.

* ``jobs``      start, run and restart stream jobs on a checkpoint (exactly once)
* ``sinks``     upsert logs that keep the latest row per key, idempotent per batch
* ``events``    event-line streams: ingest with copy removal and validation
* ``windows``   live tumbling windows under bounded-delay or marker watermarks
* ``stateful``  keyed running state: running sums and counts, count windows, buffers
"""
