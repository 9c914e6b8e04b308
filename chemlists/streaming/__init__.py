"""Incremental ingest with Structured Streaming.

Both jobs read their table folder as a file stream, process each
micro-batch with ``foreachBatch`` and write every batch to its own
``batch_id=N`` folder with overwrite, so a batch replayed after a failure
replaces its own output: progress is checkpointed and a restart adds no
duplicates. ``trigger(availableNow=True)`` drains what has landed and stops.
"""
