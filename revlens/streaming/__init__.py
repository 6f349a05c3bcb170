"""Structured Streaming queries with checkpointed, restart-safe sinks.

Every query takes its checkpoint folder and output folder as arguments.
Sinks written from ``foreachBatch`` overwrite ``<output>/batch_id=<N>``,
so a batch that is retried after a failure replaces its own earlier
attempt instead of adding rows.  An output folder belongs to one
checkpoint: a new checkpoint restarts the batch ids.
"""
