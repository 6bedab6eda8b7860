"""Structured Streaming jobs that incrementally update warehouse tables as deliveries arrive.

Both sources send records that are weeks late or misdated years into the future, and none may be dropped.
This rules out watermark-based state eviction, so a state store would grow unbounded while duplicating
the rows in the target table. These jobs instead keep their state in the partitioned table itself and
apply each micro-batch idempotently, so it is safe to replay after a restart.
"""
