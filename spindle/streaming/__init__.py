"""Incremental versions of the batch jobs, on Structured Streaming.

Both jobs read files as they arrive, keep their progress in a checkpoint folder,
and upsert each micro-batch into a bucketed keyed table, so a stopped job restarts where
it left off and a replayed batch changes nothing.
"""
