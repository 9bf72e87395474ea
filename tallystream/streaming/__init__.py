"""Structured Streaming jobs: per-batch, running, windowed and ranked counts.

Jobs that count per time bucket write, for every micro-batch, the batch's own
counts ("increments") to a folder named after the batch id. A retried batch
overwrites its own folder, so each batch lands exactly once; the current counts
are the sum of all increments per key. This keeps no state between batches,
counts late rows in the bucket of their own time, and lets any number of readers
merge increments with one aggregation.
"""
