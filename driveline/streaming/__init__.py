"""Structured Streaming jobs over arriving snapshot files.

Snapshot rows arrive as Parquet files in a landing folder, in load order,
late days and repeated rows included. Each stream reads them with the file
source and handles every micro-batch in ``foreachBatch``. Every write of a
batch is keyed by its batch id and computed only from what earlier batches
stored, so a batch replayed after a failure rewrites the same files, and a
restart from the checkpoint neither loses nor repeats rows.
"""
