"""Incremental jobs with Structured Streaming.

Every job reads its input as a stream of micro-batches, keeps its progress and state in a checkpoint
folder, and publishes results through an append-only change log: each micro-batch writes its
changes under ``log/batch_id=<n>``, replacing only that batch's own folder if the batch is retried.
The current table is read from the log by keeping the newest change per key (merge on read), so an
upsert costs a write proportional to the batch, not to the table.  Stopping and restarting a job on
the same folders resumes after the last committed batch.
"""
