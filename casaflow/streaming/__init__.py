"""Structured Streaming versions of the ingest jobs.

Each job reads a file stream (new Parquet files landing in a folder), keeps its
progress in a checkpoint folder and writes replay-safe output: the file sink
for appends, and for upserts a ``foreachBatch`` that writes a new version of
the state table under the batch id, so a batch re-run after a failure rewrites
the same version.
"""
