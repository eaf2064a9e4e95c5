"""Structured Streaming versions of the measures.

Warehouse loads arrive as new Parquet files in a table folder; each job reads
that folder as a stream with the table's declared schema, records progress
in a checkpoint and writes exactly once: either through the file sink's
commit log or through idempotent keyed upserts inside ``foreachBatch``.
"""
