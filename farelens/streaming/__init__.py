"""Structured Streaming jobs over the live feed and landing trip lines.

Every job keeps its progress (offsets and operator state) in a checkpoint
folder, so stopping and restarting it resumes where it left off. Running
aggregates add a snapshot of their complete current result after each
micro-batch; ingest and de-duplication add each batch's new rows. Both write
batch-stamped tables with commit markers (results.py), which never overwrite
anything and are read with one committed copy per batch. Closed windows use the
file sink, whose commit log makes each output row land exactly once.
"""
