"""Structured Streaming versions of the collector jobs.

Landed feed files arrive in a landing folder (Parquet, partitioned by
``run_id``); each job reads them with ``readStream`` and keeps its progress
in a checkpoint, so a stopped stream restarts where it left off. Outputs are
written per run (or per day) with dynamic partition overwrite, which makes a
replayed micro-batch harmless.
"""
