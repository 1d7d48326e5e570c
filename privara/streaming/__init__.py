"""Structured Streaming versions of the ingest, protection and pseudonymization jobs.

Every query keeps its progress in a checkpoint location, so a stop and
restart resumes where it left off. File-based outputs are exactly-once:
``foreachBatch`` writes each micro-batch into its own ``batch_id=N`` folder
with overwrite (a replayed batch replaces its own output), and plain sinks
use Spark's file sink log.
"""
