"""Structured Streaming jobs for the message and telemetry flows.

Every job reads a folder of Parquet files as a stream, checkpoints its
progress in the shared folder, and writes each micro-batch under
``batch_id=<n>`` with overwrite, so a replayed batch replaces its own output
and nothing is written twice.  After all input, each job's output equals the
batch definition in :mod:`tessera.plans`.
"""
