"""Structured Streaming jobs that reuse the batch operators.

Every stream checkpoints its progress, and every output it writes goes to a
``batch_id=N`` folder that a replayed batch overwrites, so a stop and restart
neither loses nor repeats rows.  Tables built from many batches are stored as
per-batch pieces and folded when read.
"""
