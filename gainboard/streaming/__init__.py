"""Incrementally maintained results that match a full recomputation after every batch.

Late-arriving readings are always included, so no watermark can expire state. State is therefore stored in
tables rather than in executor memory. Each class here has an idempotent `merge` method that takes a batch ID
and its rows. A scheduled job can call it directly, and `runner.start_incremental_merge` calls it from a stream.
"""
