"""The tracker's batch jobs, from ingesting landed documents to publishing reports.

Functions that take `(spark, data_dir)` run a job against a data directory and treat it as read-only.
"""
