"""Batch jobs that backfill and repair tables and publish query results."""
