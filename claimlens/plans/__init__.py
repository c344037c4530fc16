"""Batch jobs that persist their results. Each can be safely interrupted and restarted."""
