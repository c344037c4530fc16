"""Row-level audits of claims and shipments, and dataset-level quality checks."""
