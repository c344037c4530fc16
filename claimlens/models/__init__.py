"""Row-level models: staged facts and enriched claims."""
