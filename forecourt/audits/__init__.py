"""Data quality audits: duplicates, reposts, suspect field values and drift."""
