"""Data-quality checks. Each returns a report, and its ``require_`` counterpart raises on any violation."""
