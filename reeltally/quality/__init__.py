"""Data quality metrics, quality gates and root cause diagnostics."""
