"""Data quality checks, quarantine and diagnostic reports."""
