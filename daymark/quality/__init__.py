"""Data quality checks, reconciliations and audits."""
