"""Data quality: validation rules, audits, findings, duplicate detection and result comparison."""
