"""Data quality: cleaning audits, mart reconciliation and source delivery checks."""
