"""Data quality audits of source data, independent of downstream warehouse processing."""
