"""Data quality reports on missing, duplicate, late and malformed records in each layer."""
