"""Audit reports on input data quality and the rows a load would drop."""
