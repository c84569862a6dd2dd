"""Data quality checks on landed responses and stored tables, run upstream of the marts."""
