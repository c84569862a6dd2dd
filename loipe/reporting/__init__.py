"""Metrics for dashboards and reports: standings, careers, races and split times."""
