"""Scheduled jobs that plan refreshes, load data and publish the marts."""
