"""Synchronise a contract registry from delivered CSV reports, on Spark."""
