"""Sinks: atomically published table versions and relational upserts."""
