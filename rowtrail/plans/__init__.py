"""Batch jobs that read stored tables, apply operators, quarantine invalid rows and publish the result."""
