"""Exceptions that prevent a job from publishing. All of them leave the published table unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame


class CheckFailed(Exception):
    """Raised when a check finds data that would corrupt a table. ``findings`` lists each violation and its cause."""

    def __init__(self, message: str, findings: DataFrame) -> None:
        super().__init__(message)
        self.findings = findings


class ConcurrentWrite(Exception):
    """Raised when another writer has published to the table since this writer read it."""


class LateRun(Exception):
    """Raised when an unapplied source state predates the table's last run. Applying it requires a restatement."""
