"""Atomic INSERT, UPDATE and upsert on stored tables. A failed operation leaves the table unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from rowtrail.operators.mutations import cast_rows, update_where, upsert
from rowtrail.plans.states import validate_and_quarantine
from rowtrail.sources.quarantine import Quarantine
from rowtrail.sources.tables import StoredTable


def insert_values(
    table: StoredTable, values_df: DataFrame, quarantine: Quarantine
) -> None:
    """Append untyped values by column position. Rows that fail to cast are quarantined with their original text."""
    valid_df, rejected_df = cast_rows(values_df, table.read().schema)
    quarantine.append(rejected_df)
    table.append(valid_df)


def update_table(
    table: StoredTable, condition: Column, assignments: Mapping[str, Column]
) -> None:
    """Apply column assignments to the rows that match ``condition``."""
    table.overwrite(update_where(table.read(), condition, assignments))


def upsert_table(
    table: StoredTable, batch_df: DataFrame, key: Sequence[str], quarantine: Quarantine
) -> None:
    """Upsert a batch by key, creating the table if needed. Rows with null or conflicting keys are quarantined."""
    with validate_and_quarantine(batch_df, key, quarantine) as (updates_df, _):
        table.overwrite(
            upsert(table.read(), updates_df, key) if table.exists else updates_df
        )
