"""Text column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    split,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\v\f\r"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null or empty text yields a single empty line."""
    return split(null_to_empty(text), "\n")


def held_out(id_col: str, n_folds: int) -> Column:
    """Return whether a document is in the holdout fold excluded from training. Null ids are always held out."""
    return coalesce(crc32(col(id_col).cast("string")) % n_folds == 0, lit(True))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it for each array element."""
    return transform(array(value), func)[0]
