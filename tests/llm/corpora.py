"""Synthetic texts and DataFrames for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.samples import table

_SYLLABLES = ["ba", "ké", "li", "mo", "nu", "ra", "se", "tö", "vi", "za"]
VOCABULARY = ["".join(parts) for parts in product(_SYLLABLES, repeat=3)]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n",
    "one",
    "Ünï ÇODE İ no break 漢字 🙂\x00 x\x85y",
    "y" * 3000,
]

# Column names that the operators use internally.
_CLASHING_COLUMNS = """
    _salt bits block cell col copies count digest doc draw dropped failed hash held_out host id item_id kept key label
    licence line n_words original path payload pos rate refers_to room row score seed size slice start text_hash unit
"""


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that is deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def replace_words(text: str, positions: Iterable[int], prefix: str = "other") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            lit("clash").alias(name)
            for name in _CLASHING_COLUMNS.split()
            if name not in df.columns
        ],
    )


def make_documents(
    rows: Iterable[tuple], schema: str = "doc_id BIGINT, text STRING"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to check that operators tolerate name collisions."""
    return with_clashing_columns(table(schema, rows))


def make_documents_with_source(rows: Iterable[tuple]) -> DataFrame:
    return make_documents(rows, "doc_id BIGINT, text STRING, source STRING")
