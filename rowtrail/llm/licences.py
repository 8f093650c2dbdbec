"""Detect licences by hashing their canonical text, using only built-in Spark functions.

Canonicalization follows the SPDX matching guidelines: case, whitespace, punctuation, list markers and copyright
lines are ignored, and equivalent spellings are normalized.
"""

from __future__ import annotations

import json
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_remove,
    array_sort,
    broadcast,
    col,
    collect_set,
    create_map,
    from_json,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    transform,
    when,
)

from rowtrail.llm.groups import salted_join
from rowtrail.llm.licence_texts import known_licences
from rowtrail.llm.text import evaluate_once, split_lines, null_to_empty
from rowtrail.sources.scratch import materialize, materialize_with_count

# Maps each equivalent spelling to its canonical form.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}
# These patterns apply to lowercased lines. "copyright" must be followed by a symbol, year or placeholder,
# so that wrapped licence text that happens to start with the word is not matched.
COPYRIGHT_LINE_PATTERN = r"^[^\p{L}\p{N}]{0,40}?(copyright[\s:]*(\(c\)|©|\d|<|\[)|©|\(c\)\s*\d{4}|all rights reserved[^\p{L}\p{N}]*$)"
LIST_MARKER_PATTERN = r"^[^\p{L}\p{N}]*(\d{1,2}[.)]|[a-z]\))\s+(\p{L})"
SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"

# Each (digest, licence identifier) row takes about 100 bytes.
_MAX_BROADCAST_DIGESTS = 250_000


def canonicalize_lines(text: Column | str) -> Column:
    """Return the non-empty canonical lines. Concatenating them gives the canonical form of the full text."""
    spelling_map = create_map(*map(lit, chain.from_iterable(EQUIVALENT_WORDS.items())))

    def normalize_spelling(word: Column) -> Column:
        return when(word.isin(*EQUIVALENT_WORDS), spelling_map[word]).otherwise(word)

    def canonicalize_line(line: Column) -> Column:
        words = split(
            replace(
                regexp_replace(line, LIST_MARKER_PATTERN, "$2"), lit("&"), lit(" and ")
            ),
            SEPARATOR_PATTERN,
        )
        return array_join(transform(words, normalize_spelling), "")

    content_lines = F.filter(
        split_lines(lower(text)), lambda line: ~line.rlike(COPYRIGHT_LINE_PATTERN)
    )
    return array_remove(transform(content_lines, canonicalize_line), "")


def compute_licence_digests(licences: DataFrame) -> DataFrame:
    """Compute the ``digest`` of each (``licence``, ``text``) row, keeping the smallest identifier per digest."""
    canonical_df = licences.select(
        "licence", array_join(canonicalize_lines("text"), "").alias("wording")
    )
    valid_df = canonical_df.filter(col("licence").isNotNull() & (col("wording") != ""))
    return valid_df.groupBy(sha2("wording", 256).alias("digest")).agg(
        F.min("licence").alias("licence")
    )


def built_in_licences(spark: SparkSession) -> DataFrame:
    """Return the texts in ``rowtrail.llm.licence_texts`` as (``licence``, ``text``) rows."""
    licences_json = json.dumps(
        [{"licence": licence, "text": text} for licence, text in known_licences()]
    )
    parsed = from_json(
        lit(licences_json), "ARRAY<STRUCT<licence: STRING, text: STRING>>"
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def scan_licences(
    docs: DataFrame,
    licences: DataFrame | None = None,
    broadcast_digests: int = _MAX_BROADCAST_DIGESTS,
) -> DataFrame:
    """Match each full ``text``, and each of its complete lines, against the digests of known licences.

    Returns ``doc_id``, the text's canonical ``digest``, the ``licence`` matching the full text (or null), and
    ``notices``, the sorted licences matching individual lines. ``licences`` has (``licence``, ``text``) and defaults to
    the built-in texts. A lookup of up to ``broadcast_digests`` digests is broadcast; a larger one uses a salted join.

    Null or empty text gets the empty-string digest and no licence; long text is not truncated. Null ids are treated
    like any other id. Rows are deduplicated by id and digest. Empty input gives empty output; extra columns are ignored.
    """
    licences = built_in_licences(docs.sparkSession) if licences is None else licences
    lookup_df, n_digests = materialize_with_count(
        compute_licence_digests(licences).toDF("unit", "licence"), "licences"
    )

    def hash_text_and_lines(lines: Column) -> Column:
        return transform(
            array_prepend(lines, array_join(lines, "")), lambda text: sha2(text, 256)
        )

    def pair_with_doc_digest(digests: Column) -> Column:
        return transform(
            digests,
            lambda digest: struct(digests[0].alias("digest"), digest.alias("unit")),
        )

    digest_pairs = evaluate_once(
        evaluate_once(canonicalize_lines(null_to_empty("text")), hash_text_and_lines),
        pair_with_doc_digest,
    )
    digests_df = docs.select("doc_id", posexplode(digest_pairs)).select(
        "doc_id", "pos", "col.*"
    )
    if n_digests <= broadcast_digests:
        digests_df = digests_df.join(broadcast(lookup_df), "unit", "left")
    else:
        digests_df = salted_join(
            materialize(digests_df, "digests"), lookup_df, "unit", "doc_id", "left"
        )

    is_full_text = col("pos") == 0
    return (
        digests_df.filter(is_full_text | col("licence").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.max(when(is_full_text, col("licence"))).alias("licence"),
            array_sort(collect_set(when(~is_full_text, col("licence")))).alias(
                "notices"
            ),
        )
    )
