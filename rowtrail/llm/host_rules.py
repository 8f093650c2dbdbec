"""Quality rules for documents and their hosts, using only Spark's built-in functions.

A host on which most documents fail is unlikely to have good ones, but a few failures on a small host prove little.
Failure rates are therefore shrunk towards a beta prior that is fitted to all hosts before a host is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    avg,
    col,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_parse_url,
    var_pop,
    when,
    xxhash64,
)

from rowtrail.llm.text import (
    WORD_PATTERN,
    evaluate_once,
    split_lines,
    null_to_empty,
    split_words,
)
from rowtrail.operators.skew import join_lookup
from rowtrail.sources.scratch import materialize

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality and for a host's smoothed failure rate.

    The prior counts as at least ``min_prior_docs`` documents, so that one failure never blocks a host, and as at most
    ``max_prior_docs``, so that a large low-quality host is detected even when all others have similar rates.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.25
    max_mean_word_length: float = 15.0
    max_host_failure_rate: float = 0.75
    min_prior_docs: float = 10.0
    max_prior_docs: float = 1000.0


def extract_host(url: Column | str) -> Column:
    """Return a URL's lower-cased host without a leading ``www.`` or ``m.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www\d*|m)\.", "")


def evaluate_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules | None = None
) -> DataFrame:
    """Apply the quality rules to each full ``text``, evaluate the hosts, and flag the rows to keep.

    Returns ``doc_id``, the counts of ``text_statistics``, ``base_failed`` (too short or too repetitive), ``kept``,
    ``failed`` (any rule is violated), ``host``, ``host_failure_rate`` and ``host_blocked``. A document is kept if it
    passes every rule and its host is not blocked.

    A null or empty text has no words and fails; long texts are not truncated. A document without a host is evaluated
    on its text alone. Ids, including nulls, are passed through, and duplicate rows are each counted and returned.
    A value exactly at a threshold passes. Empty input produces empty output, and other columns are ignored.
    """
    rules = rules or QualityRules()
    host = col(host) if isinstance(host, str) else host
    stats = docs.select(
        "doc_id", host.alias("host"), inline(array(text_statistics("text")))
    )
    count_columns = stats.columns[2:]

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_garbled = (col("n_symbols") > rules.max_symbols_per_word * n_words) | (
        col("word_chars") > rules.max_mean_word_length * n_words
    )
    flagged = materialize(stats, "rules").withColumns(
        {"base_failed": base_failed, "failed": base_failed | is_garbled}
    )

    host_results = evaluate_hosts(flagged, rules).select(
        "host", "host_failure_rate", "host_blocked"
    )
    joined = join_lookup(flagged, host_results, ["host"]).fillna(False, "host_blocked")
    is_kept = (~col("failed") & ~col("host_blocked")).alias("kept")
    return joined.select(
        "doc_id",
        *count_columns,
        "base_failed",
        is_kept,
        "failed",
        *host_results.columns,
    )


def evaluate_hosts(doc_results: DataFrame, rules: QualityRules) -> DataFrame:
    """Aggregate (``host``, ``failed``) rows into per-host counts, a smoothed failure rate and a blocked flag."""
    totals = F.count("*").alias("host_docs"), count_if("failed").alias("host_failures")
    hosts = materialize(
        doc_results.filter(col("host").isNotNull()).groupBy("host").agg(*totals),
        "hosts",
    )
    prior_mean, prior_strength = _fit_beta_prior(hosts, rules)
    rate = (col("host_failures") + prior_mean * prior_strength) / (
        col("host_docs") + prior_strength
    )
    # When nearly all documents fail, avoid blocking a host that is no worse than the others.
    threshold = max(rules.max_host_failure_rate, (1 + prior_mean) / 2)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > threshold}
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts for a text.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters from ``#*$%&|<>``; ``n_dup_lines``,
    lines that contain a word and duplicate an earlier line; ``n_repeat_words``, words covered by a repeated 8-gram.
    """
    lines_with_words = F.filter(
        split_lines(text), lambda line: line.rlike(WORD_PATTERN)
    )

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(null_to_empty(text), lit(_SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(
                lines_with_words, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return evaluate_once(split_words(text), compute_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. A cheap hash check rules out most texts; the rest have their n-grams sorted."""
    num_ngrams = size(words) - (_WINDOW_WORDS - 1)
    starts = sequence(lit(1), num_ngrams)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, _WINDOW_WORDS)

    def build_entry(start: Column) -> Column:
        return struct(
            array_join(get_ngram(start), " ").alias("words"), start.alias("start")
        )

    def find_repeats(ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["words"].isin(
                get(ngrams, index - 1)["words"], get(ngrams, index + 1)["words"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered(positions: Column) -> Column:
        deltas = transform(
            positions,
            lambda start, i: least(lit(_WINDOW_WORDS), start - get(positions, i - 1)),
        )
        return aggregate(deltas, lit(0), lambda acc, x: acc + x)

    distinct_hashes = size(
        array_distinct(transform(starts, lambda start: xxhash64(get_ngram(start))))
    )
    count = evaluate_once(
        evaluate_once(sort_array(transform(starts, build_entry)), find_repeats),
        count_covered,
    )
    return (
        when(num_ngrams < 2, 0).when(distinct_hashes == num_ngrams, 0).otherwise(count)
    )


def _fit_beta_prior(hosts: DataFrame, rules: QualityRules) -> tuple[float, float]:
    """Estimate the prior's mean and its strength in documents, by the method of moments for a beta-binomial.

    Hosts are weighted equally, so that a very large one does not dominate the prior. The sampling variance is
    subtracted from the variance of the observed rates, leaving the between-host variance.
    """
    rate = col("host_failures") / col("host_docs")
    mean, variance, sampling_noise = hosts.agg(
        avg(rate), var_pop(rate), avg(1 / col("host_docs"))
    ).first()
    if not variance or sampling_noise == 1:
        return mean or 0.0, rules.max_prior_docs
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    strength = 1 / correlation - 1 if correlation > 0 else rules.max_prior_docs
    return mean, min(max(strength, rules.min_prior_docs), rules.max_prior_docs)
