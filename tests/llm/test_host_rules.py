import random
import re
from collections import Counter

import pytest

from rowtrail.llm.host_rules import (
    QualityRules,
    extract_host,
    evaluate_hosts,
    evaluate_documents,
)
from rowtrail.llm.queries import LABELS, quality_verdicts
from rowtrail.llm.text import WORD_PATTERN
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, make_documents_with_source
from tests.samples import collect_multiset, table

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments, long_text = [
        "a ",
        "b ",
        "a\n",
        "#é ",
        "\n",
        "\r",
    ], f"{generate_text(1, 30_000)} {generate_text(1, 20)}"
    random_texts = [
        "".join(rng.choices(fragments, [9, 3, 3, 1, 1, 1], k=length))
        for length in range(150)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, "a " * 8, "a " * 9, long_text]),
        (None, "x"),
        (4, "one"),
    ]
    result_df = evaluate_documents(
        make_documents_with_source([(*row, "site") for row in rows])
    )
    assert collect_multiset(result_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (doc_id, *compute_expected_counts(text or "")) for doc_id, text in rows
    )


def test_quality_thresholds_are_inclusive(spark):
    passing = [
        generate_text(1, 20),
        f"{generate_text(2, 15)} {generate_text(3, 70)} {generate_text(2, 15)}",
        generate_text(4, 20) + "#" * 5,
    ]
    failing = [
        generate_text(1, 19),
        f"{generate_text(2, 15)} {generate_text(3, 69)} {generate_text(2, 15)}",
        generate_text(4, 20) + "#" * 6,
    ]
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate(
            [*passing, *failing, generate_text(5, 20) + "x" * 300]
        )
    ]
    assert collect_multiset(
        evaluate_documents(make_documents_with_source(rows)).filter("kept"), "doc_id"
    ) == Counter(zip(range(3)))


def test_blocks_large_spam_host_but_not_small_host_with_higher_failure_rate(
    spark, small_keys_are_hot
):
    host_counts = {
        "spam": (20, 180),
        "tiny": (1, 10),
        None: (1, 200),
        **{f"fair{n}": (20, n) for n in range(8)},
    }
    rows = [
        (text, host)
        for host, (good, bad) in host_counts.items()
        for text in [generate_text(1, 30)] * good + ["junk"] * bad
    ]
    result_df = evaluate_documents(
        make_documents_with_source([(doc_id, *row) for doc_id, row in enumerate(rows)])
    )
    assert collect_multiset(result_df.filter("kept"), "host") == {
        (host,): good for host, (good, _) in host_counts.items() if host != "spam"
    }


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = random.Random(2)
    failure_rates = [rng.betavariate(4, 16) for _ in range(1500)]
    rows = [
        (host, rng.random() < rate)
        for host, rate in enumerate(failure_rates)
        for _ in range(30)
    ]
    result_df = evaluate_hosts(
        table("host INT, failed BOOLEAN", [*rows, *[(-1, True)] * 20]), QualityRules()
    )
    assert result_df.filter("host = -1").first().host_failure_rate == pytest.approx(
        (20 + 4) / (20 + 20), abs=0.03
    )


def test_extracts_host_from_url(spark):
    urls_df = table(
        "url STRING",
        zip(["https://WWW.Example.org:80/a?b", "http://m.example.org", "no url", None]),
    )
    assert collect_multiset(urls_df.select(extract_host("url"))) == {
        ("example.org",): 2,
        (None,): 2,
    }


def test_empty_input_returns_empty_output(spark):
    assert evaluate_documents(make_documents_with_source([])).isEmpty()


def test_quality_verdicts_adds_no_false_rejections_and_keeps_few_bad_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    labelled_df = quality_verdicts(spark, data_dir).join(
        LABELS.read(spark, data_dir), "doc_id"
    )
    outcomes = collect_multiset(labelled_df, "quality", "base_failed", "kept")
    assert (
        outcomes[1, False, False] == 0
        and outcomes[0, False, True] <= 1 < outcomes[0, False, False]
    )
