import random
from collections import Counter

import pytest

from rowtrail.llm.queries import BENCHMARK, DOCUMENTS, benchmark_contamination
from rowtrail.llm.spaced_seeds import SeedFamily, find_overlaps, flag_contaminated
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    replace_words,
)
from tests.samples import collect_multiset


def make_benchmark(rows):
    return make_documents(rows, BENCHMARK.schema)


def brute_force_overlap(doc_words, item_words):
    """Try every alignment and return the word positions from the first to last match of each window with enough matches."""
    covered = set()
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            pos + shift
            for pos, word in enumerate(item_words)
            if 0 <= pos + shift < len(doc_words) and doc_words[pos + shift] == word
        ]
        for first, last in zip(matches, matches[min(11, len(item_words)) - 1 :]):
            if last - first < 13 and len(item_words) >= 8:
                covered.update(range(first, last + 1))
    return covered


def test_overlaps_match_brute_force_alignment(spark):
    rng = random.Random(1)
    items = [
        generate_text(100 + i, n_words)
        for i, n_words in enumerate([7, 8, 10, 11, 12, 13, 14, 30, 60, 60])
    ]
    texts = []
    for i in range(300):
        item = rng.choice(items)
        replaced_positions = [
            pos for pos in range(len(item.split())) if rng.random() < i / 1000
        ]
        texts.append(
            f"{generate_text(i, i % 4)} {replace_words(item, replaced_positions)} {generate_text(-i, i % 3)}"
        )

    overlaps = find_overlaps(
        make_documents(enumerate(texts)), make_benchmark(enumerate(items))
    ).collect()
    covered_positions = [
        (row.doc_id, row.item_id, pos)
        for row in overlaps
        for pos in range(row.first_word, row.end_word)
    ]
    assert 100 < len(overlaps) < 300
    assert Counter(covered_positions) == Counter(
        (doc_id, item_id, pos)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for pos in brute_force_overlap(text.split(), item.split())
    )


def test_every_row_gets_a_contamination_flag(spark):
    item = generate_text(1, 20)
    words = generate_text(1, 20).split()
    items = [
        (5, item),
        (5, item),
        (3, " ".join(words[5:])),
        (None, generate_text(2, 12)),
        *enumerate(EDGE_CASE_TEXTS[:5], 10),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (8, " ".join(words[:10])),
        (9, " ".join(words[10:])),
    ]
    long_text = f"{generate_text(3, 40_000)} {item}"
    contaminated_rows = [
        (20, item.upper().replace(" ", "”,\n— ")),
        (21, long_text),
        (21, long_text),
        (None, item),
    ]
    assert collect_multiset(
        flag_contaminated(
            make_documents(
                [*clean_rows, *contaminated_rows, (22, generate_text(2, 30))]
            ),
            make_benchmark(items),
        )
    ) == Counter(
        [
            *[(doc_id, False, 0, None, 0) for doc_id, _ in clean_rows],
            *[(doc_id, True, 2, 3, 20) for doc_id, _ in contaminated_rows],
            (22, True, 1, None, 12),
        ]
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert collect_multiset(
        flag_contaminated(
            make_documents([(1, generate_text(1, 30))]), make_benchmark([])
        ),
        "contaminated",
    ) == {(False,): 1}
    assert flag_contaminated(
        make_documents([]), make_benchmark([(1, generate_text(1, 30))])
    ).isEmpty()


def test_rejects_seed_family_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="misses a window"):
        SeedFamily(masks=("11111111", "1101110111"))
    assert SeedFamily(masks=("1" * 13,), substitutions=0).reach == 0


def test_query_flags_sample_documents_containing_a_benchmark_item(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    items = [row.text for row in BENCHMARK.read(spark, data_dir).collect()]
    expected_ids = [
        row.doc_id
        for row in DOCUMENTS.read(spark, data_dir).collect()
        if any(item in row.text for item in items)
    ]
    flagged_df = benchmark_contamination(spark, data_dir).filter("contaminated")
    assert expected_ids and collect_multiset(flagged_df, "doc_id") == Counter(
        zip(expected_ids)
    )
