import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtrail.llm import jaccard_join
from rowtrail.llm.chosen_path import PathSearch
from rowtrail.llm.jaccard_join import cluster_near_duplicates
from rowtrail.llm.queries import near_duplicates
from rowtrail.llm.shingles import (
    split_exclusive_shingles,
    jaccard_matrix,
    hash_shingles,
    similarity_lower_bounds,
)
from rowtrail.sources.folders import Folder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    replace_words,
)
from tests.samples import collect_multiset


def brute_force_clusters(texts):
    """Compute each document's cluster ID and link count by comparing all pairs."""
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().encode().split()
        shingle_sets[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    link_counts = Counter()
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 5 * overlap >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts.update([left, right])
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, min(clusters[doc_id]), link_counts[doc_id]) for doc_id in shingle_sets
    )


@pytest.fixture
def tiles(monkeypatch):
    """Capture the input rows of the exact Jaccard check: one per shingle set and block it is compared against."""
    captured_rows = []
    original_check = jaccard_join._check_exactly
    monkeypatch.setattr(
        jaccard_join,
        "_check_exactly",
        lambda df, *args: captured_rows.extend(df.collect())
        or original_check(df, *args),
    )
    return captured_rows


def test_clusters_match_brute_force_for_duplicates_chains_and_edge_cases(spark):
    long_text = generate_text(1, 20_000)
    words = generate_text(2, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "One",
            "one two",
            "two one",
            *[generate_text(3, 50)] * 40,
            generate_text(3, 50).upper().replace(" ", "\n"),
            generate_text(3, 51),
        ],
        # Sharing 80 of 100 shingles is exactly at the threshold; 79 is below it.
        *[
            generate_text(4, 104),
            generate_text(4, 84),
            generate_text(5, 104),
            generate_text(5, 83),
        ],
        *[" ".join(words[start : start + 104]) for start in range(0, 200, 10)],
        *[
            long_text,
            replace_words(long_text, range(0, 20_000, 100)),
            f"{generate_text(1, 15_000)} {generate_text(6, 5000)}",
        ],
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, texts[20])]
    assert collect_multiset(
        cluster_near_duplicates(make_documents(rows))
    ) == brute_force_clusters(dict(enumerate(texts)))


def test_clusters_match_brute_force_with_tiling_and_bucket_splitting(spark):
    rng = random.Random(1)
    words = generate_text(3, 700).split()
    chain = [" ".join(words[start : start + 104]) for start in range(0, 560, 8)]
    variants = [
        replace_words(generate_text(1, 150), rng.sample(range(150), n % 5), f"x{n}")
        for n in range(90)
    ]
    texts = dict(
        enumerate(
            [
                *variants,
                *chain,
                *[
                    f"{generate_text(2, 40)} {generate_text(10 + n // 2, 70 + n % 2)}"
                    for n in range(160)
                ],
            ]
        )
    )
    clusters_df = cluster_near_duplicates(
        make_documents(texts.items()), search=PathSearch(bucket_size=24), block_sets=20
    )
    assert collect_multiset(clusters_df) == brute_force_clusters(texts)


def test_deep_tree_search_and_small_graph_clustering_each_take_one_pass(
    spark, monkeypatch
):
    write_counts = Counter()
    original_reserve = Folder.reserve
    monkeypatch.setattr(
        Folder,
        "reserve",
        lambda folder, name: write_counts.update([name])
        or original_reserve(folder, name),
    )
    words = generate_text(3, 700).split()
    chain = [" ".join(words[start : start + 104]) for start in range(0, 560, 7)]
    texts = dict(
        enumerate(
            [
                *chain,
                *[
                    f"{generate_text(2, 40)} {generate_text(10 + n // 2, 70 + n % 2)}"
                    for n in range(160)
                ],
            ]
        )
    )
    clusters_df = cluster_near_duplicates(
        make_documents(texts.items()), search=PathSearch(bucket_size=24)
    )
    assert collect_multiset(clusters_df) == brute_force_clusters(texts)
    assert write_counts["buckets"] > 1
    assert (write_counts["links"], write_counts["edges"], write_counts["merges"]) == (
        1,
        1,
        1,
    )


def test_core_sets_are_linked_without_pairwise_comparison(spark, tiles):
    # Each variant replaces five of its 90 shingles, so most pairs are exactly at the threshold.
    variants = [
        replace_words(generate_text(1, 94), [4 + n % 86], f"x{n}") for n in range(200)
    ]
    non_core = [replace_words(variants[n], [70], "y") for n in range(3)]
    texts = dict(enumerate([*non_core, *variants, *variants[:5]]))
    clusters_df = cluster_near_duplicates(
        make_documents(texts.items()), search=PathSearch(bucket_size=24), block_sets=20
    )
    assert collect_multiset(clusters_df) == brute_force_clusters(texts)
    assert (
        max(
            Counter(row.doc_id for row in tiles if row.doc_id >= len(non_core)).values()
        )
        == 1
    )


def test_pages_sharing_a_template_are_pruned_without_pairwise_comparison(spark, tiles):
    # The template has 80 shingles. Two pages are linked if they add at most 20 words in total.
    extra_word_counts = [0, 9, 10, 10, *[11, 15, 20, 21, 24] * 40]
    texts = {
        n: " ".join(
            [generate_text(1, 84), *(f"own{n}x{pos}" for pos in range(n_words))]
        )
        for n, n_words in enumerate(extra_word_counts)
    }
    clusters_df = cluster_near_duplicates(
        make_documents(texts.items()), search=PathSearch(bucket_size=24), block_sets=20
    )
    assert collect_multiset(clusters_df) == brute_force_clusters(texts)
    tile_counts = Counter(row.doc_id for row in tiles)
    assert all(
        tile_counts[n] == (n_words <= 20)
        for n, n_words in enumerate(extra_word_counts)
        if n_words > 10
    )


@settings(deadline=None)
@given(st.lists(st.text("abcdefghijkl", max_size=8), min_size=1, max_size=6))
def test_shingles_are_split_into_exclusive_parts_and_a_final_shared_part(letters):
    shingles, offsets = hash_shingles(pa.array(map(" ".join, letters)), 1)
    shingle_sets = [set(shingles[start:end]) for start, end in pairwise(offsets)]
    shared = {
        shingle
        for left, right in combinations(shingle_sets, 2)
        for shingle in left & right
    }
    part_shingles, part_offsets, sizes = split_exclusive_shingles(shingles, offsets)
    parts = [sorted(part_shingles[start:end]) for start, end in pairwise(part_offsets)]
    assert parts == [
        *(sorted(shingle_set - shared) for shingle_set in shingle_sets),
        sorted(shared),
    ]
    assert sizes.tolist() == list(map(len, shingle_sets))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("abcdefgh", max_size=30), st.booleans()),
        min_size=1,
        max_size=12,
    )
)
def test_pair_similarity_is_at_least_the_smaller_lower_bound_for_any_voter_mask(docs):
    letters, is_voter = zip(*docs)
    hashed = hash_shingles(pa.array(map(" ".join, letters)), 1)
    all_indices = np.arange(len(docs))
    lower_bounds = similarity_lower_bounds(*hashed, np.array(is_voter))
    assert (
        jaccard_matrix(*hashed, all_indices, all_indices)
        >= np.minimum.outer(lower_bounds, lower_bounds)
    ).all()


def test_low_recall_search_misses_pairs_but_meets_recall_target(spark):
    rows = [
        (2 * pair + side, generate_text(pair, n_words))
        for pair in range(400)
        for side, n_words in enumerate((54, 44))
    ]
    n_linked = (
        cluster_near_duplicates(make_documents(rows), search=PathSearch(recall=0.7))
        .filter("n_links = 1")
        .count()
    )
    assert 0.7 <= n_linked / len(rows) < 1


def test_duplicate_doc_id_produces_one_row(spark):
    rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(2, 30)),
        (2, generate_text(3, 30)),
    ]
    assert collect_multiset(cluster_near_duplicates(make_documents(rows))) == Counter(
        [(1, 1, 0), (2, 2, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents([])).isEmpty()


def test_path_search_miss_probability_token_cutoff_and_recall_validation():
    search = PathSearch()
    assert search.miss_probability(1) == pytest.approx(0.75 * 0.2 + 0.25 * 0.2**2)
    assert search.miss_probability(2) < search.miss_probability(6) < 0.6
    assert (
        0.6 < search.least_equal_tokens() / 128 < 0.7
        and PathSearch(threshold=1).least_equal_tokens() == 128
    )
    with pytest.raises(ValueError):
        PathSearch(recall=1)


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    expected = brute_force_clusters(dict(zip(docs["doc_id"], docs["text"])))
    assert (
        collect_multiset(near_duplicates(spark, str(data_root / "sf0.001"))) == expected
    )
