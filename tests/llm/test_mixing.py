import random
from collections import Counter

import numpy as np
import pytest

from rowtrail.llm.mixing import (
    allocate_capped_shares,
    mix_sources,
    mix_to_targets,
    resample_documents,
)
from rowtrail.llm.queries import source_mix
from tests.llm.corpora import make_documents_with_source
from tests.samples import collect_multiset, table

SIZES_SCHEMA = "doc_id BIGINT, size BIGINT, source STRING, lang STRING"


def test_allocation_redistributes_excess_over_caps_by_weight():
    assert allocate_capped_shares(100, [5, 2, 1, 0], [20, 50, 900, 900]) == [
        20,
        50,
        30,
        0,
    ]
    assert allocate_capped_shares(100, [1, 1], [10, 0]) == [10, 0]


def test_mixing_meets_source_targets_and_is_deterministic(spark, small_keys_are_hot):
    rng = random.Random(1)
    sizes_by_source = {
        "Z": [100],
        "a": rng.choices(range(1, 80), k=1500),
        "é": [10] * 300,
        None: [20_000, *[50] * 200],
    }
    texts = [
        ("w " * size, source)
        for source, doc_sizes in sizes_by_source.items()
        for size in doc_sizes
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    rows += [
        (-1, None, "Z"),
        (-2, " ", "a"),
        (None, "w w", "a"),
        (-3, "w", "a"),
        (-3, "w", "a"),
    ]
    docs_df = make_documents_with_source(rows)
    mixed_df = mix_sources(docs_df, (5, 2, 1), 1.5)
    assert collect_multiset(mixed_df) == collect_multiset(
        mix_sources(docs_df.repartition(5), (5, 2, 1), 1.5)
    )

    mixed_rows = mixed_df.collect()
    assert Counter((row.doc_id, row.size) for row in mixed_rows) == Counter(
        (doc_id, len((text or "").split())) for doc_id, text, _ in rows
    )
    totals = {
        source: sum(row.size for row in mixed_rows if row.source == source)
        for source in sizes_by_source
    }
    # The weights are 5, 2, 1 and 5, so every source except the second is capped at twice its size.
    targets = {
        "Z": 200,
        "é": 6000,
        None: 60_000,
        "a": 1.5 * sum(totals.values()) - 66_200,
    }
    for row in mixed_rows:
        assert (row.source_size, row.target) == (
            totals[row.source],
            targets[row.source],
        )
        assert (
            row.taken == row.size * row.copies
            and abs(row.copies - row.rate) < 1
            and row.copies <= 2
        )
    for source, target in targets.items():
        assert sum(
            row.taken for row in mixed_rows if row.source == source
        ) == pytest.approx(target, abs=2)


def test_rates_for_two_column_targets_match_iterative_proportional_fitting(spark):
    word_counts = np.array([[900.0, 100.0], [300.0, 700.0], [500.0, 500.0]])
    cells = [
        ("abc"[source], "xy"[lang])
        for (source, lang), n in np.ndenumerate(word_counts)
        for _ in range(int(n) // 5)
    ]
    sizes_df = table(
        SIZES_SCHEMA,
        [
            (doc_id, 5, *cell)
            for doc_id, cell in enumerate([*cells, ("dropped", "x"), ("free", None)])
        ],
    )
    targets = {
        "source": {"a": 500, "b": 1500, "c": 1000, "dropped": 0},
        "lang": {"x": 1000, "y": 2000},
    }
    mixed_rows = mix_to_targets(sizes_df, targets, max_copies=9).collect()

    fitted = word_counts.copy()
    for _ in range(200):
        fitted *= ([500, 1500, 1000] / fitted.sum(axis=1))[:, None]
        fitted *= [1000, 2000] / fitted.sum(axis=0)
    for (source, lang), size in np.ndenumerate(fitted):
        cell_rows = [
            row for row in mixed_rows if row.cell == ["abc"[source], "xy"[lang]]
        ]
        assert cell_rows[0].rate == pytest.approx(size / word_counts[source, lang])
        assert sum(5 * row.copies for row in cell_rows) == pytest.approx(size, abs=3)
    assert {row.cell[0]: row.copies for row in mixed_rows if len(row.cell[0]) > 1} == {
        "dropped": 0,
        "free": 1,
    }


def test_capped_rate_redistributes_remainder_to_other_cells(spark):
    sizes_df = table(
        SIZES_SCHEMA,
        [
            (1, 100, "a", "x"),
            (2, 100, "a", "y"),
            (3, 100, "b", "x"),
            (4, 100, "b", "y"),
        ],
    )
    mixed_df = mix_to_targets(
        sizes_df, {"source": {"a": 350, "b": 250}, "lang": {"x": 350, "y": 250}}
    )
    assert [row.rate for row in mixed_df.orderBy("doc_id").collect()] == pytest.approx(
        [2, 1.5, 1.5, 1]
    )


def test_rejects_infeasible_target(spark):
    with pytest.raises(ValueError, match="rates above 2"):
        mix_to_targets(
            table(SIZES_SCHEMA, [(1, 100, "a", "x")]), {"source": {"a": 300}}
        )


def test_resampling_repeats_documents_and_preserves_columns(spark):
    docs_df = make_documents_with_source(
        [(1, "a b", "twice"), (2, "c d", "unnamed"), (None, "", "twice")]
    )
    resampled_df = resample_documents(docs_df, mix_sources(docs_df, {"twice": 1}))
    assert resampled_df.columns == docs_df.columns and collect_multiset(
        resampled_df
    ) == {tuple(docs_df.first()): 2}


def test_handles_empty_input_and_null_text(spark):
    assert mix_sources(make_documents_with_source([]), [1]).isEmpty()
    assert collect_multiset(
        mix_sources(make_documents_with_source([(1, None, None)]), [1]),
        "size",
        "target",
        "taken",
    ) == {(0, 0, 0): 1}


def test_query_meets_every_target_within_tolerance(spark, data_root):
    mixed_pdf = source_mix(spark, str(data_root / "sf0.01")).toPandas()
    source_totals = mixed_pdf.groupby("source").agg({"target": "first", "taken": "sum"})
    assert source_totals.target.sum() == pytest.approx(1.5 * mixed_pdf["size"].sum())
    assert np.allclose(source_totals.taken, source_totals.target, rtol=0.02)
