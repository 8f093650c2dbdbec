import random
from collections import Counter

import pytest

from rowtrail.llm.line_runs import LineIndex, remove_shared_lines
from rowtrail.llm.queries import DOCUMENTS, shared_line_removal
from rowtrail.llm.statements import TEXTS_WITHOUT_SHARED_LINES
from tests.comparing import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.samples import collect_multiset, inject_failure

SHARED = "a line of just twenty"[:20]
OTHER = "another line that is long enough"


def test_query_matches_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    line_pool = [
        *[SHARED] * 20,
        SHARED[:-1],
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        *[generate_text(n, 4) for n in range(150)],
    ]
    formatters = [str, str.upper, " {}\r".format, "\t\v{}\f".format, " {}".format]
    texts = [
        "\n".join(rng.choice(formatters)(rng.choice(line_pool)) for _ in range(n % 9))
        for n in range(160)
    ]
    long_text = "\n".join(
        f"line number {n % 7000} of a long text" for n in range(20_000)
    )
    make_documents(
        enumerate([long_text, *texts, long_text, *EDGE_CASE_TEXTS, long_text], -5)
    ).write.parquet(DOCUMENTS.location(tmp_path))
    assert_matches_sql(
        shared_line_removal(spark, str(tmp_path)),
        TEXTS_WITHOUT_SHARED_LINES,
        str(tmp_path),
    )


def test_document_frequency_counts_distinct_non_null_ids(spark):
    both_lines = f"{SHARED}\n{OTHER}"
    rows = [
        (1, both_lines),
        (1, both_lines),
        (1, f"x\n{SHARED}"),
        (2, both_lines),
        (3, f"{SHARED}\n{SHARED}"),
        (None, both_lines),
        (4, None),
    ]
    stripped = [(1, OTHER, 2, 1), (1, OTHER, 2, 1), (1, "x", 2, 1), (2, OTHER, 2, 1)]
    unchanged = [(*rows[4], 2, 0), (*rows[5], 2, 0), (4, "", 1, 0)]
    assert collect_multiset(
        remove_shared_lines(make_documents(rows), batches=1)
    ) == Counter(stripped + unchanged)


def test_index_compacts_runs_by_level_and_handles_failed_and_replayed_batches(
    spark, tmp_path
):
    batches = [
        make_documents([(doc_id, f"{SHARED}\n{generate_text(doc_id // 2, 5)}")])
        for doc_id in range(4)
    ]
    levels = []
    for batch_id, batch_df in enumerate(batches):
        index = LineIndex(spark, str(tmp_path / "it's here"), fan_in=2)
        if batch_id == 2:
            with pytest.raises(Exception, match="stopped by the test"):
                index.add(inject_failure(batch_df.repartition(2)), batch_id)
        index.add(batch_df, batch_id)
        index.add(batch_df, batch_id)
        levels.append(index.levels)
    assert levels == [[0], [1], [1, 0], [2]]
    first_two_df = batches[0].union(batches[1])
    assert collect_multiset(
        index.strip(first_two_df, min_docs=2), "doc_id", "n_dropped"
    ) == Counter([(0, 0), (1, 2)])
    assert collect_multiset(
        index.strip(first_two_df, min_docs=4), "doc_id", "n_dropped"
    ) == Counter([(0, 0), (1, 1)])


def test_batch_merge_does_not_shuffle_or_sort_existing_run(
    spark, tmp_path, monkeypatch, capsys
):
    index = LineIndex(spark, str(tmp_path))
    index.add(make_documents([(1, SHARED)]), 0)
    original_write_run = index._write_run
    monkeypatch.setattr(
        index, "_write_run", lambda df: df.explain() or original_write_run(df)
    )
    index.add(make_documents([(2, OTHER)]), 1)
    plan = capsys.readouterr().out
    assert [
        plan.count(node) for node in ("SortMergeJoin", "Exchange", "Sort [", "Python")
    ] == [1, 1, 1, 0]


def test_empty_input_returns_no_rows(spark):
    assert remove_shared_lines(make_documents([])).isEmpty()
