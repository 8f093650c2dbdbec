from collections import Counter

import pytest

import corpus_pipeline
from rowtrail.llm.queries import BENCHMARK, DOCUMENTS
from rowtrail.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_documents_with_source,
    replace_words,
)
from tests.samples import collect_multiset, table

BENCHMARK_ITEM = generate_text(500, 25)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 100), ["a", "b", None][doc_id % 3])
    for doc_id in range(30)
]
LOW_QUALITY_DOCS = [
    (doc_id, text, "a")
    for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "again " * 50], 100)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1], "b"),
    (201, replace_words(CLEAN_DOCS[1][1], [50]), "b"),
]
CONTAMINATED_DOC = (
    300,
    f"{generate_text(600, 20_000)} {replace_words(BENCHMARK_ITEM, [6, 13, 20])}",
    "a",
)
NULL_ID_DOC = (None, generate_text(700, 100), "a")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    table(BENCHMARK.schema, [(1, BENCHMARK_ITEM)]).write.parquet(
        BENCHMARK.location(corpus_dir)
    )
    make_documents_with_source(
        [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC]
    ).write.parquet(DOCUMENTS.location(corpus_dir))
    return corpus_dir


def test_each_stage_outputs_expected_rows_and_preserves_schema(spark, data_dir):
    docs_df = make_documents_with_source(
        [
            *CLEAN_DOCS,
            CLEAN_DOCS[5],
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            NULL_ID_DOC,
        ]
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, data_dir), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        stage_outputs.append(collect_multiset(docs_df, "doc_id", "text", "source"))

    assert stage_outputs[:3] == [
        Counter([*CLEAN_DOCS, CLEAN_DOCS[5], *DUPLICATE_DOCS, CONTAMINATED_DOC]),
        Counter([*CLEAN_DOCS, CONTAMINATED_DOC]),
        Counter(CLEAN_DOCS),
    ]
    # The first source is capped at 2000 of the 4500-word budget, and the other two split the remainder 2:1.
    assert Counter(source for _, _, source in stage_outputs[3].elements()) == {
        "a": 20,
        "b": 17,
        None: 8,
    }
    assert (
        stage_outputs[3].keys() <= set(CLEAN_DOCS)
        and max(stage_outputs[3].values()) == 2
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("near_duplicates", [1, 3]),
        ("decontamination", [1, 2, 3, 3]),
        ("token_shards", [1, 2, 3, 3, None]),
    ],
)
def test_downstream_stages_handle_edge_case_rows(spark, data_dir, name, expected):
    docs_df = make_documents_with_source(
        [
            (1, None, None),
            (2, "", "a"),
            (3, "twice", "a"),
            (3, "twice", "a"),
            NULL_ID_DOC,
        ]
    )
    assert collect_multiset(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir), "doc_id"
    ) == Counter(zip(expected))


def test_mixing_stage_handles_edge_case_rows(spark, data_dir):
    # The first two sources hit their caps. The last source's target exceeds its size by just under half a document.
    capped_rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "twice", "a"),
        (3, "twice", "a"),
        (4, generate_text(4, 30_000), "b"),
    ]
    null_source_rows = [
        (doc_id, generate_text(doc_id, 30_000), None) for doc_id in (5, 6)
    ]
    mixed_df = corpus_pipeline.mix_to_weights(
        spark,
        make_documents_with_source([*capped_rows, *null_source_rows, NULL_ID_DOC]),
        data_dir,
    )
    assert collect_multiset(mixed_df, "doc_id") == {
        (1,): 2,
        (2,): 2,
        (3,): 4,
        (4,): 2,
        (5,): 1,
        (6,): 1,
    }


def test_pipeline_outputs_mixed_documents_as_contiguous_token_stream(spark, data_dir):
    output_rows = corpus_pipeline.run(spark, data_dir).orderBy("start").collect()
    assert len(output_rows) == 45 and {row.doc_id for row in output_rows} <= set(
        range(30)
    )
    assert [row.start for row in output_rows] == [
        0,
        *(row.start + row.n_tokens for row in output_rows[:-1]),
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for source in (DOCUMENTS, BENCHMARK):
        table(source.schema, []).write.parquet(source.location(tmp_path))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
