import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowtrail.llm.encoding import get_shared_encoder
from rowtrail.llm.files import open_file
from rowtrail.llm.grammar import re_pair
from rowtrail.llm.queries import TOKENIZER_FILE, token_shard_round_trip
from rowtrail.llm.token_shards import (
    ShardReader,
    read_documents,
    read_range,
    write_token_shards,
)
from tests import samples
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text

ROWS = [
    *[(500 - 7 * i, generate_text(i % 9, 5 * i)) for i in range(90)],
    *enumerate(EDGE_CASE_TEXTS, 600),
    *[
        (700, generate_text(1, 40_000)),
        (701, "twice"),
        (701, "twice"),
        (701, "other"),
        (None, "no id"),
    ],
]


@pytest.fixture(scope="module")
def encode(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILE}")
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


@pytest.fixture(scope="module")
def corpus(spark, tokenizer_dir, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("token shards"))
    with samples.override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        size_options = {"shard_text_bytes": 30_000, "file_bytes": 40_000}
        write_token_shards(
            make_documents(ROWS),
            corpus_dir,
            f"{tokenizer_dir}/{TOKENIZER_FILE}",
            1,
            **size_options,
        )
    return corpus_dir


@pytest.fixture(scope="module")
def stored(spark, corpus):
    return read_documents(spark, corpus).orderBy("start").collect()


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 2, 2**32 - 1]), max_size=5),
            st.integers(1, 40),
        )
    )
)
def test_grammar_round_trips_and_records_expansion_lengths(repeats):
    ids = np.array(
        [token_id for pattern, count in repeats for token_id in pattern * count],
        np.uint32,
    )
    grammar, symbols = re_pair(ids)
    assert grammar.expand(symbols).tolist() == ids.tolist()
    assert [
        len(grammar.expand(np.array([s]))) for s in range(len(grammar.lengths))
    ] == grammar.lengths.tolist()


def test_most_frequent_pair_becomes_first_rule_and_rules_nest():
    grammar, symbols = re_pair(np.array([7, 8, 9] * 64 + [8, 9] * 4, np.uint32))
    assert grammar.terminals[grammar.rules[0]].tolist() == [8, 9]
    assert len(symbols) < 12 and grammar.rule_lengths.max() >= 48


def test_grammar_supports_vocabulary_exceeding_uint16():
    ids = np.tile(np.arange(70_000, dtype=np.uint32), 5)
    grammar, symbols = re_pair(ids)
    assert (
        symbols.dtype == np.uint32
        and len(symbols) < len(ids) / 2
        and (grammar.expand(symbols) == ids).all()
    )


TEXT_FRAGMENTS = [
    "'s",
    "'",
    "A",
    "Σ",
    "e",
    "́",
    "1",
    "~",
    ".",
    " ",
    "\n",
    "\x1c",
    " ",
    "<|endoftext|>",
    "字",
]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(tokenizer_dir, name):
    tokenizer_json = Path(tokenizer_dir, name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = get_shared_encoder(tokenizer_json).encode(
            pa.array(["skipped", *texts])[1:]
        )
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_tokenizer()


def test_all_rows_round_trip_in_doc_id_order(stored, encode):
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored) == Counter(
        (doc_id, encode(text)) for doc_id, text in ROWS
    )
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(doc_id for doc_id, _ in ROWS[:-1]),
    ]
    assert [row.start for row in stored] == np.cumsum(
        [0] + [len(row.ids) // 4 for row in stored]
    )[:-1].tolist()


def test_supports_random_access_to_token_ranges(spark, corpus, stored):
    token_stream = np.frombuffer(b"".join(row.ids for row in stored), "<u4")
    chunks = (
        read_range(spark, corpus, 777, len(token_stream) - 5).orderBy("start").collect()
    )
    assert (
        len(chunks) > 3
        and b"".join(chunk.ids for chunk in chunks) == token_stream[777:-5].tobytes()
    )

    rng = np.random.default_rng(0)
    for shard in pq.read_table(f"{corpus}/manifest").to_pylist():
        shard_tokens = token_stream[shard["start"] :][: shard["n_tokens"]]
        with open_file(f"{corpus}/shards/{shard['file']}") as file:
            reader = ShardReader(file, shard["offset"])
            for start, end in [
                (0, 0),
                (len(shard_tokens), len(shard_tokens) + 9),
                *np.sort(rng.integers(len(shard_tokens), size=(20, 2))),
            ]:
                assert (reader.read(start, end) == shard_tokens[start:end]).all()


def test_shards_are_smaller_than_raw_uint16_encoding(corpus):
    manifest = pq.read_table(f"{corpus}/manifest").to_pandas()
    assert manifest.n_bytes.sum() < 1.3 * manifest.n_tokens.sum()


def test_shards_are_packed_contiguously_until_file_reaches_target_size(corpus):
    manifest = pq.read_table(f"{corpus}/manifest").sort_by("start").to_pandas()
    assert (
        3 < manifest.file.nunique() < len(manifest) and manifest.offset.max() < 40_000
    )
    for file_name, shards in manifest.groupby("file"):
        assert [*shards.offset, Path(corpus, "shards", file_name).stat().st_size] == [
            0,
            *shards.n_bytes.cumsum(),
        ]


def test_ignores_orphan_files_and_rejects_truncated_shards(spark, corpus, stored):
    shard = pq.read_table(f"{corpus}/manifest").sort_by("start").to_pylist()[0]
    # Deliberately corrupt a shard by truncating it to its first half.
    truncated = Path(corpus, "shards", shard["file"]).read_bytes()[
        : shard["n_bytes"] // 2
    ]
    Path(corpus, "shards", "lost.repair").write_bytes(truncated)
    assert read_documents(spark, corpus).count() == len(stored)
    for offset, error_pattern in [
        (0, "bytes"),
        (shard["n_bytes"], "bytes"),
        (1, "no token shard"),
    ]:
        with open_file(f"{corpus}/shards/lost.repair") as file, pytest.raises(
            ValueError, match=error_pattern
        ):
            ShardReader(file, offset)


def test_empty_input_writes_empty_corpus_and_overwrite_is_rejected(
    spark, tokenizer_dir, tmp_path
):
    args = make_documents([]), str(tmp_path), f"{tokenizer_dir}/{TOKENIZER_FILE}", 1
    assert (
        write_token_shards(*args).isEmpty()
        and read_documents(spark, str(tmp_path)).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_shards(*args)


def test_query_matches_reference_tokenizer(spark, data_root, encode):
    expected, start = [], 0
    for row in (
        pq.read_table(data_root / "sf0.001" / "documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        ids = encode(row["text"])
        expected.append((row["doc_id"], start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert samples.collect_multiset(
        token_shard_round_trip(spark, str(data_root / "sf0.001"))
    ) == Counter(expected)
