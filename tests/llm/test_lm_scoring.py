import math
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from rowtrail.llm.context_mixing import train_context_mixer
from rowtrail.llm.lm_scoring import score_documents
from rowtrail.llm.text import WORD_PATTERN
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.samples import override_spark_conf


def is_held_out(doc_id):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0


CLEAN, REVERSED, UNSEEN = [
    doc_id for doc_id in range(1000, 1100) if is_held_out(doc_id)
][:3]
ROWS = [
    *[(doc_id, generate_text(doc_id, 200).title()) for doc_id in range(60)],
    *enumerate(EDGE_CASE_TEXTS, 100),
    *[(200, generate_text(7, 30_000)), (201, "twice"), (201, "twice"), (None, "no id")],
    *[
        (CLEAN, generate_text(999, 200)),
        (REVERSED, generate_text(999, 200)[::-1]),
        (UNSEEN, "qwxj " * 500),
    ],
]


@pytest.fixture(scope="module", autouse=True)
def large_batches(spark):
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"}
    ):
        yield


def tokenize(text):
    return [*re.findall(WORD_PATTERN, (text or "").encode().lower().decode()), None]


@pytest.fixture(scope="module")
def scores(spark):
    return score_documents(make_documents(ROWS), frequent_tokens=400).collect()


@pytest.fixture(scope="module")
def model(spark):
    return train_context_mixer(
        make_documents([row for row in ROWS if not is_held_out(row[0])]).repartition(2)
    )


def test_baseline_matches_smoothed_unigram_formula_for_frequent_rare_and_unseen_tokens(
    scores,
):
    train_counts = Counter(
        token
        for doc_id, text in ROWS
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    for row in scores:
        token_counts = [
            train_counts[token] for token in tokenize(dict(ROWS)[row.doc_id])
        ]
        assert row[1:5] == (
            is_held_out(row.doc_id),
            len(token_counts),
            sum(map(bool, token_counts)),
            train_counts.total(),
        )
        smoothed_total = train_counts.total() + 0.1 * (len(train_counts) + 1)
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts),
            rel=1e-10,
        )
        assert -math.inf < row.score < 0 < row.bits_per_byte


def test_held_out_loss_is_near_entropy_for_clean_text_and_much_higher_for_gibberish(
    scores,
):
    scores_by_id = {row.doc_id: row for row in scores}
    # The vocabulary has 1,000 words. A five-byte context often cannot predict where a word ends, which adds a little loss.
    assert 3 < -scores_by_id[CLEAN].score / 200 < 3.4
    assert scores_by_id[REVERSED].bits_per_byte > 3 * scores_by_id[CLEAN].bits_per_byte
    assert scores_by_id[UNSEEN].bits_per_byte > 3 * scores_by_id[CLEAN].bits_per_byte


def test_scores_are_independent_of_held_out_texts_partitioning_and_adjacent_rows(
    scores, model
):
    for row in scores[::7]:
        (bits,), _ = model.measure(pa.array([dict(ROWS)[row.doc_id]], pa.string()))
        assert row.score == pytest.approx(-bits * math.log10(2), rel=1e-4)


def test_scoring_normalizes_case_and_whitespace(model):
    bits, lengths = model.measure(
        pa.array(["balimo nurase", "\n BALIMO\t\r\nnurase  ", None, " "])
    )
    assert (
        bits[0] == bits[1] and bits[2] == bits[3] and lengths.tolist() == [15, 15, 1, 1]
    )


def test_next_byte_probabilities_sum_to_one(model):
    ngrams = np.array(
        [int.from_bytes(b"o nur" + bytes([byte]), "little") for byte in range(256)],
        np.uint64,
    )
    assert (2 ** -model.costs(ngrams)).sum() == pytest.approx(1, abs=1e-4)


def test_learned_weights_outperform_uniform_weights_on_unseen_text(model):
    untrained = replace(
        model,
        weights=np.full_like(model.weights, 1 / 5),
        refinements=0 * model.refinements,
    )
    unseen = pa.array([generate_text(5000, 3000)])
    assert model.measure(unseen)[0] < 0.97 * untrained.measure(unseen)[0]


def test_empty_training_set_yields_eight_bits_per_byte(spark):
    (row,) = score_documents(make_documents([(CLEAN, "a b")])).collect()
    assert row[:5] == (CLEAN, True, 3, 0, 0) and (
        row.base_score,
        row.bits_per_byte,
    ) == pytest.approx((0, 8))


def test_empty_input_returns_no_rows(spark):
    assert score_documents(make_documents([])).isEmpty()
