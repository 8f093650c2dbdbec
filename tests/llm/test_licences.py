import hashlib
import re
import textwrap
from collections import Counter

from rowtrail.llm.licence_texts import LICENCES, known_licences
from rowtrail.llm.licences import scan_licences
from rowtrail.llm.queries import DOCUMENTS, licence_matches
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.samples import collect_multiset, table

TEXTS = {identifier: text for identifier, _, text in LICENCES}
MIT, BSD = TEXTS["MIT"], TEXTS["BSD-3-Clause"]


def findings(texts, **options):
    rows = (
        scan_licences(make_documents(enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.licence, row.notices) for row in rows]


def test_identifies_every_built_in_licence_text(spark):
    identifiers, texts = zip(*known_licences())
    assert tuple(licence for licence, _ in findings(texts)) == identifiers


def test_matching_ignores_layout_case_copyright_lines_and_spelling_variants(spark):
    # The copyright holders are fictional.
    variants = {
        f"The MIT Licence\r\n\r\nCopyright (c) 2019-2024 Ada Example\r\nAll rights reserved.\r\n{MIT.upper()}": "MIT",
        textwrap.indent(f"© Example Ltd\n{textwrap.fill(MIT, 12)}", " * "): "MIT",
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "): "MIT",
        "// Copyright <year> <owner>\n"
        + re.sub(r"\d\. ", "  * ", BSD).replace("holder", "owner"): "BSD-3-Clause",
        BSD.replace("1.", "(a)")
        .replace("2.", "(b)")
        .replace("3.", "(c)"): "BSD-3-Clause",
        TEXTS["MPL-2.0"].replace("https", "http"): "MPL-2.0",
    }
    assert [licence for licence, _ in findings(variants)] == list(variants.values())


def test_modified_truncated_or_extended_text_does_not_match(spark):
    altered = [
        MIT.replace("free of", "for a"),
        MIT[:-60],
        f"{MIT}\nNot for evil.",
        f"{generate_text(1, 50_000)} {MIT}",
    ]
    assert findings(altered) == [(None, [])] * len(altered)


def test_notice_lines_are_detected_after_long_text_and_deduplicated(spark):
    notices = [
        "Released under the MIT License.",
        "licensed under cc by-nc 4.0",
        "RELEASED UNDER THE MIT LICENCE",
    ]
    texts = [
        "\n".join([generate_text(2, 50_000), *notices]),
        "Not released under the MIT License.",
        "Licensed under CC BY 9.0",
    ]
    assert findings(texts) == [(None, ["CC-BY-NC-4.0", "MIT"]), (None, []), (None, [])]


def test_edge_case_rows_have_a_digest_and_null_licence(spark):
    result_df = scan_licences(
        make_documents(
            [*enumerate(EDGE_CASE_TEXTS), (None, "A, b"), (9, "ab"), (9, "ab")]
        )
    )
    digests = dict(collect_multiset(result_df, "doc_id", "digest").keys())
    assert digests[0] == digests[1] == hashlib.sha256(b"").hexdigest()
    assert digests[None] == digests[9] == hashlib.sha256(b"ab").hexdigest()
    assert collect_multiset(result_df, "licence") == {(None,): len(EDGE_CASE_TEXTS) + 2}
    assert scan_licences(make_documents([])).isEmpty()


def test_matches_licences_when_catalogue_exceeds_broadcast_limit(spark):
    edge_case_rows = [("B", "tie"), ("A", "Tie!"), (None, "nameless"), ("Empty", None)]
    catalogue_df = table(
        "licence STRING, text STRING",
        [*[(f"L{n}", generate_text(n, 9)) for n in range(8)], *edge_case_rows],
    )
    results = findings(
        [*(generate_text(n, 9) for n in range(8)), "tie", "nameless", ""],
        licences=catalogue_df,
        broadcast_digests=3,
    )
    assert [licence for licence, _ in results] == [
        *(f"L{n}" for n in range(8)),
        "A",
        None,
        None,
    ]
    assert findings(["tie"], licences=catalogue_df.limit(0)) == [(None, [])]


def test_query_finds_notices_in_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected_df = DOCUMENTS.read(spark, data_dir).filter(
        "text RLIKE '(?m)^Released under the MIT License.$'"
    )
    actual = collect_multiset(
        licence_matches(spark, data_dir).filter("notices LIKE '%MIT%'"), "doc_id"
    )
    assert actual == collect_multiset(expected_df, "doc_id") != Counter()
