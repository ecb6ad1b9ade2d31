"""Tests for credential detection and masking. All credentials and addresses are synthetic."""

import hashlib
import random
import re

from quietbid.llm.credentials import find_credentials, mask_credentials
from quietbid.llm.queries import secret_scan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_column_by_doc_id,
    make_documents,
    collect_rows_by_doc_id,
    make_edge_case_documents,
)

ACCESS_ID = "AKIA" + "MADEUP00" * 2
OPAQUE_TOKEN = "MadeUp0Value1For2The3Test4Only5xyz"
HEX_SECRET = "0123456789abcdef" * 2
HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def certain_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in HIGH_CONFIDENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if len(match[1]) >= HIGH_CONFIDENCE_PATTERNS[kind][1]
    ]
    return sorted(spans, key=lambda span: span[1])


def test_high_confidence_spans_match_reference_regex_search(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "paſſwd",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "😀é",
        "AKIA",
        "A1" * 4,
        HEX_SECRET[:12],
        "user=",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)] + [
        f"é token={HEX_SECRET} " * 5000
    ]

    doc_spans = collect_column_by_doc_id(
        find_credentials(make_documents(spark, texts)), "spans"
    )

    assert [
        [span[:3] for span in spans if not span.weak] for spans in doc_spans
    ] == list(map(certain_spans, texts))
    assert {span.kind for spans in doc_spans for span in spans} >= {
        *HIGH_CONFIDENCE_PATTERNS,
        "account",
    }


def test_reported_assignment_span_covers_keyword_through_value(spark, tmp_path):
    texts = [
        '😀 Token = "made-up"',
        f"{HEX_SECRET}api_key={HEX_SECRET}",
        "token=short",
        None,
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = ["assign:2:18", "hex:0:33,assign:32:72,hex:40:72", "", ""]

    report_df = secret_scan(spark, str(tmp_path))

    assert collect_column_by_doc_id(report_df, "spans") == expected
    assert collect_column_by_doc_id(report_df, "base_sha256") == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected
    ]


def test_weak_matches_require_complementary_match_nearby(spark):
    cases = {
        f"{OPAQUE_TOKEN} alone": [],
        "user=alice host=db.example.org https://example.org/": [],
        f"https://example.org/files/{OPAQUE_TOKEN}": [],
        f"client_id={OPAQUE_TOKEN}": [],
        f"{OPAQUE_TOKEN} {HEX_SECRET}": [HEX_SECRET],
        f"{ACCESS_ID} 😀 {OPAQUE_TOKEN}": [ACCESS_ID, OPAQUE_TOKEN],
        f"{OPAQUE_TOKEN}{'é' * 200}{ACCESS_ID}": [OPAQUE_TOKEN, ACCESS_ID],
        f"{OPAQUE_TOKEN}{'é' * 201}{ACCESS_ID}": [OPAQUE_TOKEN, ACCESS_ID],
        f"{ACCESS_ID}\n \n{OPAQUE_TOKEN}": [ACCESS_ID],
        "[one]\nuser=alice\n[two]\nuser=bob\npwd=made-up!": ["bob", "made-up!"],
        "see db://alice:made-up@db.example.org:5432/x": [
            "alice",
            "made-up",
            "db.example.org:5432",
        ],
        "host: db.example.org\npassword: made-up": [
            "db.example.org",
            "password: made-up",
        ],
    }
    doc_spans = collect_column_by_doc_id(
        find_credentials(make_documents(spark, list(cases))), "spans"
    )
    actual = {
        text: [text[span.start : span.end] for span in spans]
        for text, spans in zip(cases, doc_spans, strict=True)
    }
    assert actual == cases


def test_matches_are_paired_within_but_not_across_sections(spark):
    config_lines = "".join(f"option_{n}=some value\n" for n in range(500))
    texts = [
        f"[one]\nhost=db.example.org\n{config_lines}{header}pwd=made-up!"
        for header in ("", "[two]\n")
    ]
    expected = [f"[one]\nhost=[REDACTED]\n{config_lines}pwd=[REDACTED]", texts[1]]
    assert (
        collect_column_by_doc_id(mask_credentials(make_documents(spark, texts)), "text")
        == expected
    )


def test_reach_limits_distance_between_paired_matches(spark):
    docs_df = make_documents(
        spark, [f"{OPAQUE_TOKEN}{'é' * gap}{ACCESS_ID}" for gap in (200, 201)]
    )
    doc_spans = collect_column_by_doc_id(find_credentials(docs_df, reach=200), "spans")
    assert [[span.kind for span in spans] for spans in doc_spans] == [
        ["opaque", "access"],
        ["access"],
    ]


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        f'é😀 token = "x{HEX_SECRET}y" ß {HEX_SECRET}',
        f"{ACCESS_ID}, {OPAQUE_TOKEN}.",
        "nothing here",
    ]
    expected = [
        'é😀 token = "[REDACTED]" ß [REDACTED]',
        "[REDACTED], [REDACTED].",
        "nothing here",
    ]
    masked_df = mask_credentials(make_documents(spark, texts))
    assert collect_rows_by_doc_id(masked_df, "text", "n_chars") == [
        (n, text, len(text)) for n, text in enumerate(expected)
    ]


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    assert mask_credentials(docs_df).collect() == docs_df.collect()
    assert [row.spans for row in find_credentials(docs_df).collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )


def test_handles_empty_input(spark):
    assert (
        mask_credentials(make_documents(spark, [])).collect()
        == find_credentials(make_documents(spark, [])).collect()
        == []
    )
