"""Tests for PII detection and redaction. All addresses and numbers are fake or published examples."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from perigee.llm.personal_data import RECOGNISERS, find_personal_data, redact
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.-+ (é1",
    "b.c",
    "x@y.z",
    "1.2",
    "255.",
    "256",
    "0000",
    "4111 1111",
    "+49 30",
]

CASES = {
    "🙂 ann@example.org, 10.0.0.255": "🙂 <email>, <ip>",
    "a@b.c_d@e.f": "<email><email>",
    "10.0.0.256 and 999.1.2.3.4": "10.0.0.256 and 999.1.2.3.4",
    "4111 1111 1111 1111 or 4111-1111-1111-1112": "<card> or 4111-1111-1111-1112",
    "4111111111111111 12345": "4111111111111111 12345",
    "+1 (555) 555-0100, +1 555": "<phone>, +1 555",
    "1.2.3.4@example.org": "<email>",
    "GB82 WEST 1234 5698 7654 32, GB83WEST12345698765433": "<iban>, GB83WEST12345698765433",
    "from 2001:db8::1 at 2024:12:30": "from <ipv6> at 2024:12:30",
    "219-09-9999 and 000-12-3456": "<ssn> and 000-12-3456",
    "order 219-09-9999": "order 219-09-9999",
    "call 555-555-0100": "call <national_phone>",
    "just 555-555-0100": "just 555-555-0100",
    "routing 123456780 or 123456781": "routing <routing_number> or 123456781",
}


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    for recogniser in RECOGNISERS[:4]:
        reference_matches = re.finditer(REFERENCE_PATTERNS[recogniser.kind], text)
        expected = [
            match.span() for match in reference_matches if recogniser.confirm(match[0])
        ]
        assert [span[1:3] for span in recogniser.find(text)] == expected


def test_redaction_respects_validators_and_context(spark):
    redacted_df = redact(find_personal_data(documents(spark, enumerate(CASES))))
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        CASES.values()
    )


def test_spans_use_code_point_offsets_and_context_adjusted_scores(spark):
    texts = ["🙂é 1.2.3.4", "server 1.2.3.4", "version 1.2.3.4", "1.2.3.4@example.org"]
    results = (
        find_personal_data(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.spans)) for row in results] == [
        [("ip", 3, 10, 0.6)],
        [("ip", 7, 14, 0.9)],
        [("ip", 8, 15, 0.3)],
        [("email", 0, 19, 0.85), ("ip", 0, 7, 0.6)],
    ]


def test_edge_case_and_adversarial_texts_have_no_spans(spark):
    adversarial_rows = [
        (1, "a" * 300_000 + "@"),
        (2, "7" * 300_000 + ".1.1.1"),
        (3, "+1" + " " * 300_000),
    ]
    rows = make_edge_case_rows() + adversarial_rows
    results = find_personal_data(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert [(row.doc_id, row.text, row.spans) for row in results] == [
        (*row, []) for row in rows
    ]
