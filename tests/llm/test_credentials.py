"""Tests for secret detection and redaction. All credentials are fake."""

import hashlib
import random
import re
from collections import Counter

import pytest

from reelmart.llm.credentials import MAX_PAIR_DISTANCE, find_secrets, redact_secrets
from reelmart.llm.jobs import scan_secrets
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df

FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_BASE64_SECRET = "MadeUp0Key/" * 4

# Maps each input text to its expected spans, as (kind, matched text) pairs.
CASES = {
    "user=ann and https://db.example.com": [],
    f"just {FAKE_BASE64_SECRET} here": [],
    "pwd=tiny!": [],
    f"https://a.example.com/{FAKE_BASE64_SECRET} https://b.example.com": [],
    f"{FAKE_ACCESS_KEY} {FAKE_BASE64_SECRET}": [
        ("access", FAKE_ACCESS_KEY),
        ("base64", FAKE_BASE64_SECRET),
    ],
    f"{FAKE_ACCESS_KEY}\n \n{FAKE_BASE64_SECRET}": [("access", FAKE_ACCESS_KEY)],
    f"{FAKE_ACCESS_KEY}\n[other]\n{FAKE_BASE64_SECRET}": [("access", FAKE_ACCESS_KEY)],
    f"{FAKE_ACCESS_KEY}{' ' * MAX_PAIR_DISTANCE}{FAKE_BASE64_SECRET}": [
        ("access", FAKE_ACCESS_KEY),
        ("base64", FAKE_BASE64_SECRET),
    ],
    f"{FAKE_ACCESS_KEY}{' ' * (MAX_PAIR_DISTANCE + 1)}{FAKE_BASE64_SECRET}": [
        ("access", FAKE_ACCESS_KEY)
    ],
    "\U0001f600 host: db.example.com\nuser=ann\npwd=tiny!": [
        ("endpoint", "host: db.example.com"),
        ("login", "user=ann"),
        ("phrase", "pwd=tiny!"),
    ],
    "login: ann Password = 'abcdef'": [
        ("login", "login: ann"),
        ("assign", "Password = 'abcdef"),
    ],
    "see pg://ann:tiny@db.example.com/x": [("userinfo", "ann:tiny")],
    "token=token: abcdefgh": [],
    f'token = "{FAKE_HEX_SECRET}"': [
        ("assign", f'token = "{FAKE_HEX_SECRET}'),
        ("hex", FAKE_HEX_SECRET),
    ],
}


def find_reference_spans(text):
    key_pattern = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({key_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    matches_by_kind = [
        (
            "assign",
            [
                m
                for m in re.finditer(assignment_pattern, text, re.I | re.A)
                if len(m[2]) >= 6
            ],
        ),
        ("access", [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]),
        ("hex", [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]),
    ]
    spans = [
        (kind, *match.span()) for kind, matches in matches_by_kind for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def noisy_rows():
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "abc",
        "abcdef012345",
        "AKIA",
        "\n",
    ]
    fragments += [
        FAKE_ACCESS_KEY,
        FAKE_HEX_SECRET,
        FAKE_BASE64_SECRET,
        "é",
        "\U0001f600",
        "user=ann",
        "pwd",
        "ftp://h.example.com ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(300)]
    many_secrets_text = f"é user=ann token={FAKE_HEX_SECRET} " * 5_000
    extra_rows = [
        (900, f"a {FAKE_HEX_SECRET}"),
        (900, f"a {FAKE_HEX_SECRET}"),
        (900, FAKE_ACCESS_KEY),
        (None, FAKE_HEX_SECRET),
        (901, many_secrets_text),
    ]
    return [*enumerate(texts), *extra_rows, *EDGE_CASE_DOCUMENTS]


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    texts = list(CASES)
    spans_by_doc = dict(
        find_secrets(make_documents_df(spark, list(enumerate(texts)))).collect()
    )
    for doc_id, text in enumerate(texts):
        assert [(s.kind, text[s.start : s.end]) for s in spans_by_doc[doc_id]] == CASES[
            text
        ], text


def test_credential_parts_are_grouped_with_nearest_secret(spark):
    text = f"user=ann pwd=one!{' ' * 40}pwd=two! user=bob\n\n{FAKE_HEX_SECRET}"
    [(_, spans)] = find_secrets(make_documents_df(spark, [(1, text)])).collect()
    assert [span.credential for span in spans] == [9, 9, 57, 57, None]


def test_base_spans_match_reference_regexes(spark, noisy_rows, tmp_path):
    make_documents_df(spark, noisy_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = scan_secrets(spark, str(tmp_path))
    expected = Counter()
    for doc_id, text in noisy_rows:
        spans = find_reference_spans(text or "")
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected[
            doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()
        ] += 1
    assert Counter(row[:5] for row in result_df.collect()) == expected
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_redaction_replaces_only_detected_spans_and_leaves_no_secrets(
    spark, noisy_rows, like_a_cluster
):
    texts = [text for _, text in noisy_rows]
    spans_by_row = dict(
        find_secrets(make_documents_df(spark, list(enumerate(texts)))).collect()
    )
    expected = Counter()
    for row_index, (doc_id, text) in enumerate(noisy_rows):
        secret_offsets = {
            i for span in spans_by_row[row_index] for i in range(span.start, span.end)
        }
        masked_text = text and "".join(
            "§" if i in secret_offsets else c for i, c in enumerate(text)
        )
        expected[doc_id, masked_text and re.sub("§+", "[REDACTED]", masked_text)] += 1
    docs_df = make_documents_df(spark, noisy_rows)
    redacted_df = redact_secrets(docs_df)
    rows = redacted_df.collect()
    assert redacted_df.columns == docs_df.columns
    assert Counter(row[:2] for row in rows) == expected
    assert not any(find_reference_spans(row.text or "") for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []
    assert redact_secrets(make_documents_df(spark, [])).collect() == []


def test_detects_minimum_length_strong_matches_at_any_position(spark):
    shortest_matches = {
        "assign": "token=madeup",
        "access": "AKIA" + "X" * 16,
        "hex": "f" * 24,
        "userinfo": "://a:b@",
    }
    templates = ("{}", "{} end", "\U0001f600{}", "line\n{}", "Z{}")
    cases = [
        (kind, template.format(match))
        for kind, match in shortest_matches.items()
        for template in templates
    ]
    docs_df = make_documents_df(spark, [(n, text) for n, (_, text) in enumerate(cases)])
    rows = sorted(find_secrets(docs_df).select("doc_id", "secrets.kind").collect())
    assert [row.kind for row in rows] == [[kind] for kind, _ in cases]
