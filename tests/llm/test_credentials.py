"""Test secret span detection against Python regexes, and ownership-based classification.

All keys and tokens in this module are synthetic.
"""

import hashlib
import random
import re
import string

import pytest

from tests.llm.support import edge_case_rows, to_multiset, with_conflicting_columns
from touchline.llm.credentials import scan_secrets
from touchline.llm.queries import secret_spans

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASELINE_DETECTORS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def find_baseline_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in BASELINE_DETECTORS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_github_token(rng):
    pairs = zip(
        rng.choices(string.ascii_uppercase, k=16), rng.choices(string.digits, k=16)
    )
    return "ghp_" + "".join(letter + digit for letter, digit in pairs)


def test_sample_spans_match_python_reference(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, text in sample_texts:
        spans = find_baseline_spans(text, whole_matches=True)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in BASELINE_DETECTORS
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert to_multiset(
        row[:5] for row in secret_spans(spark, sample_dir).collect()
    ) == to_multiset(expected)


def test_ownership_separates_live_keys_from_examples(documents, as_if_skewed):
    rng = random.Random(1)
    private_token, tutorial_token, forked_token, shared_token = (
        generate_github_token(rng) for _ in range(4)
    )
    rows = [(i, f"use {private_token}", "en", "one owner") for i in range(50)]
    rows += [
        (100 + i, f"use {tutorial_token}", "en", owner)
        for i, owner in enumerate(["a", "b", None])
    ]
    rows += [(200 + i, f"use {forked_token}", "en", "ab"[i % 2]) for i in range(20)]
    rows += [(300 + i, f"token={shared_token}", "en", f"owner {i}") for i in range(3)]
    rows += [
        (400, "password: your_password_here"),
        (401, "db://me:k3J9x2Lq8Zp4@host/x"),
    ]
    findings_by_doc = {
        row.doc_id: row.findings for row in scan_secrets(documents(rows)).collect()
    }
    assert findings_by_doc[0] == [(4, "vendor", 40, False, 50, 1, "live")]
    assert findings_by_doc[100] == findings_by_doc[200] == []
    assert findings_by_doc[300] == [(6, "assign", 42, True, 3, 3, "example")]
    assert findings_by_doc[400] == [(10, "assign", 28, True, 1, 1, "placeholder")]
    assert findings_by_doc[401] == [(8, "url_password", 20, False, 1, 1, "live")]


def test_ownership_counts_and_non_baseline_spans_match_python_reference(documents):
    rng = random.Random(3)
    secrets = [
        generate_github_token(rng)[start:] for start in (0, 20) for _ in range(30)
    ]
    rows, injected = [], []
    for doc_id in range(300):
        text = ""
        owner = rng.choice(["a", "a", "a", "a", "b", "c", None])
        for secret in rng.choices(
            secrets, [1 / (1 + i % 30) ** 2 for i in range(60)], k=3
        ):
            text += (
                "😀 "
                if secret.startswith("ghp_")
                else f" db://{'u' * rng.choice([1, 300])}:"
            )
            injected.append((doc_id, owner, len(text), secret))
            text += f"{secret}@host\n"
        rows.append((doc_id, text, "en", owner))
    expected = []
    for doc_id, _, start, secret in injected:
        n_repositories, n_owners = (
            len({entry[k] for entry in injected if entry[3] == secret}) for k in (0, 1)
        )
        if n_owners == 1 or n_owners == 2 and n_repositories < 20:
            expected.append(
                (doc_id, start, start + len(secret), n_repositories, n_owners)
            )
    assert 0 < len(expected) < len(injected)
    findings_df = scan_secrets(documents(rows)).selectExpr("doc_id", "inline(findings)")
    actual_df = findings_df.select(
        "doc_id", "start", "end", "n_repositories", "n_owners"
    )
    assert to_multiset(actual_df.collect()) == to_multiset(expected)


@pytest.mark.parametrize("count", [300, 0], ids=["awkward", "empty"])
def test_handles_edge_cases_and_empty_input(documents, count):
    rng = random.Random(2)
    parts = [
        "Token",
        "API_KEY",
        "secret",
        "=",
        " : ",
        '"',
        "AKIA",
        "B7" * 7,
        "0f" * 4,
        "😀",
    ]
    rows = [(i, "".join(rng.choices(parts, k=40))) for i in range(count)]
    rows += rows[:5] + [(None, text) for _, text in rows[:5]] + edge_case_rows()[:count]
    scanned = scan_secrets(with_conflicting_columns(documents(rows))).collect()
    actual = to_multiset(
        (row.doc_id, *((f.kind, f.start, f.end) for f in row.findings if f.base))
        for row in scanned
    )
    assert actual == to_multiset(
        (doc_id, *find_baseline_spans(text)) for doc_id, text in rows
    )


def test_reported_assignment_span_starts_at_key_name(spark, documents, tmp_path):
    rows = [(1, f"😀 Token = '{'0f' * 8}' password=too_short")]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    [row] = secret_spans(spark, str(tmp_path)).collect()
    assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (
        1,
        0,
        1,
        "assign:2:27,hex:11:27",
    )
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
