"""Test baseline PII spans against plain regexes. All addresses and numbers here are synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.corpora import (
    create_documents_df,
    generate_edge_case_rows,
    read_stored_rows,
)
from tillroll.llm import jobs
from tillroll.llm.personal_data import find_personal_data, mask_personal_data


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(digits):
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        % 10
        == 0
    )


BASELINE_RECOGNISERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(part) <= 255 for part in m.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 14 <= len(extract_digits(m)) <= 19
        and is_luhn_valid(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(extract_digits(m)) <= 15),
}

MASKING_CASES = {
    "😀 write to a.b@example.com.": "😀 write to [EMAIL].",
    "at 192.0.2.7 but not 192.0.2.256": "at [IP] but not 192.0.2.256",
    "4111 1111 1111 1111, 4111 1111 1111 1112": "[CARD], 4111 1111 1111 1112",
    "+1 (202) 555-0142 4111111111111111": "[PHONE] [CARD]",
    "GB82 WEST 1234 5698 7654 32 and DE89370400440532013000": "[IBAN] and [IBAN]",
    "not DE88370400440532013000": "not DE88370400440532013000",
    "Call 202-555-0142": "Call [PHONE]",
    "lot 202-555-0142": "lot 202-555-0142",
    "078-05-1120 is my SSN": "[SSN] is my SSN",
    "ssn 000-05-1120, and far on in the text, a number: 078-05-1120": None,
    "paid by 4222222222222": "paid by [CARD]",
    "invoice 4222222222222": None,
    "root@192.0.2.7": "[EMAIL]",
}


def find_baseline_spans(text):
    spans = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, is_valid)) in enumerate(
            BASELINE_RECOGNISERS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans)


def test_baseline_spans_match_regexes_on_random_fragments(spark):
    rng = random.Random(7)
    fragments = [*"a_@..--  +()07😀\n", "b@c.d", "1.2.3", "0255", "999", "4" + "1" * 15]
    fragments.append("+1 20255")
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    texts += [text for _, text in generate_edge_case_rows()] + [" é ".join(texts)]
    actual = find_personal_data(create_documents_df(spark, enumerate(texts))).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert [span[:4] for span in row.spans if span.base] == find_baseline_spans(
            texts[row.doc_id]
        )


def test_very_long_inputs_do_not_overflow_or_hang(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 250_000,
        "a@b" + ".c" * 100_000,
    ]
    actual = sorted(
        find_personal_data(create_documents_df(spark, enumerate(texts))).collect()
    )
    assert [len(row.spans) for row in actual] == [0, 0, 0, 1]


def test_masking_changes_only_pii(spark):
    docs = create_documents_df(
        spark, [*enumerate(MASKING_CASES, 100), *generate_edge_case_rows()]
    )
    masked = mask_personal_data(docs)
    expected = [
        (n, MASKING_CASES[text] or text) for n, text in enumerate(MASKING_CASES, 100)
    ] + generate_edge_case_rows()
    assert masked.columns == docs.columns
    assert sorted((row[:2] for row in masked.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_context_adjusts_score_without_dropping_baseline_spans(spark):
    texts = ["server 192.0.2.7", "see 192.0.2.7", "version 192.0.2.7"]
    actual = sorted(
        find_personal_data(create_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.spans[0].score for row in actual] == pytest.approx([0.9, 0.6, 0.3])


def test_empty_table(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []


def test_job_on_generated_documents_runs_without_python_or_shuffle(spark, generated):
    report = jobs.personal_data_report(spark, generated)
    texts = dict(read_stored_rows(generated, "documents", "doc_id", "text"))
    for row in report.collect():
        spans = find_baseline_spans(texts.pop(row.doc_id))
        span_strings = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        assert row[1:5] == tuple(
            sum(span[3] == kind for span in spans) for kind in BASELINE_RECOGNISERS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not texts and not re.search("Python|Arrow|Pandas|Exchange", plan)
