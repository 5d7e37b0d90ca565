"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
import string

import pytest

from tests.llm.corpus import make_documents, edge_case_rows, random_text
from wickline.llm import jobs
from wickline.llm.secret_scan import find_secrets, top_identifier_words, redact_secrets

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def make_fake_key(
    seed: int, length: int = 32, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def reference_secret_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_matches_use_code_point_offsets_in_edge_case_rows(spark):
    texts = [
        "é🙂 PassWord : 'abcdefgh' token=short secret=token=abcdefgh to\u212aen=abcdefghij",
        f"AKIA{'A' * 11} AKIA{'B' * 12} {'a' * 31} {'0' * 32} api_key\":\"{'f' * 40}\"",
        random_text(1, 20_000) + " apikey=12345678",
    ]
    rows = [*edge_case_rows(), *enumerate(texts, 20)]
    results = find_secrets(make_documents(spark, rows, clashing=True)).collect()
    assert len(results) == len(rows) and sum(len(row.secrets) for row in results) >= 7
    for row in results:
        assert [
            span[:3] for span in row.secrets if span.kind != "novel"
        ] == reference_secret_spans(row.text or "")
        assert row.key == "other"


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters + string.digits, "0123456789ABCDEF"]
)
def test_flags_random_strings_only_in_sensitive_contexts(spark, alphabet):
    contexts = [
        "Authorization: Bearer {0}",
        "signing_key({0}); again {0}",
        "db://app:{0}@host",
        "see figure {0}",
    ]
    rows = [
        (
            n,
            f"{random_text(n, 60)}\n{contexts[n % 4].format(make_fake_key(n, 32, alphabet))}\n",
        )
        for n in range(80)
    ]
    flagged_ids = {
        row.doc_id
        for row in find_secrets(make_documents(spark, rows)).collect()
        if row.secrets
    }
    assert flagged_ids == {n for n in range(80) if n % 4 != 3}


def test_redacts_keys_in_pem_blocks_after_prefixes_and_in_url_paths(spark):
    key = make_fake_key(1)
    base64_alphabet = string.ascii_letters + string.digits + "+/"
    key_lines = [
        *(make_fake_key(seed, 64, base64_alphabet) for seed in range(24)),
        "//" + make_fake_key(24, 62),
        "Qx7Zp0w=",
    ]
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\n"
        + "{}\n" * len(key_lines)
        + "-----END RSA PRIVATE KEY-----"
    )
    headers = "-----\nProc-Type: 4,ENCRYPTED\nComment: made up for this test only\n\n"
    cases = [
        (template, key_lines)
        for template in (
            pem_block,
            pem_block.replace("\n", "\r\n  "),
            pem_block.replace("-----\n", headers),
        )
    ]
    templates = [
        "secret_{}",
        "see my-token-{}.",
        "https://example.com/token/{}/show",
        "http://example.com:80/apikey/{}",
    ]
    cases += [(template, [key]) for template in templates]
    cases += [
        (text, [])
        for text in (
            f"https://example.com/figure/{key}",
            "token_YOUR_ACCESS_TOKEN_GOES_HERE",
        )
    ]
    rows = [(n, template.format(*values)) for n, (template, values) in enumerate(cases)]
    rows.append((len(rows), rows[0][1].replace("\n", "\\n")))
    *redacted_texts, escaped_text = (
        row.text
        for row in sorted(redact_secrets(make_documents(spark, rows)).collect())
    )
    assert redacted_texts == [
        template.replace("{}", "[SECRET]") for template, _ in cases
    ]
    assert not any(line in escaped_text for line in key_lines)


def test_does_not_flag_identifiers_or_placeholders(spark):
    texts = [
        "auth(DefaultAuthenticationProviderFactory)",
        "Bearer YOUR_ACCESS_TOKEN_GOES_HERE",
        "key xxxxxxxxxxxxxxxxxxxxxxxx",
        "def quokka_wombat(): pass\ndef zephyr_jigsaw(): pass\nsession(quokka_wombat.zephyr_jigsaw)",
    ]
    assert not any(
        row.secrets
        for row in find_secrets(make_documents(spark, list(enumerate(texts)))).collect()
    )


def test_compression_dictionary_includes_corpus_words_but_not_duplicated_secrets(spark):
    leaked_token = f"Bearer {make_fake_key(1, 24, string.ascii_lowercase)}"
    rows = [
        (1, "auth(quokkawombat_zephyrjigsaw)"),
        (2, "key: quokkawombat, zephyrjigsaw"),
        *[(3, leaked_token)] * 30,
    ]
    corpus = make_documents(spark, rows)

    def get_flagged_ids(words) -> set[int]:
        return {
            row.doc_id for row in find_secrets(corpus, words).collect() if row.secrets
        }

    assert get_flagged_ids([]) == {1, 3}
    assert get_flagged_ids(top_identifier_words(corpus)) == {3}


def test_redaction_masks_only_secret_values(spark):
    rows = [
        (
            1,
            f'ñ token = "{make_fake_key(1, 40, "0123456789abcdef")}" and AKIA{"Q" * 16}.',
        ),
        (2, None),
        (3, "plain"),
    ]
    corpus = make_documents(spark, rows, clashing=True)
    redacted_df = redact_secrets(corpus)
    assert redacted_df.columns == corpus.columns
    assert [row.text for row in redacted_df.collect()] == [
        'ñ token = "[SECRET]" and [SECRET].',
        None,
        "plain",
    ]


def test_handles_empty_input(spark):
    corpus = make_documents(spark, [])
    assert (
        find_secrets(corpus, top_identifier_words(corpus)).collect()
        == redact_secrets(corpus).collect()
        == []
    )


def test_job_reports_counts_and_digests(spark, data_dir, sample_rows):
    report = {row.doc_id: row for row in jobs.secret_scan(spark, data_dir).collect()}
    assert (
        len(report) == len(sample_rows)
        and sum(row.n_novel for row in report.values()) > 0
    )
    for doc_id, text in sample_rows:
        row, spans = report[doc_id], [
            ":".join(map(str, span)) for span in reference_secret_spans(text)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("novel")
        ] == spans
