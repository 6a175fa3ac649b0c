"""Tests for secret detection and masking. All credentials here are fake test data."""

import base64
import hashlib
import random
import re
import string
import textwrap

from depotflow.llm.queries import secret_findings
from depotflow.llm.secrets import find_secrets, learn_identifiers, mask_secrets
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    read_test_data_rows,
)
from tests.support import to_multiset, get_test_data_dir

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def reference_secret_matches(text: str | None) -> list[tuple[str, int, int]]:
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def random_key(seed: int, length: int) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def test_query_findings_match_regex_reference(spark):
    rows = {
        row.doc_id: row
        for row in secret_findings(spark, get_test_data_dir("sf0.01")).collect()
    }
    for document in read_test_data_rows():
        row, findings = rows[document["doc_id"]], reference_secret_matches(
            document["text"]
        )
        expected = ",".join(":".join(map(str, finding)) for finding in findings)
        assert (row.spans, row.base_sha256) == (
            expected,
            hashlib.sha256(expected.encode()).hexdigest(),
        )
        assert row[1:4] == tuple(
            expected.count(kind) for kind in ("assign", "access", "hex")
        )


def test_patterns_handle_boundary_conditions_and_edge_case_rows(spark):
    texts = [
        f"😀é Token = '{'ab12' * 6}' and {'f' * 23} AKIA{'X' * 15} AKIA{'1' * 30}",
        'token=token=x secret:12345 API_KEY":"123456 paſſword=abcdefgh toKen=abcdefgh',
        "token=secret : abcdefgh passwd\t=abcdefgh token:token:abcdef",
        generate_text(5, 40_000) + " password=at-the-very-end",
    ]
    rows = [*edge_case_documents(), *enumerate(texts, 100)]
    results = find_secrets(documents(spark, rows)).collect()
    assert to_multiset((row.doc_id, row.text) for row in results) == to_multiset(rows)
    assert all(
        [finding[:3] for finding in row.secrets] == reference_secret_matches(row.text)
        for row in results
    )
    assert find_secrets(documents(spark, [])).count() == 0


def test_detects_incompressible_strings_after_sensitive_keywords(spark):
    templates = [
        "Authorization: Bearer {0}",
        'signing_key = "{0}"\nprint("{0}")',
        "é credential -> {0};",
    ]
    keys = [random_key(seed, 20 + seed % 25) for seed in range(90)]
    docs_df = documents(
        spark, [(n, templates[n % 3].format(key)) for n, key in enumerate(keys)]
    )
    for row in find_secrets(docs_df).collect():
        assert [(f.kind, row.text[f.start : f.end]) for f in row.secrets] == [
            ("novel", keys[row.doc_id])
        ]


def test_ignores_identifiers_placeholders_and_strings_without_context(spark):
    texts = [
        "auth = DefaultAuthenticationProviderFactory()",
        "key -> generateSha256SignatureValue(request)",
        "Bearer YourAccessTokenHere1234567890",
        "session: aB1aB1aB1aB1aB1aB1aB1aB1aB1",
        "def quuxFrobnicate(zorblaxWidget): return key + quuxFrobnicateZorblaxWidget",
        f"commit {random_key(1, 40)}",
        f"the key\n{random_key(2, 40)}",
    ]
    assert (
        find_secrets(documents(spark, enumerate(texts)))
        .where("size(secrets) > 0")
        .count()
        == 0
    )


def test_learns_corpus_identifiers_but_not_secret_keys(spark):
    identifier = "grubnikFlomzaWextrilJuvq"
    key = random_key(7, 30)
    lines = [f"auth{n} -> {identifier} ; key -> {key}" for n in range(3)]
    docs_df = documents(spark, enumerate(lines))
    assert learn_identifiers(docs_df) == ["flomza", "grubnik", "juvq", "wextril"]
    for known_identifiers, expected in [(None, [key]), ([], [identifier, key])]:
        row = find_secrets(docs_df, known_identifiers).first()
        assert [
            row.text[finding.start : finding.end] for finding in row.secrets
        ] == expected


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [f"é token={'a1' * 15} and AKIA{'Q' * 16}.", "plain", "", None]
    masked_df = mask_secrets(documents(spark, enumerate(texts)))
    assert to_multiset(masked_df.select("doc_id", "text")) == to_multiset(
        enumerate(["é [SECRET] and [SECRET].", *texts[1:]])
    )


def assert_fully_masked(spark, cases: list[tuple[str, str]]):
    docs_df = documents(
        spark, enumerate(template.format(secret) for template, secret in cases)
    )
    masked_texts = [
        row.text for row in mask_secrets(docs_df).orderBy("doc_id").collect()
    ]
    assert masked_texts == [template.format("[SECRET]") for template, _ in cases]


def test_fully_masks_pem_key_bodies(spark):
    # The keys are fake test data generated from random bytes.
    cases = []
    for seed in range(48):
        lines = textwrap.wrap(
            base64.b64encode(random.Random(seed).randbytes(1190 + seed)).decode()
        )
        for sep in ("\n", "\r\n", "\n    ", "\\n", '\\n" +\n  "', "\n# ", " "):
            template = sep.join(
                ["-----BEGIN PRIVATE KEY-----", "{}", "-----END PRIVATE KEY-----"]
            )
            cases.append((template, sep.join(lines)))
        headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: DES-EDE3-CBC,0000000000000000\n"
        template = f"-----BEGIN RSA PRIVATE KEY-----\n{headers}\n{{}}\n-----END RSA PRIVATE KEY-----"
        cases.append((template, "\n".join(lines)))
    assert_fully_masked(spark, cases)


def test_fully_masks_jwts_and_values_on_continuation_lines(spark):
    # The tokens and keys are fake test data.
    cases = []
    for seed in range(20):
        claims = ",".join(f'"role{n}":"reader"' for n in range(seed))
        signature = random.Random(seed).randbytes(32 << seed % 4)
        parts = [b'{"alg":"HS256","typ":"JWT"}', f"{{{claims}}}".encode(), signature]
        token = ".".join(
            base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
        )
        key = random_key(seed, 40)
        cases += [
            ("Authorization: Bearer {}\nAccept: text/plain", token),
            ("Authorization: Bearer\n {}. Thanks", token),
            (f"api_key:\n{' ' * 50}{{}}\nname: shop", key),
            ("password:\r\n{}\r\nDefaultAuthenticationProviderFactory()", key),
            ('SIGNING_KEY: {}\nNAME="shop"', key),
            (
                "signing_key: |\n  {}\nend",
                f"{key}\n  {random_key(100 + seed, 40)}\n  QQ==",
            ),
        ]
    assert_fully_masked(spark, cases)


def test_sensitive_keyword_context_covers_list_items_only(spark):
    # The keys are fake test data.
    *keys, commit = (random_key(seed, 40) for seed in range(30))
    text = "api_keys:\n" + "".join(f"  - {key}\n" for key in keys) + f"commit: {commit}"
    row = find_secrets(documents(spark, [(1, text)])).first()
    assert [text[finding.start : finding.end] for finding in row.secrets] == keys
