"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from ebbwatch.llm import plans
from ebbwatch.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_retained_docs,
    make_documents_df,
    make_edge_case_rows,
)

HEX = "0123456789abcdef"

EXPECTED_FINDINGS = {
    f'ToKeN" : "{HEX}"': [("assign", HEX), ("hex", HEX)],
    "AKIA0123456789ABCD AKIA0123456789ABC": [("access", "AKIA0123456789ABCD")],
    "token=secret :madeupmadeup": [],
    'dbPassword = "hunter2!"': [("literal", "hunter2!")],
    "pwd: str = 'a$b#c 12'": [("literal", "a$b#c 12")],
    "db:\n  pass: s3cr&t!x  # staging": [("literal", "s3cr&t!x")],
    '{"signing_key": "Zx9!kq", "name": "Zx9!kq"}': [("literal", "Zx9!kq")],
    'env["AUTH_KEY"] = "Zx9!kq"': [("literal", "Zx9!kq")],
    'get("DB_PASS", "Zx9!kq")': [("literal", "Zx9!kq")],
    "<passphrase>Zx9!kq</passphrase>": [("literal", "Zx9!kq")],
    'url = "Server=db;Pwd=Zx9kq7;User=me"': [("literal", "Zx9kq7")],
    'a = "Zx9!kq"\nb = a\nconnect(pwd=b)': [("propagated", "Zx9!kq")],
    'a = "Zx9"\npwd = a + "!kq"': [("propagated", "Zx9"), ("literal", "!kq")],
    'pwd = ("Zx9"\n  "!kq")': [("literal", "Zx9"), ("literal", "!kq")],
    'pwd = "Zx9"\npwd += "!kq"': [("propagated", "Zx9"), ("literal", "!kq")],
    "BASE=Zx9kq7\nexport DB_PASS=${BASE}": [("propagated", "Zx9kq7")],
    'a = "Zx9"\npwd = f"{a}!kq"': [("propagated", "Zx9"), ("literal", "!kq")],
    'var pwd string = "Zx9!kq"': [("literal", "Zx9!kq")],
    'char pwd[16] = "Zx9!kq";': [("literal", "Zx9!kq")],
    'let pwd: &\'static str = "Zx9!kq";': [("literal", "Zx9!kq")],
    'pwd: str | None = "Zx9!kq"': [("literal", "Zx9!kq")],
    'val pwd: String? = "Zx9!kq"': [("literal", "Zx9!kq")],
    '#define DB_PASS "Zx9!kq"': [("literal", "Zx9!kq")],
    '#define BASE "Zx9!kq"\n#define DB_PASS BASE': [("propagated", "Zx9!kq")],
    "ENV DB_PASS Zx9&kq": [("literal", "Zx9&kq")],
    "client --password Zx9kq7 --host Zx9kq8": [("literal", "Zx9kq7")],
    "PGPASSWORD=Zx9kq7 accesskey=Zx9kq8": [
        ("literal", "Zx9kq7"),
        ("literal", "Zx9kq8"),
    ],
    "- name: DB_PASS\n  value: Zx9!kq\n- name: HOST\n  value: Zx9!kr": [
        ("literal", "Zx9!kq")
    ],
    '<add key="DbPassword" value="Zx9!kq"/>': [("literal", "Zx9!kq")],
    "<name>db.password</name>\n<value>Zx9!kq</value>": [("literal", "Zx9!kq")],
    "private_key: |\n  Zx9!kq\n  Yw8\nport: 1": [("literal", "Zx9!kq\n  Yw8")],
    "run: |\n  export DB_PASS=Zx9kq7\n  make": [("literal", "Zx9kq7")],
    "DB=postgres://app:Zx9!kq@db.test/x": [("literal", "Zx9!kq")],
    'a = "Zx9!kq"\nurl = f"redis://:{a}@db.test"': [("propagated", "Zx9!kq")],
    'pwd = process.env.P || "Zx9!kq"': [("literal", "Zx9!kq")],
    'pwd = getenv("P") or "Zx9!kq"': [("literal", "Zx9!kq")],
    'DB_PASS="${GIVEN:-Zx9!kq}"': [("literal", "Zx9!kq")],
    'pwd, user = "Zx9!kq", "Yw8!jp"': [("literal", "Zx9!kq")],
    '  host, port, pwd := find("a", 1), 80, "Zx9,!kq"': [("literal", "Zx9,!kq")],
    'const [user, pwd] = [\n  "Yw8!jp",\n  "Zx9!kq"]': [("literal", "Zx9!kq")],
    "my ($pwd, $user) = ('Zx9!kq', 'Yw8!jp');": [("literal", "Zx9!kq")],
    'a, b = "Zx9!kq", "Yw8!jp"\na, b = b, a\npwd = b': [("propagated", "Zx9!kq")],
    'var user, pwd = "Zx9!kq"': [("literal", "Zx9!kq")],
    'a = "Zx9!kq"\na, b = read()\npwd = a': [],
    "DB_PASS=${GIVEN:?Not-set-1}\nsee ftp://user:password@a.test or http://a.test:8080/b@c": [],
    "Give the --password option, or --token --verbose1. monkey = 'Zx9!kq'": [],
    "name: DB_PASS\nport: 1\nvalue: Zx9!kq": [],
    'a = "Zx9!kq"\na = read()\npwd = a': [],
    'pwd == "Zx9!kq"; password_file = "/etc/a1"; pwd = user_input; pwd = "${FROM_ENV}"': [],
    'The secret: patience. pwd = "changeme"; sort_key = "surname"; pwd = "********"': [],
}


@pytest.mark.parametrize(("text", "expected"), EXPECTED_FINDINGS.items())
def test_find_secrets_returns_expected_findings(text, expected):
    assert [
        (finding.kind, text[finding.start : finding.end])
        for finding in find_secrets(text)
    ] == expected


@pytest.mark.parametrize(
    "piece",
    [
        *(
            "a=",
            "a:b,",
            "a = a + a\n",
            'pwd += "x1"\n',
            '\\"',
            "token   ",
            "<a>",
            "a=(",
            "a=b;(",
        ),
        *(" a: |\n", "a=${b:", "://a:", "--a ", "a: b | ", "name=a value=a "),
        *("a, ", "a, b = (\n", "a, b = c,\n", "a, b = a, a + b\n", " ", "\n"),
    ],
)
def test_adversarial_input_is_scanned_in_linear_time(piece):
    start = time.process_time()
    find_secrets('a = "x"\n' + piece * 30_000 + "(")
    assert time.process_time() - start < 5


def test_spark_scan_matches_local_scan_on_full_texts(spark):
    rows = [
        *enumerate(EXPECTED_FINDINGS),
        *make_edge_case_rows(100),
        (200, "🍎 " * 100_000 + 'pwd="Zx9!kq"'),
    ]
    scanned_rows = scan_secrets(make_documents_df(spark, rows)).collect()
    assert len(scanned_rows) == len(rows)
    assert all(
        list(map(tuple, row.secrets)) == find_secrets(row.text or "")
        for row in scanned_rows
    )


def test_redaction_masks_overlapping_findings_once(spark):
    rows = [
        (0, f'🍎 token = "x{HEX}y", pwd="Zx9!kq".'),
        (1, HEX),
        *make_edge_case_rows(2),
    ]
    docs = make_documents_df(spark, rows)
    expected = [(0, '🍎 token = "#", pwd="#".'), (1, "#"), *make_edge_case_rows(2)]
    assert_retained_docs(redact_secrets(docs, mask="#"), docs, expected)


def test_plan_hashes_only_base_pattern_matches(spark, tmp_path):
    docs = make_documents_df(spark, [(0, f'🍎token={HEX} pwd="Zx9!kq"'), (1, None)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    base_spans = "assign:1:23,hex:7:23"
    expected = [
        (
            0,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},literal:29:35",
        ),
        (1, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
    assert_rows_equal(plans.secret_spans(spark, str(tmp_path)), expected)


def find_full_matches(text: str) -> list[str]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [("assign", assign_pattern, 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 18)]
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(
            [*rules, ("hex", "[0-9a-f]+", 0, 16)]
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


def test_plan_lists_full_match_spans_in_order(spark, tmp_path):
    fragments = [
        "token=",
        "Secret",
        "API_KEY",
        "AKIA",
        "0123456789",
        "abcdef",
        *"=: '\"\n\0İſ🍎",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=60)) for seed in range(3000)
    ]
    texts += [f"{HEX}apikey=AKIA{HEX.upper()}", "".join(texts)]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = plans.secret_spans(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = ",".join(find_full_matches(texts[row.doc_id]))
        assert row[1:4] == tuple(
            base_spans.count(kind) for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == hashlib.sha256(base_spans.encode()).hexdigest()
        assert (
            ",".join(re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans))
            == base_spans
        )


def test_empty_table(spark):
    assert scan_secrets(make_documents_df(spark, [])).isEmpty()
