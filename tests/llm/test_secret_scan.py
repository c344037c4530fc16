"""Test secret scanning. All keys and passwords are synthetic."""

import hashlib
import random
import string

import pytest

from claimlens.llm import secret_scan
from tests.llm.support import documents, prose, uses_python_udf, add_conflicting_columns
from tests.support import make_df, collect_rows, values

FILES_SCHEMA = "doc_id long, file string, text string, is_secret boolean"
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
FAKE_SECRET = "q7Zr2LxV9mK4tBw8Nc3Hd6Ys"


def make_synthetic_files_df(spark, seed: int, count: int):
    rng = random.Random(seed)

    def make_file_row(doc_id: int) -> dict:
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 44))
        )
        hex_string = rng.randbytes(20).hex()
        placeholder = "_".join(
            rng.sample(["your", "api", "key", "here", "default", "client"], 3)
        )
        line, path, is_secret = rng.choice(
            [
                (f'token = "{key}"', "app/main.py", True),
                (f"apiKey: {hex_string}", "deploy/prod.yaml", True),
                (f'token = "{placeholder}"', "app/main.py", False),
                (f"commit {hex_string}", "notes.txt", False),
                (f'token = "{key}"', "tests/fixtures/login.py", False),
            ]
        )
        text = f"{prose(rng, 12)} {line} {prose(rng, 12)}"
        return {"doc_id": doc_id, "file": path, "text": text, "is_secret": is_secret}

    return make_df(spark, FILES_SCHEMA, map(make_file_row, range(count)))


@pytest.fixture(scope="module")
def forest(spark):
    files = make_synthetic_files_df(spark, 0, 1200)
    findings = secret_scan.find_candidates(files, "file").join(files, "doc_id")
    edge_cases = make_df(
        spark, FINDINGS_SCHEMA, [{"value": "unjudged"}, {"is_secret": True}]
    )
    edge_cases = edge_cases.union(
        make_df(spark, FINDINGS_SCHEMA, [{"value": "", "is_secret": False}] * 2)
    )
    labeled = findings.unionByName(edge_cases, allowMissingColumns=True)
    return secret_scan.fit_secret_forest(labeled, max_rows=1000)


def test_finds_candidates_in_supported_formats(spark):
    secrets_by_line = {
        'password = "hunter22!"': "hunter22!",
        "export DB_PASSWORD=hunter22;": "hunter22",
        "postgres://app:s3cr3t@db": "s3cr3t",
        f"Bearer {FAKE_SECRET}==.": f"{FAKE_SECRET}==",
        "-----BEGIN PRIVATE KEY-----\nabcd\nefgh\n-----END PRIVATE KEY-----": "abcd\nefgh",
    }
    long_words = "note: incomprehensibilities, counter-revolutionaries"
    docs = documents(spark, enumerate([*secrets_by_line, long_words]))
    assert values(secret_scan.find_candidates(docs), "value") == list(
        secrets_by_line.values()
    )


def test_forest_removes_false_positives_from_unseen_files(spark, forest):
    files = make_synthetic_files_df(spark, 1, 500)
    assert secret_scan.find_candidates(files).count() == 500
    findings = secret_scan.scan_secrets(files, forest, "file")
    assert not uses_python_udf(findings)
    expected_ids = set(values(files.filter("is_secret"), "doc_id"))
    assert len(set(values(findings, "doc_id")) ^ expected_ids) <= 0.02 * len(
        expected_ids
    )


def test_handles_edge_case_rows(spark, forest):
    line = f'😀 token = "{FAKE_SECRET}"'
    rows = [
        (None, line),
        (1, line),
        (1, line),
        (2, None),
        (3, ""),
        (4, "a" * 10**6 + line),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "value", "probability", "path"
    )
    findings = secret_scan.scan_secrets(
        docs.selectExpr("*", "string(NULL) AS file"), forest, "file"
    )
    assert values(findings, "doc_id", "start") == [
        (None, 11),
        (1, 11),
        (1, 11),
        (4, 10**6 + 11),
    ]
    assert set(values(findings, "value_sha256")) == {
        hashlib.sha256(FAKE_SECRET.encode()).hexdigest()
    }
    assert collect_rows(secret_scan.scan_secrets(documents(spark, []), forest)) == []


def test_untrained_forest_reports_all_candidates(spark):
    untrained = secret_scan.fit_secret_forest(make_df(spark, FINDINGS_SCHEMA, []))
    findings = secret_scan.scan_secrets(
        documents(spark, [(1, 'key = "your_key_here"')]), untrained
    )
    assert values(findings, "probability") == [1.0]
