"""The scan for secrets on made-up files. All credentials are made up for the test."""

import random
import string

import pytest

from shopscope.llm.secrets import scan_secrets

REAL = [
    ('api_key = "{}"', 40), ('password = "{}"', 10), ("url = postgres://app:{}@db/main", 9), ("access_token: {}", 20), ("export SECRET='{}'", 14),
]
FALSE = ["checksum {hex} of the file", "fixed in commit {hex}", 'password = "{word}"', "see http://user:{word}@localhost", "sort_key = {word}_column"]
PLACEHOLDERS = ["changeme", "password", "example", "your-password", "secret", "dummy"]


@pytest.fixture(scope="module")
def files(spark):
    rng = random.Random(6)
    characters = string.ascii_letters + string.digits
    files, labels = [], []
    for i in range(900):
        if rng.random() < 0.5:
            template, size = rng.choice(REAL)
            value, secret = "".join(rng.choices(characters, k=size)), True
            line = template.format(value)
        else:
            value_of = {"hex": "".join(rng.choices("0123456789abcdef", k=40)), "word": rng.choice(PLACEHOLDERS)}
            template, secret = rng.choice(FALSE), False
            line = template.format(**value_of)
            value = value_of["hex"] if "hex" in template else value_of["word"] + ("_column" if "_column" in template else "")
        files.append((i, f"src/part{i % 7}/a.py", f"some example words for the reader\n{line}\nand more example words", "x"))
        labels.append((i, value, secret))
    return spark.createDataFrame(files, "doc_id long, path string, text string, features string"), labels


def test_precision_and_recall_on_findings_kept_back(spark, files):
    rows, labels = files
    known = spark.createDataFrame([label for label in labels if label[0] % 3], "doc_id long, candidate string, is_secret boolean")
    found = {(row["id"], row["candidate"]): row["is_secret"] for row in scan_secrets(rows, known).collect()}
    kept_back = [(found[i, value], secret) for i, value, secret in labels if i % 3 == 0]
    right = sum(said and secret for said, secret in kept_back)
    assert right >= 0.9 * sum(secret for _, secret in kept_back) and right >= 0.9 * sum(said for said, _ in kept_back)


def test_odd_rows(spark, files):
    rows = spark.createDataFrame(
        [(1, None, 'password = "x9!kQ"', "x"), (1, None, 'password = "x9!kQ"', "x"), (2, "a", None, "x"), (3, "a", "", "x")], files[0].schema
    )
    no_labels = spark.createDataFrame([], "doc_id long, candidate string, is_secret boolean")
    found = scan_secrets(rows, no_labels).collect()
    assert [tuple(row) for row in found] == [(1, 12, "x9!kQ", None, True)] * 2
    assert scan_secrets(rows.limit(0), no_labels).count() == 0
