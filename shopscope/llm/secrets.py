"""Scan for secrets, with a random forest against false alarms.

Long runs of letters and digits are candidates, and so are values of any length
given to names like password or token, and passwords in URLs. What tells a key from a checksum,
an identifier or a placeholder is its length, how its characters follow one
another, how much of it is made of ordinary words, the file it stands in and the
words around it. The forest learns this from labelled findings.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.session import write_once

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_\-])(?=[+/_\-]*[A-Za-z0-9])[A-Za-z0-9+/_\-]{16,}={0,2}")
_ASSIGNMENT = re.compile(r"(?<![A-Za-z0-9_\-])([A-Za-z0-9_\-]++)[\"'\]]*[ \t]*(?::[ \t]*[A-Za-z][\w.]*[ \t]*(?==))?(?:=>|:=|={1,3}|:)[ \t]*")
_SECRET_NAME = re.compile(r"passw|passphrase|pwd|secret|token|key", re.IGNORECASE)
_VALUE = re.compile(r"\"((?:[^\"\\\n]|\\.)+)\"|'((?:[^'\\\n]|\\.)+)'|([^\s\"'`,;&]+)")
_URL_PASSWORD = re.compile(r"://[^\s/:@]*:([^\s/]+)@")
_NAME = re.compile(r"[A-Za-z]+")
_CONTEXT_CHARS = 80
_CONTEXT_WORDS = 3
_WORD_BUCKETS, _PATH_BUCKETS = 48, 16


def common_words(texts: DataFrame, text_col: str, size: int = 5000) -> list[str]:
    """About the ``size`` most frequent words of four letters or more, by a sketch
    over all texts, so only the list itself reaches the driver."""
    words = F.regexp_extract_all(F.lower(text_col), F.lit(r"\b[a-z]{4,15}\b"), F.lit(0))
    top = texts.select(F.explode(words).alias("word")).agg(F.expr(f"approx_top_k(word, {size}, {size * 4})").alias("top"))
    return sorted(row["item"] for row in top.first()["top"] or [])


class FindingFeatures:
    """Turns a candidate with its path and neighbouring words into numbers."""

    def __init__(self, dictionary: list[str]):
        self.dictionary = frozenset(dictionary)
        pairs = np.ones((27, 27))
        for word in dictionary:
            letters = [26, *(ord(letter) - 97 for letter in word), 26]
            np.add.at(pairs, (letters[:-1], letters[1:]), 1)
        self.transitions = np.log(pairs / pairs.sum(axis=1, keepdims=True))
        self.bucket = lru_cache(maxsize=1 << 14)(lambda word, n: xxhash.xxh64_intdigest(word.encode()) % n)

    def _coverage(self, text: str) -> float:
        """Share of the characters that lie in words of the dictionary."""
        covered = position = 0
        while position < len(text):
            size = next((n for n in range(min(15, len(text) - position), 3, -1) if text[position : position + n] in self.dictionary), 0)
            covered += size
            position += size or 1
        return covered / len(text)

    def __call__(self, candidate: str, path: str, near: list[str]) -> list[float]:
        kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in candidate]
        lowered = candidate.lower()
        letters = [ord(c) - 97 if "a" <= c <= "z" else 26 for c in lowered]
        counts = [candidate.count(c) for c in set(candidate)]
        numbers = [
            float(len(candidate)),
            kinds.count("d") / len(kinds),
            kinds.count("u") / len(kinds),
            kinds.count("s") / len(kinds),
            sum(a != b for a, b in zip(kinds, kinds[1:])) / len(kinds),
            float(self.transitions[letters[:-1], letters[1:]].mean()) if len(letters) > 1 else 0.0,
            -sum(n / len(candidate) * math.log2(n / len(candidate)) for n in counts),
            self._coverage(lowered),
        ]
        words = [0.0] * _WORD_BUCKETS
        for word in near:
            words[self.bucket(word, _WORD_BUCKETS)] += 1.0
        paths = [0.0] * _PATH_BUCKETS
        for word in _NAME.findall(path.lower()):
            paths[self.bucket(word, _PATH_BUCKETS)] += 1.0
        return numbers + words + paths


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """(start, end) of every candidate in ``text``, in order. A long run within a
    longer value is a candidate of its own."""
    spans = {found.span() for found in CANDIDATE.finditer(text)}
    spans.update(found.span(1) for found in _URL_PASSWORD.finditer(text))
    bare_end = 0
    for found in _ASSIGNMENT.finditer(text):
        # An assignment within an unquoted value belongs to that value.
        if found.end() > bare_end and _SECRET_NAME.search(found[1]) and (value := _VALUE.match(text, found.end())):
            spans.add(value.span(value.lastindex))
            bare_end = value.end() if value.lastindex == 3 else bare_end
    return sorted(spans)


def find_candidates(files: DataFrame, dictionary: list[str], id_col: str, path_col: str, text_col: str) -> DataFrame:
    """(id, start, candidate, features) of every candidate in ``files``."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = FindingFeatures(dictionary)
        for batch in batches:
            rows = []
            for file, path, text in zip(batch["id"], batch["path"], batch["text"]):
                for start, end in candidate_spans(text or ""):
                    before = _NAME.findall(text[max(0, start - _CONTEXT_CHARS) : start].lower())[-_CONTEXT_WORDS:]
                    after = _NAME.findall(text[end : end + _CONTEXT_CHARS].lower())[:_CONTEXT_WORDS]
                    rows.append((file, start, text[start:end], features(text[start:end], path or "", before + after)))
            if not rows:
                continue
            ids = pd.Series([row[0] for row in rows], dtype=batch["id"].dtype)
            yield pd.DataFrame(
                {"id": ids, "start": [r[1] for r in rows], "candidate": [r[2] for r in rows], "features": [r[3] for r in rows]}
            )

    id_type = files.schema[id_col].dataType.simpleString()
    rows = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    return rows.mapInPandas(scan, f"id {id_type}, start int, candidate string, features array<double>")


def train_forest(labelled: DataFrame, max_rows: int = 20_000, trees: int = 40, depth: int = 8) -> RandomForestClassificationModel:
    """A forest fitted on at most ``max_rows`` rows (features, is_secret), chosen by
    the hash of their features."""
    rows = labelled.where("is_secret is not null").orderBy(F.xxhash64("features")).limit(max_rows)
    points = rows.select(array_to_vector("features").alias("features"), F.col("is_secret").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=42).fit(points)


def scan_secrets(
    files: DataFrame,
    findings: DataFrame,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
    min_probability: float = 0.5,
) -> DataFrame:
    """(id, start, candidate, probability, is_secret): every candidate in ``files``
    with the forest's verdict.

    ``findings`` (id, candidate, is_secret) are labelled examples from ``files``; with
    labels of one kind only, or none, nothing can be learned, so every candidate
    is reported as a secret with a null probability. ``start`` counts characters from
    0. Null and empty texts have no candidates, a null path counts as an empty
    one, and repeated rows repeat their findings. Further columns are ignored.
    """
    dictionary = common_words(files, text_col)
    candidates = write_once(find_candidates(files, dictionary, id_col, path_col, text_col), "secret-candidates")
    labels = findings.select(F.col(id_col).alias("id"), "candidate", "is_secret").where("is_secret is not null").distinct()
    labelled = write_once(candidates.join(labels, ["id", "candidate"]).select("features", "is_secret"), "labelled-findings")
    if labelled.select("is_secret").distinct().count() < 2:
        return candidates.select(
            "id", "start", "candidate", F.lit(None).cast("double").alias("probability"), F.lit(True).alias("is_secret")
        )
    judged = train_forest(labelled).transform(candidates.withColumn("features", array_to_vector("features")))
    return judged.select(
        "id", "start", "candidate", vector_to_array("probability")[1].alias("probability")
    ).withColumn("is_secret", F.col("probability") >= min_probability)
