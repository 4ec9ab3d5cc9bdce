"""Reports over whole tables against plain versions that loop over rows in Python."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
import zlib

from shopscope.llm import decontamination, line_dedup, ngram_model, quality, simhash, warc
from shopscope.llm.text import read_table
from tests.conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {row["doc_id"]: row["text"] or "" for row in read_table(spark, folder, "documents").collect()}


def by_id(frame, key="doc_id"):
    rows = frame.collect()
    found = {row[key]: row.asDict() for row in rows}
    assert len(found) == len(rows)
    return found


def sha256(text):
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def test_word_statistics(spark, folder, documents):
    found = by_id(quality.document_quality(spark, folder))
    assert found.keys() == documents.keys()
    for doc, text in documents.items():
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        plain = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed)
        row = found[doc]
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == plain
        assert not (row["kept"] and failed)


def test_shared_lines(spark, folder, documents):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for doc, text in documents.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc)
    goes = lambda doc, line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and doc != max(holders[key(line)])
    found = by_id(line_dedup.document_line_dedup(spark, folder))
    assert found.keys() == documents.keys()
    for doc, text in documents.items():
        lines = text.split("\n")
        kept = [line for line in lines if not goes(doc, line)]
        assert found[doc] == {"doc_id": doc, "n_lines": len(lines), "n_dropped": len(lines) - len(kept), "kept_sha256": sha256("\n".join(kept))}


def test_fingerprints_and_groups(spark, folder, documents):
    def fingerprint(text):
        words = WORD.findall(text.translate(LOWER))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode("utf-8", "surrogatepass"), 42) for shingle in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    ids = sorted(documents)
    prints = np.array([fingerprint(documents[doc]) for doc in ids], np.uint64)
    group = np.arange(len(ids))
    for i, own in enumerate(prints):
        near = np.flatnonzero(np.bitwise_count(prints ^ own) <= 3)
        joined = np.isin(group, group[near])
        group[joined] = group[joined].min()
    found = by_id(simhash.document_near_duplicates(spark, folder))
    assert found == {
        doc: {"doc_id": doc, "fingerprint": f"{own:016x}", "component_id": ids[first]} for doc, own, first in zip(ids, prints.tolist(), group)
    }


def test_benchmark_words(spark, folder, documents):
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = defaultdict(set)
    for item in read_table(spark, folder, "benchmark").collect():
        words = words_of(item["text"])
        for i in range(max(len(words) - 12, 1) if words else 0):
            windows[tuple(words[i : i + 13])].add(item["item_id"])
    sizes = {len(window) for window in windows}
    found = by_id(decontamination.document_contamination(spark, folder))
    assert found.keys() == documents.keys()
    for doc, text in documents.items():
        words, hit, items = words_of(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= own
        names = sorted(str(item) for item in items if item is not None)
        plain = (len(words), len(hit), sha256(",".join(names)), len(hit) > 0 and 20 * len(hit) >= len(words))
        assert tuple(found[doc][c] for c in ("n_words", "n_hit", "items_sha256", "contaminated")) == plain


def test_archived_pages(spark, folder):
    pages = {row["page_id"]: (row["html"] or "").encode("utf-8", "surrogatepass") for row in read_table(spark, folder, "pages").collect()}
    last = {}
    for page, payload in sorted(pages.items()):
        last[payload] = page
    found = by_id(warc.page_archive(spark, folder), "page_id")
    plain = {}
    for page, payload in pages.items():
        revisit = len(payload) >= 1000 and last[payload] != page
        plain[page] = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", last[payload] if revisit else None)
    columns = ("payload_bytes", "payload_digest", "record_type", "refers_to")
    assert {page: tuple(row[c] for c in columns) for page, row in found.items()} == plain


def test_word_frequencies(spark, folder, documents):
    tokens = {doc: [*WORD.findall(text.translate(LOWER)), "\n"] for doc, text in documents.items()}
    held_out = {doc: zlib.crc32(str(doc).encode()) % 7 == 2 for doc in documents}
    counts = Counter(token for doc, own in tokens.items() if not held_out[doc] for token in own)
    total = sum(counts.values())
    found = by_id(ngram_model.document_scores(spark, folder))
    assert found.keys() == documents.keys()
    for doc, own in tokens.items():
        row = found[doc]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (held_out[doc], len(own), sum(t in counts for t in own), total)
        assert row["base_score"] == pytest.approx(sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
    # Words in their order tell more than their frequency alone.
    unseen = [row for doc, row in found.items() if held_out[doc]]
    assert sum(row["score"] for row in unseen) > sum(row["base_score"] for row in unseen)
