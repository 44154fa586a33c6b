"""The columns of the corpus queries, against plain Python over the same tables."""

import hashlib
import re
import zlib
from collections import Counter
from itertools import combinations

import pytest

from vivarium.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in queries.read(spark, folder, "documents").collect()}


def test_repeated_passages(spark, folder, texts):
    words = {d: WORD.findall(t or "") for d, t in texts.items()}
    windows = {d: [tuple(w[k : k + 35]) for k in range(len(w) - 34)] for d, w in words.items()}
    seen = Counter(x for own in windows.values() for x in own)
    expected = set()
    for d, w in words.items():
        gone = {k + i for k, x in enumerate(windows[d]) if seen[x] > 1 for i in range(35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected.add((d, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert set(map(tuple, queries.repeated_passages(spark, folder).collect())) == expected


def test_similar_documents(spark, folder, texts):
    sets = {}
    for d, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[d] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    got = queries.similar_documents(spark, folder).select("doc_id", "n_shingles", "component_id").collect()
    assert set(map(tuple, got)) == {(d, len(s), root(d)) for d, s in sets.items()}


def test_shards(spark, folder, texts):
    rows = queries.shuffled_shards(spark, folder).collect()
    data = {d: (t or "").encode() for d, t in texts.items()}
    assert {(r.doc_id, r["size"], r.text_crc32) for r in rows} == {(d, len(x) + 1, zlib.crc32(x)) for d, x in data.items()}
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(8)]
    assert all(own == list(range(len(own))) for own in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_benchmark_leaks(spark, folder, texts):
    items = {r.item_id: r.text for r in queries.read(spark, folder, "benchmark").collect()}
    lower = lambda t: f" {' '.join(WORD.findall((t or '').lower()))} "
    whole = {(d, i) for d, t in texts.items() for i, item in items.items() if item and len(item.split()) >= 13 and lower(item) in lower(t)}
    assert whole <= {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()}
