"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
from itertools import combinations

import pytest
from canasta.llm import exact_dedup, ngram_join
from canasta.llm.batches import without_ids
from pyspark.sql import functions as F

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts_by_id(documents):
    return {row.doc_id: row.text or "" for row in documents.collect()}


def test_exact_duplicates(odd_documents):
    texts = {i: t.translate(FOLD) for i, t in texts_by_id(odd_documents).items()}
    expected = {}
    for i, text in texts.items():
        group = [j for j, other in texts.items() if other == text]
        expected[i] = (i, max(group), len(group), i == max(group), hashlib.sha256(text.encode()).hexdigest())
    assert {r.doc_id: tuple(r) for r in exact_dedup.exact_duplicates(odd_documents).collect()} == expected


def test_exact_duplicates_without_rows(no_documents):
    assert exact_dedup.exact_duplicates(no_documents).count() == 0


def test_buckets_split_until_they_fit(spark):
    entries = spark.range(5000).selectExpr("xxhash64(id) as key")
    buckets = exact_dedup.directory(entries, bucket_keys=100, bits=8).collect()
    assert len({row.cell for row in buckets}) == 256
    assert 50 <= len({row.bucket for row in buckets}) <= 256


@pytest.mark.parametrize("key_of", [
    lambda text: F.length(text).cast("long"),  # many collisions, and all keys close together
    lambda text: F.pmod(F.xxhash64(text), F.lit(7)) - 3,
    F.xxhash64,
])
def test_exact_duplicates_with_tiny_buckets_and_colliding_keys(spark, monkeypatch, key_of):
    monkeypatch.setattr(exact_dedup, "LOOSE_COPIES", 20)
    texts = {i: f"Text {i % 90}" if i % 3 else "a hot text" for i in range(300)}
    groups = {}
    for i, text in texts.items():
        groups.setdefault(text, []).append(i)
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = exact_dedup.exact_duplicates(documents, key_of=key_of, bucket_keys=2).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == {i: (max(groups[t]), len(groups[t])) for i, t in texts.items()}
    assert len(found) == len(texts)


def test_directory_deepens_until_buckets_fit(spark):
    entries = spark.range(40).selectExpr("id * 1024 as key").union(spark.range(500).selectExpr("xxhash64(id) as key"))
    rows = exact_dedup.directory(entries, bucket_keys=4).collect()
    depth, buckets = rows[0].depth, {r.cell: r.bucket for r in rows}
    held = {}
    for (key,) in entries.collect():
        bucket = buckets[(key % 2**64) >> (64 - depth)]
        held.setdefault(bucket, []).append(key)
    assert max(map(len, held.values())) <= 4 and depth > 48
    ranges = sorted((min(keys), max(keys)) for keys in held.values())
    assert all(last < first for (_, last), (first, _) in zip(ranges, ranges[1:]))


def shingles(text, size):
    words = text.encode().lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return set(zip(*(words[k:] for k in range(size))))


def brute_force_groups(texts, size, percent):
    sets = {i: shingles(t, size) for i, t in texts.items()}
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sorted(sets), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return {i: (i, len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_duplicates(odd_documents, size, percent):
    expected = brute_force_groups(texts_by_id(odd_documents), size, percent)
    found = ngram_join.near_duplicates(odd_documents, size, percent)
    assert {r.doc_id: tuple(r) for r in found.collect()} == expected


def test_chains_of_near_duplicates(spark):
    """Each text shares enough with the next one only, so the group is found only through its links."""
    words = [f"w{i}" for i in range(140)]
    rows = [(i, " ".join(words[4 * i : 4 * i + 100])) for i in range(10)]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)
    assert {r.doc_id: tuple(r) for r in found.collect()} == brute_force_groups(dict(rows), 3, 90)


def test_near_duplicates_without_rows_or_ids(spark, no_documents):
    assert ngram_join.near_duplicates(no_documents).count() == 0
    found = ngram_join.near_duplicates(spark.createDataFrame([(None, "a b"), (3, "a b")], "doc_id long, text string"))
    assert {(r.doc_id, r.n_shingles) for r in found.collect()} == {(None, 1), (3, 1)}


def test_rows_are_dropped_by_exact_id(spark):
    """With a bitmap of 64 bits, ids that share a bit are still told apart."""
    documents = spark.createDataFrame([(i, "t") for i in (1, 2, 65, 66, None)], "doc_id long, text string")
    dropped = spark.createDataFrame([(1,), (66,)], "doc_id long")
    assert {r.doc_id for r in without_ids(documents, dropped, bits=6).collect()} == {2, 65, None}
