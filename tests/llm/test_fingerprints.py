"""Fingerprints: equal for equal texts, close for close ones, and groups as by comparing every pair."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from canasta.llm import simhash


def _grouped(rows, radius):
    """Smallest id in reach, by comparing every pair of fingerprints."""
    prints = {i: np.frombuffer(bytes.fromhex(p), dtype=np.uint8) for i, p in rows}
    group = {}
    for start in sorted(prints):
        reached = [start] if start not in group else []
        while reached:
            at = reached.pop()
            if at not in group:
                group[at] = start
                reached += [i for i, p in prints.items() if i not in group and np.bitwise_count(p ^ prints[at]).sum() <= radius]
    return group


def test_fingerprints_of_odd_texts(odd_documents):
    found = simhash.with_fingerprints(odd_documents, {"text": "fingerprint"})
    assert found.columns == ["doc_id", "key", "n_tokens", "fingerprint"]
    by_id = {r.doc_id: r.fingerprint for r in found.collect()}
    assert len(by_id) == odd_documents.count() and {len(p) for p in by_id.values()} == {simhash.BITS // 4}
    assert by_id[0] == by_id[1] == by_id[2] == "0" * (simhash.BITS // 4)  # NULL, empty and blank
    assert by_id[4] == by_id[5] != by_id[3]  # letter case doesn't count
    assert simhash.with_fingerprints(odd_documents.where("false"), {"text": "fingerprint"}).count() == 0


def test_likeness_follows_the_share_of_equal_words(spark):
    texts = [" ".join(f"w{i}" for i in range(a, a + 200)) for a in (0, 0, 10, 100, 1000)]
    rows = spark.createDataFrame([(texts[0], t) for t in texts], "a string, b string")
    near = [r[0] for r in simhash.with_fingerprints(rows, {"a": "x", "b": "y"}).select(simhash.likeness("x", "y")).collect()]
    assert near[0] == near[1] == 1 and near[1] > near[2] > near[3] > near[4] and abs(near[4] - 0.5) < 0.15


def _made_up_prints(groups: int, members: int) -> list[tuple[int, str]]:
    """Chains and clusters of fingerprints that differ in up to ten bits."""
    pick, rows = random.Random(5), []
    for _ in range(groups):
        value = pick.getrandbits(simhash.BITS)
        for _ in range(members):
            rows.append((len(rows), f"{value:064x}"))
            for _ in range(pick.randint(0, 10)):
                value ^= 1 << pick.randrange(simhash.BITS)
    pick.shuffle(rows)
    return rows


def test_groups_equal_comparing_every_pair(spark):
    rows = _made_up_prints(groups=12, members=25)
    prints = spark.createDataFrame(rows, "doc_id long, fingerprint string").withColumn("id", F.lit("other")).repartition(5)
    for radius in (3, 7):
        assert {r.doc_id: r.group_id for r in simhash.near_groups(prints, radius).collect()} == _grouped(rows, radius)


def test_large_parts_of_a_table_are_cut_up(spark):
    rows = _made_up_prints(groups=1, members=80)
    prints = spark.createDataFrame(rows, "id long, fingerprint string")
    links = {tuple(r) for r in simhash.near_links(prints, 7, piece_rows=9).collect()}
    whole = {tuple(r) for r in simhash.near_links(prints, 7).collect()}

    def parts(links):
        group = {i: i for i, _ in rows}
        for _ in rows:
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        return group

    assert parts(links) == parts(whole) == _grouped(rows, 7)


def test_copies_rows_without_id_and_hot_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "HOT_COPIES", 3)
    same, other = "0" * 64, "f" * 64
    rows = [(5, same), (2, same), (9, same), (2, same), (None, same), (7, other), (None, "0f" * 32)]
    found = simhash.near_groups(spark.createDataFrame(rows, "doc_id long, fingerprint string")).collect()
    assert sorted((r.doc_id or -1, r.group_id or -1) for r in found) == [(-1, -1), (-1, 2), (2, 2), (2, 2), (5, 2), (7, 7), (9, 2)]
    assert simhash.near_groups(spark.createDataFrame([], "doc_id long, fingerprint string")).count() == 0
