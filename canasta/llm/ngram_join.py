"""Near-duplicate documents: an exact Jaccard join on word n-grams by vertical partitioning.

All n-grams of the corpus have one global order, rarest first. The order is cut
into fragments, and so is each document's sorted n-gram set. The overlap of two
documents is the sum of the overlaps of their segments, each counted in a
fragment of its own.

Documents similar enough to link must share an n-gram among the first few of
both sets, and the place of the first shared one bounds their similarity. So
only short prefixes are compared to find candidates:

1. Documents with equal sets become one class; the smallest id stands for it.
2. Of the documents that share a prefix n-gram, the one with fewest rarer
   n-grams leads: it is closest to what the group has in common. Each document
   is compared with its best leader, and the links give first components.
3. Documents sharing a prefix n-gram but still in different components are
   compared pair by pair, if the bound allows a link. Pairs within a component
   need no look, so a group of copies costs about as many pairs as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canasta.llm.batches import bit_table, in_table, map_batches, mix64, remove_folder, shingle_hashes, summed_table, table_rows, text_slices, word_hashes
from canasta.llm.components import connected_components
from canasta.session import new_work_dir

# The n-gram frequency table has a slot for every few bytes of text, between these bounds: 4 bytes
# each while a task counts, 1 byte when sent to tasks. A fuller table only makes the order less sharp.
SLOT_BYTES = 32
FREQUENCY_BITS = (20, 24)
_BLOCKS = 64
# The order key of an n-gram: its frequency class above this bit, its hash below.
_CLASS_BIT = 58
# Bits of the maps that tell tasks which n-grams are shared and which documents are compared. A map
# that fills up lets needless rows through, which the joins drop.
SHARED_BITS = 26
WANTED_BITS = 24
# Parts of the hash space whose n-grams are counted for each set. Two sets share at most the smaller
# count of each part, which rules out most pairs before any set is sent to another.
SPREAD_PARTS = 128
# First frequency classes of the fragments of the global order.
FRAGMENT_CLASSES = (0, 6, 9, 12)


def near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link when 100 × shared n-grams >= ``min_percent`` × n-grams in
    either. ``component_id`` is the smallest id reachable by links, the document
    itself included. A text shorter than ``shingle_words`` counts as one n-gram.
    Empty or NULL texts link with nothing and are their own component. Repeated
    rows stay repeated; a row without id links with nothing and has a NULL
    component. An id should belong to one text. Other columns are ignored.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "ngram-join")
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    classes = spark.sparkContext.broadcast(_frequency_classes(docs, shingle_words))
    _prefixes(docs, shingle_words, min_percent, classes).write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")

    (
        sets.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "n_shingles", "prefix", "spread")).alias("first"))
        .select("set_id", "first.*")
        .write.parquet(f"{work}/classes")
    )
    representatives = spark.read.parquet(f"{work}/classes")
    repeated = representatives.select(F.explode("prefix").alias("gram")).groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    _shared_entries(representatives, spark.sparkContext.broadcast(bit_table(repeated.select("gram"), SHARED_BITS))).write.parquet(f"{work}/entries")
    entries = spark.read.parquet(f"{work}/entries")
    leaders = (
        entries.groupBy("gram")
        .agg(F.min(F.struct("pos", "n_shingles", "doc_id")).alias("lead"), F.count("*").alias("members"))
        .where("members > 1")
        .select("gram", "lead")
    )
    entries.join(leaders.hint("merge"), "gram").write.parquet(f"{work}/shared")
    shared = spark.read.parquet(f"{work}/shared")

    first_pairs = (
        shared.where(F.col("doc_id") != F.col("lead.doc_id"))
        .where(_may_link("n_shingles", "pos", "lead.n_shingles", "lead.pos", min_percent))
        .groupBy(F.col("doc_id").alias("a"))
        .agg(F.min(F.struct(F.col("pos") + F.col("lead.pos"), F.col("lead.doc_id").alias("b"))).alias("best"))
        .select("a", "best.b")
    )
    links = _links(docs, _possible(first_pairs, representatives, min_percent), shingle_words, min_percent, classes, f"{work}/first")
    found = connected_components(links)

    grouped = (
        shared.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .join(found.select(F.col("node").alias("lead_id"), F.col("component").alias("lead_component")),
              F.col("lead.doc_id") == F.col("lead_id"), "left")
        .select("gram", "doc_id", "n_shingles", "pos",
                F.coalesce("component", "doc_id").alias("component"),
                F.coalesce("lead_component", "lead.doc_id").alias("lead_component"))
    )
    grouped.write.parquet(f"{work}/grouped")
    grouped = spark.read.parquet(f"{work}/grouped")
    outside = grouped.where("component <> lead_component").alias("x")
    rest = (
        outside.join(grouped.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") != F.col("y.component"))
                     & _may_link("x.n_shingles", "x.pos", "y.n_shingles", "y.pos", min_percent))
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        .distinct()
    )
    more = _links(docs, _possible(rest, representatives, min_percent), shingle_words, min_percent, classes, f"{work}/rest")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    members = (
        representatives.select("set_id", F.col("doc_id").alias("node"))
        .join(components, "node", "left")
        .select("set_id", F.coalesce("component", "node").alias("component_id"))
    )
    return sets.join(members, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _may_link(n_x: str, pos_x: str, n_y: str, pos_y: str, min_percent: int) -> Column:
    """Whether two sets can be similar enough if the n-gram at these places is the first they share."""
    left, right = F.col(n_x) - F.col(pos_x), F.col(n_y) - F.col(pos_y)
    most = F.least(left, right)
    return 100 * most >= min_percent * (F.col(n_x) + F.col(n_y) - most)


def _possible(pairs: DataFrame, representatives: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) that can still be similar enough by how their n-grams spread over the hash space."""
    side = lambda name: representatives.select(
        F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("spread").alias(f"spread_{name}")
    ).hint("merge")
    most = F.aggregate(F.zip_with("spread_a", "spread_b", lambda a, b: F.least(a, b)), F.lit(0), lambda total, n: total + n)
    return (
        pairs.join(side("a"), "a").join(side("b"), "b").withColumn("most", most)
        .where(100 * F.col("most") >= min_percent * (F.col("n_a") + F.col("n_b") - F.col("most")))
        .select("a", "b")
    )


def _frequency_classes(docs: DataFrame, size: int) -> np.ndarray:
    """For each slot of the frequency table, the logarithm of its n-gram count in the whole corpus."""
    length = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = 1 << min(max((length // SLOT_BYTES).bit_length(), FREQUENCY_BITS[0]), FREQUENCY_BITS[1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(slots, dtype=np.uint32)
        for _, raw, offsets in text_slices(batches):
            grams, _, _ = shingle_hashes(*word_hashes(raw, offsets), size)
            np.add.at(table, (grams & np.uint64(slots - 1)).astype(np.int64), np.uint32(1))
        yield from table_rows(table, _BLOCKS)

    rows = map_batches(docs.select("text"), count, "block int, counts binary")
    return summed_table(rows, slots, _BLOCKS, lambda _, total: np.minimum(np.log2(np.maximum(total, 1)), 31))


def _ordered_sets(batches: Iterator[pa.RecordBatch], size: int, classes: np.ndarray) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and distinct n-grams as keys sorted in the global order."""
    for rows, raw, offsets in text_slices(batches):
        grams, begin, end = shingle_hashes(*word_hashes(raw, offsets), size)
        rank = classes[(grams & np.uint64(len(classes) - 1)).astype(np.int64)].astype(np.int64)
        keys = (rank << _CLASS_BIT) | (grams & np.uint64((1 << _CLASS_BIT) - 1)).astype(np.int64)
        for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), begin, end):
            yield doc_id, np.unique(keys[a:b])


def _prefixes(docs: DataFrame, size: int, min_percent: int, classes) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for doc_id, keys in _ordered_sets(batches, size, classes.value):
            n = len(keys)
            set_id = int(mix64(keys.astype(np.uint64)).sum(dtype=np.uint64).astype(np.int64)) if n else 0
            spread = np.bincount(keys & (SPREAD_PARTS - 1), minlength=SPREAD_PARTS)
            rows.append((doc_id, n, set_id, keys[: n - -(-min_percent * n // 100) + 1], spread))
            if len(rows) == 1000:
                yield _set_batch(rows)
                rows = []
        if rows:
            yield _set_batch(rows)

    return map_batches(docs, build, "doc_id long, n_shingles long, set_id long, prefix array<long>, spread array<int>")


def _shared_entries(representatives: DataFrame, shared) -> DataFrame:
    """(doc_id, n_shingles, pos, gram) for the prefix n-grams that other documents may have too."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, n, prefix = batch.columns
            size = prefix.value_lengths().to_numpy()
            gram = prefix.flatten().to_numpy()
            row = np.repeat(np.arange(len(size)), size)
            pos = np.arange(len(gram)) - np.repeat(np.cumsum(size) - size, size)
            keep = in_table(shared.value, gram)
            at = pa.array(row[keep])
            yield pa.RecordBatch.from_arrays(
                [doc_id.take(at), n.take(at), pa.array(pos[keep]), pa.array(gram[keep])], names=["doc_id", "n_shingles", "pos", "gram"]
            )

    rows = representatives.select("doc_id", "n_shingles", "prefix")
    return map_batches(rows, pick, "doc_id long, n_shingles long, pos long, gram long")


def _set_batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, n, sets, prefixes, spreads = zip(*rows)
    parts = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * SPREAD_PARTS, pa.int32()), pa.array(np.concatenate(spreads), pa.int32()))
    lists = pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *map(len, prefixes)]), pa.int32()), pa.array(np.concatenate(prefixes), pa.int64())
    )
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(n, pa.int64()), pa.array(sets, pa.int64()), lists, parts],
        names=["doc_id", "n_shingles", "set_id", "prefix", "spread"],
    )


def _in_pairs(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(in_table(wanted, batch.column("doc_id").to_numpy())))


def _links(docs: DataFrame, pairs: DataFrame, size: int, min_percent: int, classes, work: str) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar enough: overlaps are counted fragment by fragment and summed."""
    spark = docs.sparkSession
    pairs.write.parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")
    wanted = spark.sparkContext.broadcast(bit_table(pairs.select("a").union(pairs.select("b")), WANTED_BITS))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = [c << _CLASS_BIT for c in FRAGMENT_CLASSES[1:]]
        for doc_id, keys in _ordered_sets(_in_pairs(batches, wanted.value), size, classes.value):
            parts = np.split(keys, np.searchsorted(keys, bounds))
            full = [i for i, part in enumerate(parts) if len(part)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([doc_id] * len(full), pa.int64()),
                "n": pa.array([len(keys)] * len(full), pa.int64()),
                "fragment": pa.array(full, pa.int32()),
                "grams": pa.array([parts[i] for i in full], pa.list_(pa.int64())),
            })

    map_batches(docs.where("doc_id is not null"), cut, "doc_id long, n long, fragment int, grams array<long>").write.parquet(
        f"{work}/segments"
    )
    segments = spark.read.parquet(f"{work}/segments")
    side = lambda name: segments.select(
        F.col("doc_id").alias(name), "fragment", F.col("n").alias(f"n_{name}"), F.col("grams").alias(f"grams_{name}")
    )
    (
        pairs.join(side("a"), "a")
        .join(side("b"), ["b", "fragment"])
        .select("a", "b", "fragment", "n_a", "n_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("part"))
        .distinct()  # documents can be repeated
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.sum("part").alias("overlap"))
        .where(F.expr(f"100 * overlap >= {min_percent} * (n_a + n_b - overlap)"))
        .select("a", "b")
        .write.parquet(f"{work}/links")
    )
    remove_folder(docs, f"{work}/segments")
    return spark.read.parquet(f"{work}/links")
