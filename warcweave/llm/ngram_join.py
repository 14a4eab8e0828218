"""Near-duplicate documents: an exact join on the Jaccard similarity of their word n-gram sets.

Documents with equal sets are one text. Every text's n-grams are put into one global order, rarest
first, and two texts can only be similar if the short prefixes of their ordered sets share an n-gram
at early enough places. A prefix n-gram's texts are first compared with one hub each, which settles
groups of near copies with as many pairs as texts. What is still apart is compared in pairs.
Length, place and overlap filters drop pairs before any text moves, and each pair is verified once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warcweave.llm import bloom
from warcweave.llm.components import connected_components
from warcweave.llm.scratch import written
from warcweave.llm.words import Words, blocks, distinct, mixed, shingles_of, words_of
from warcweave.session import ship_package

#: Counters for n-gram frequencies. They only decide the order of n-grams, which any values keep right.
COUNTERS = 1 << 20
_COUNTERS_A_ROW = 1 << 16
#: Hash ranges whose n-gram counts bound the overlap of two sets.
_RANGES = 64


def similar_texts(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Members and links of near-duplicate groups at a Jaccard similarity of ``percent`` or more.

    Members has a row for each row of ``docs``: the id, ``n_shingles`` (size of its set of ``n``-word
    runs; a shorter text has its whole sequence as one), ``text_id`` (smallest id with the same set) and
    ``component_id`` (smallest id that links reach). Null and empty texts have no set and stand alone;
    rows that repeat an id with the same text are repeated. Rows without an id get a null component if
    no document with an id has their text. Links has the verified pairs ``(a, b)`` of text ids that
    connect the groups. Ids are long values.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    seen = written(docs.mapInArrow(_signatures(n), "id long, size int, set_a long, set_b long, part int, counts binary"), "sets")
    members = seen.where("part is null").select("id", "size", "set_a", "set_b")
    texts = written(members.where("size > 0").groupBy("size", "set_a", "set_b").agg(F.min("id").alias("text_id")), "texts")

    order = docs.sparkSession.sparkContext.broadcast(_frequencies(seen))
    prefixes = docs.mapInArrow(_prefixes(n, percent, order), "id long, size int, profile array<int>, prefix array<long>")
    prefixes = written(prefixes.join(texts.select(F.col("text_id").alias("id")), "id", "left_semi"), "prefixes")
    places = prefixes.select("id", "size", F.posexplode("prefix").alias("place", "gram"))
    repeated = written(places.groupBy("gram").count().where("count > 1").select("gram"), "repeated")
    places = places.where(bloom.may_contain(bloom.filter_words(repeated, F.col("gram")).scalar(), F.col("gram")))
    hubs = places.groupBy("gram").agg(F.min(F.struct("place", "size", "id")).alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = written(places.join(hubs, "gram"), "shared")

    near_hub = shared.where(_may_be_similar(percent, F.col("size"), F.col("place"), F.col("hub.size"), F.col("hub.place")))
    first = written(near_hub.where("id <> hub.id").select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct(), "pairs")
    links = written(_verified(first, docs, prefixes, n, percent), "links")
    found = written(connected_components(links), "components")

    second = _apart(shared, found, percent).join(first, ["a", "b"], "left_anti")
    more = written(_verified(written(second, "pairs"), docs, prefixes, n, percent), "links")
    stars = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    components = connected_components(stars.unionByName(more)).withColumnRenamed("node", "text_id")

    members = members.join(texts, ["size", "set_a", "set_b"], "left").join(components, "text_id", "left")
    members = members.select(
        F.col("id").alias(id_col),
        F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("text_id", "id").alias("text_id"),
        F.coalesce("component", "text_id", "id").alias("component_id"),
    )
    return members, links.unionByName(more)


def _may_be_similar(percent: int, size_a: Column, place_a: Column, size_b: Column, place_b: Column) -> Column:
    """Length and place filters for two sets whose first common n-gram is at the given places."""
    overlap = F.least(size_a - place_a, size_b - place_b)
    return (F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent) & (overlap * (100 + percent) >= (size_a + size_b) * percent)


def _apart(shared: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a prefix n-gram, pass the filters and aren't in one component yet."""
    rows = shared.drop("hub").join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed_groups = rows.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    rows = written(rows.join(mixed_groups.select("gram"), "gram", "left_semi"), "apart")
    a, b = rows.alias("a"), rows.alias("b")
    similar = _may_be_similar(percent, F.col("a.size"), F.col("a.place"), F.col("b.size"), F.col("b.place"))
    on = (F.col("a.gram") == F.col("b.gram")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.component") != F.col("b.component")) & similar
    return a.join(b, on).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def _verified(pairs: DataFrame, docs: DataFrame, prefixes: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets are similar enough."""
    profile = prefixes.select("id", "size", "profile")
    for side in "ab":
        pairs = pairs.join(profile.select(F.col("id").alias(side), F.col("size").alias(f"size_{side}"), F.col("profile").alias(f"profile_{side}")), side)
    most = F.aggregate(F.zip_with("profile_a", "profile_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    pairs = written(pairs.where(most * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent).select("a", "b"), "candidates")

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(F.xxhash64("id").alias("key"))
    needed = bloom.filter_words(ids, F.col("key")).scalar()
    texts = docs.where(bloom.may_contain(needed, F.xxhash64("id")))
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_similar(n, percent), "a long, b long").distinct()


def _sets(texts: pa.Array, n: int) -> Words:
    return distinct(shingles_of(words_of(texts), n))


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each text's values, modulo 2^64."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]


def _signatures(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each text with its set's size and digest; then the task's n-gram frequencies, in parts."""
    names = ["id", "size", "set_a", "set_b", "part", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for first, end, texts in blocks(batch.column("text")):
                sets = _sets(texts, n)
                frequencies += np.bincount(sets.hashes & np.uint64(COUNTERS - 1), minlength=COUNTERS).astype(np.uint32)
                digests = [_sums(mixed(sets.hashes ^ np.uint64(seed)), sets.counts).view(np.int64) for seed in (0x5BD1E995, 0xC2B2AE35)]
                rows = end - first
                columns = [batch.column("id").slice(first, rows), pa.array(sets.counts, pa.int32()), *map(pa.array, digests), pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names)
        parts = np.flatnonzero(frequencies.reshape(-1, _COUNTERS_A_ROW).any(axis=1))
        counts = [frequencies[p * _COUNTERS_A_ROW : (p + 1) * _COUNTERS_A_ROW].tobytes() for p in parts]
        k = len(parts)
        empty = [pa.nulls(k, t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.int64())]
        yield pa.RecordBatch.from_arrays([*empty, pa.array(parts, pa.int32()), pa.array(counts, pa.binary())], names)

    return run


def _frequencies(seen: DataFrame) -> np.ndarray:
    """Sum of all tasks' frequencies: a fixed number of counters, whatever the number of n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())], ["part", "counts"])

    parts = COUNTERS // _COUNTERS_A_ROW
    rows = seen.where("part is not null").select("part", "counts").repartition(parts, "part").mapInArrow(run, "part int, counts binary").collect()
    out = np.zeros(COUNTERS, np.uint64)
    for part, counts in rows:
        out[part * _COUNTERS_A_ROW : (part + 1) * _COUNTERS_A_ROW] = np.frombuffer(counts, np.int64)
    return out


def _prefixes(n: int, percent: int, order) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text's rarest n-grams, as many as a similar text can't all miss, and its counts by hash range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = order.value
        for batch in batches:
            for first, end, texts in blocks(batch.column("text")):
                sets = _sets(texts, n)
                rows = end - first
                text_of = sets.text_of
                profile = np.bincount(text_of * _RANGES + (sets.hashes >> np.uint64(58)).astype(np.int64), minlength=rows * _RANGES)
                rank = np.lexsort((frequencies[sets.hashes & np.uint64(COUNTERS - 1)], text_of))
                lengths = np.where(sets.counts > 0, sets.counts + (-sets.counts * percent) // 100 + 1, 0)
                places = np.arange(len(rank)) - np.repeat(sets.starts, sets.counts)
                kept = sets.hashes[rank][places < np.repeat(lengths, sets.counts)].view(np.int64)
                bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                columns = [
                    batch.column("id").slice(first, rows),
                    pa.array(sets.counts, pa.int32()),
                    pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * _RANGES), pa.array(profile, pa.int32())),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(kept)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "size", "profile", "prefix"])

    return run


def _similar(n: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in blocks(batch.column("text_a"), 1 << 20):
                a, b = _sets(texts, n), _sets(batch.column("text_b").slice(first, end - first), n)
                row_of = np.concatenate([a.text_of, b.text_of])
                hashes = np.concatenate([a.hashes, b.hashes])
                order = np.lexsort((hashes, row_of))
                hashes, row_of = hashes[order], row_of[order]
                both = (hashes[1:] == hashes[:-1]) & (row_of[1:] == row_of[:-1])
                common = np.bincount(row_of[1:][both], minlength=end - first)
                similar = pa.array(common * 100 >= (a.counts + b.counts - common) * percent)
                yield batch.slice(first, end - first).select(["a", "b"]).filter(similar)

    return run


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word runs at 85 percent similarity."""
    members, _ = similar_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), n=4, percent=85)
    return members.select("doc_id", "n_shingles", "component_id", "text_id")
