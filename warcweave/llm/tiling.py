"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items that share runs of words are joined on those runs. Each pair is then
tiled: the longest run of words that both still have free is marked, again and again, until no run of
the least length is left. An item counts as leaked when the tiles cover enough of its words, in any order.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcweave.llm import bloom
from warcweave.llm.scratch import written
from warcweave.llm.words import NOT_ALPHANUMERIC, Words, blocks, distinct, shingles_of, words_of
from warcweave.session import ship_package

#: Scripts that don't part words by blanks.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
#: Punctuation, symbols and white space outside ASCII, and the zero-width space.
_SEPARATORS = "[" + "".join(x for x in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(x)[0] in "PSZ" or x in "\x85\u200b") + "]"


def leaked_items(docs: DataFrame, items: DataFrame, least_words: int = 5, least_coverage: float = 0.6, doc_id: str = "doc_id", item_id: str = "item_id") -> DataFrame:
    """Benchmark items found in documents: a row ``(doc_id, item_id, n_tiles, n_words, coverage)`` per pair.

    Words are runs of letters and digits in lower case, so changed case, punctuation and line breaks
    don't hide a passage. In scripts without blanks between words, such as Chinese, Japanese and Thai,
    each character is a word. ``n_words`` words of the item are covered by ``n_tiles`` common runs of at
    least ``least_words`` words; pairs below ``least_coverage`` of the item's words are left out. Null
    or empty texts and items shorter than ``least_words`` never match, and neither do rows without an
    id. Repeated rows of one id give one row for each item.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc"), F.col("text").alias("text")).where("doc is not null")
    items = items.select(F.col(item_id).alias("item"), F.col("text").alias("item_text")).where("item is not null").distinct()

    types = {name: dict(frame.dtypes)[name] for name, frame in (("doc", docs), ("item", items))}
    seeds = written(items.mapInArrow(_item_seeds(least_words), f"item {types['item']}, size int, place int, seed long"), "seeds")
    known = np.array(bloom.filter_words(seeds, F.col("seed")).first()[0], np.int64)
    hits = docs.mapInArrow(_shared_seeds(least_words, docs.sparkSession.sparkContext.broadcast(known)), f"doc {types['doc']}, seed long")

    covered = F.size(F.array_distinct(F.flatten(F.transform(F.collect_set("place"), lambda p: F.sequence(p, p + least_words - 1)))))
    pairs = hits.join(seeds, "seed").groupBy("doc", "item").agg(covered.alias("covered"), F.max("size").alias("size"))
    pairs = written(pairs.where(F.col("covered") >= F.col("size") * least_coverage).select("doc", "item"), "pairs")

    wanted = bloom.filter_words(pairs.select(F.xxhash64("doc").alias("key")), F.col("key")).scalar()
    texts = docs.where(bloom.may_contain(wanted, F.xxhash64("doc")))
    tiled = pairs.join(items, "item").join(texts, "doc").mapInArrow(_tiled(least_words), f"doc {types['doc']}, item {types['item']}, n_tiles int, n_words int, coverage double")
    tiled = tiled.where(F.col("coverage") >= least_coverage).groupBy("doc", "item").agg(F.max(F.struct("coverage", "n_words", "n_tiles")).alias("best"))
    return tiled.select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "best.n_tiles", "best.n_words", "best.coverage")


def _words(texts: pa.Array) -> Words:
    for pattern, parted in ((_SEPARATORS, " "), (_UNSPACED, r" \0 ")):
        if pc.any(pc.match_substring_regex(texts, pattern)).as_py():
            texts = pc.replace_substring_regex(texts, pattern, parted)
    return words_of(texts, NOT_ALPHANUMERIC, fold_case=True)


def _runs(words: Words, n: int) -> Words:
    """Rolling hashes of the runs of ``n`` words; shorter texts have none."""
    runs = shingles_of(words, n)
    long_enough = words.counts >= n
    return Words(runs.hashes[np.repeat(long_enough, runs.counts)], np.where(long_enough, runs.counts, 0))


def _item_seeds(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in blocks(batch.column("item_text")):
                words = _words(texts)
                runs = _runs(words, n)
                place = np.arange(len(runs.hashes)) - np.repeat(runs.starts, runs.counts)
                items = batch.column("item").slice(first, end - first).take(pa.array(runs.text_of))
                columns = [items, pa.array(words.counts[runs.text_of], pa.int32()), pa.array(place, pa.int32()), pa.array(runs.hashes.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["item", "size", "place", "seed"])

    return run


def _shared_seeds(n: int, known) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents' runs that the filter over the items' runs lets pass, once for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_set = known.value.view(np.uint64)
        for batch in batches:
            for first, end, texts in blocks(batch.column("text")):
                runs = _runs(_words(texts), n)
                bits = np.zeros(len(runs.hashes), np.uint64)
                for i in range(bloom.BITS_PER_KEY):
                    bits |= np.uint64(1) << ((runs.hashes >> np.uint64(6 * i)) & np.uint64(63))
                held = (words_set[(runs.hashes >> np.uint64(30)) & np.uint64(len(words_set) - 1)] & bits) == bits
                found = distinct(Words(runs.hashes[held], np.bincount(runs.text_of[held], minlength=end - first)))
                docs = batch.column("doc").slice(first, end - first).take(pa.array(found.text_of))
                yield pa.RecordBatch.from_arrays([docs, pa.array(found.hashes.view(np.int64))], ["doc", "seed"])

    return run


def _tiled(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in blocks(batch.column("text")):
                part = batch.slice(first, end - first)
                docs, items = _words(texts), _words(part.column("item_text"))
                tiles = [
                    tile_lengths(items.hashes[i : i + k], docs.hashes[d : d + m], n)
                    for i, k, d, m in zip(items.starts, items.counts, docs.starts, docs.counts, strict=True)
                ]
                covered = np.array([sum(x) for x in tiles], np.int64)
                columns = [part.column("doc"), part.column("item"), pa.array([len(x) for x in tiles], pa.int32()), pa.array(covered, pa.int32()), pa.array(covered / np.maximum(1, items.counts))]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "item", "n_tiles", "n_words", "coverage"])

    return run


def tile_lengths(item: np.ndarray, doc: np.ndarray, least: int) -> list[int]:
    """Lengths of the tiles of two word sequences, in the order in which they are marked.

    Places where runs of ``least`` words have equal rolling hashes are put on diagonals; neighbours on
    a diagonal make up a longer match. After a match is marked, the runs that touch it are gone.
    """
    runs = [_runs(Words(x, np.array([len(x)])), least).hashes for x in (item, doc)]
    order = np.argsort(runs[0], kind="stable")
    low, high = (np.searchsorted(runs[0][order], runs[1], side=side) for side in ("left", "right"))
    matches = high - low
    in_doc = np.repeat(np.arange(len(runs[1])), matches)
    in_item = order[np.repeat(low, matches) + np.arange(len(in_doc)) - np.repeat(np.cumsum(matches) - matches, matches)]
    by_diagonal = np.lexsort((in_item, in_doc - in_item))
    in_item, in_doc = in_item[by_diagonal], in_doc[by_diagonal]
    tiles: list[int] = []
    while len(in_item):
        new = np.ones(len(in_item), bool)
        new[1:] = (np.diff(in_item) != 1) | (np.diff(in_doc) != 1)
        heads = np.flatnonzero(new)
        lengths = np.diff(np.append(heads, len(in_item)))
        best = int(np.argmax(lengths))
        size = int(lengths[best]) + least - 1
        i, d = in_item[heads[best]], in_doc[heads[best]]
        tiles.append(size)
        free = ((in_item + least <= i) | (in_item >= i + size)) & ((in_doc + least <= d) | (in_doc >= d + size))
        in_item, in_doc = in_item[free], in_doc[free]
    return tiles


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that the documents contain, whole or in reordered pieces."""
    return leaked_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
