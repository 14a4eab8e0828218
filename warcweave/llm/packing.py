"""Documents packed into token sequences of a fixed length by bounded-space best fit.

Each task takes its pieces one by one and keeps a fixed number of sequences open. A bitset of their
free space finds the fullest one that still has room; when too many are open, the fullest is closed.
"""

from __future__ import annotations

import os
import re
import zlib
from base64 import b64decode
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcweave.llm.scratch import written
from warcweave.session import ship_package

#: The vocabulary's own pattern for the pieces of text that are encoded on their own.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single blank in front of a word always begins a new piece, so a text can be cut there.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_CUT_CHARS = 1 << 20


class _Tokenizer:
    """Token ids of whole texts as the vocabulary's JSON tokenizer gives them, but from its rank file, which is faster."""

    def __init__(self, folder: str):
        import tiktoken

        self.folder = folder
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks = tiktoken.Encoding("byte_bpe_50k", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})

    @cached_property
    def texts(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a text, which is encoded in parts if it is very long."""
        parts, at = [], 0
        while at < len(text):
            cut = _CUT.search(text, at + _CUT_CHARS) if len(text) > at + _CUT_CHARS else None
            end = cut.start() if cut else len(text)
            parts.append(np.array(self._ids(text[at:end]), "<u4").tobytes())
            at = end
        return b"".join(parts)

    def _ids(self, text: str) -> list[int]:
        try:
            return self.ranks.encode(text, allowed_special="all") if "<|" in text else self.ranks.encode_ordinary(text)
        except ValueError:  # the pattern gives up on very long runs of white space
            return self.texts.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def _tokenizer(folder: str) -> _Tokenizer:
    return _Tokenizer(folder)


def _pieces(texts: pa.Array, tokenizer_dir: str, length: int) -> Iterator[tuple[int, int, int, bytes]]:
    """``(row, piece, start, ids)`` of every piece of the texts in a column."""
    tokenizer = _tokenizer(tokenizer_dir)
    for row, text in enumerate(texts):
        ids = tokenizer.encode(text.as_py() or "") + bytes(4)
        total = len(ids) // 4
        cuts = [0, *range((total - 1) % length + 1, total + 1, length)]
        for piece, (a, b) in enumerate(pairwise(cuts)):
            yield row, piece, a, ids[4 * a : 4 * b]


def token_pieces(docs: DataFrame, tokenizer_dir: str, length: int = 2048, id_col: str = "doc_id") -> DataFrame:
    """Pieces of at most ``length`` tokens: ``(doc_id, piece, start, length, ids_crc32)``.

    A document's tokens end with id 0. Longer documents are cut into whole pieces, the first of which
    takes what is left over. Null and empty texts have the one token 0; repeated rows are kept.
    """
    ship_package(docs.sparkSession)
    id_type = dict(docs.dtypes)[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _piece_rows(batch.column("id"), [(row, piece, start, len(ids) // 4, zlib.crc32(ids)) for row, piece, start, ids in _pieces(batch.column("text"), tokenizer_dir, length)])

    source = docs.select(F.col(id_col).alias("id"), F.col("text").alias("text"))
    return source.mapInArrow(run, f"id {id_type}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_col)


def _piece_rows(ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    row, piece, *others = zip(*rows, strict=True) if rows else ((),) * 5
    columns = [ids.take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in others)]
    return pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32"])


class OpenBins:
    """Sequences with room left, found by a bitset with a bit for each free space that some of them have."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0
        self.n_open = self.n_bins = 0
        self.closed: list[int] = []

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of this length, and the piece's offset in it."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.capacity, self.n_bins
            self.n_bins += 1
        left = space - length
        if not left:
            self.closed.append(number)
        else:
            self.by_space[left].append(number)
            self.spaces |= 1 << left
            self.n_open += 1
            if self.n_open > self.most_open:
                self.closed.append(self._take((self.spaces & -self.spaces).bit_length() - 1))
        return number, self.capacity - space

    def _take(self, space: int) -> int:
        bins = self.by_space[space]
        number = bins.pop()
        if not bins:
            self.spaces &= ~(1 << space)
        self.n_open -= 1
        return number


def packed(pieces: DataFrame, length: int = 2048, open_bins: int = 4096, pieces_a_task: int = 1_000_000, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of their place in sequences of ``length`` tokens.

    A task packs about
    ``pieces_a_task`` pieces in an order drawn by hash, so a repeated task gives the same sequences.
    """
    ship_package(pieces.sparkSession)
    tasks = max(1, round(pieces.count() / pieces_a_task))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(length, open_bins)
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            places = [bins.place(n) for n in batch.column("length").to_pylist()]
            numbers, offsets = zip(*places, strict=True) if places else ((), ())
            columns = [*batch.columns, pa.array([base + x for x in numbers], pa.int64()), pa.array(offsets, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    columns = [F.col(f"`{name}`") for name in pieces.columns]
    dealt = pieces.repartition(tasks, F.xxhash64(id_col, "piece")).sortWithinPartitions(F.xxhash64(id_col, "piece"), *columns)
    return dealt.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, tokenizer_dir: str, length: int = 2048, open_bins: int = 1024, id_col: str = "doc_id") -> DataFrame:
    """The sequences themselves: ``(sequence_id, n_tokens, doc_ids, ids)``, without a shuffle.

    Each task tokenizes and packs its own documents and hands a sequence on as soon as it is closed, so it
    holds at most ``open_bins`` of them. ``ids`` are little-endian 32-bit token ids and ``doc_ids`` the
    documents of their pieces, both in order of place. Null and empty texts have the one token 0.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(length, open_bins)
        base = TaskContext.get().partitionId() << 40
        contents: dict[int, list[tuple]] = {}

        def rows(numbers: list[int], id_type: pa.DataType) -> pa.RecordBatch:
            parts = [contents.pop(x) for x in numbers]
            ids = [b"".join(ids for _, ids in x) for x in parts]
            columns = [pa.array([base + x for x in numbers], pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int32()), pa.array([[doc for doc, _ in x] for x in parts], pa.list_(id_type)), pa.array(ids, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["sequence_id", "n_tokens", "doc_ids", "ids"])

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field("id").type
            docs_here = batch.column("id").to_pylist()
            for row, _, _, ids in _pieces(batch.column("text"), tokenizer_dir, length):
                contents.setdefault(bins.place(len(ids) // 4)[0], []).append((docs_here[row], ids))
                if len(bins.closed) >= 256:
                    yield rows(bins.closed, id_type)
                    bins.closed = []
        yield rows(list(contents), id_type)

    source = docs.select(F.col(id_col).alias("id"), F.col("text").alias("text"))
    return source.mapInArrow(run, f"sequence_id long, n_tokens int, doc_ids array<{dict(docs.dtypes)[id_col]}>, ids binary")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens; the tokenizer folder is ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return packed(written(token_pieces(docs, os.environ["TOKENIZER_DIR"]), "pieces"))
