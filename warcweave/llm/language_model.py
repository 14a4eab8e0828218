"""Log probability of whole texts under a word model with deleted interpolation.

Bigram, unigram and uniform estimates are mixed with weights that depend on how often the context was
seen. Expectation-maximisation learns the weights on held-out documents whose own counts are deleted.

Counts of all distinct words and word pairs are far too many to send to every task. So documents are
put into blocks; each block asks once for each of its distinct words and pairs, the questions are
grouped by hash range, where they are counted, and the answers return to the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warcweave.llm.scratch import written
from warcweave.llm.words import Words, blocks, mixed, words_of
from warcweave.session import ship_package

_END = np.uint64(0x8F1BBCDC5A827999)
#: Bytes of a hash that are sent; the range it is sent to tells its first bits.
_KEY_BYTES = 5
#: One in so many documents is used to learn the weights.
_HELD_OUT = 16
#: Probabilities are counted in tenths of a power of ten, contexts by the power of two of their count.
_STEPS, _CONTEXTS = 160, 40


def _with_ends(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words and its end, the token before each (an end before the first), and their text."""
    counts = words.counts + 1
    text_of = np.repeat(np.arange(len(counts)), counts)
    tokens = np.full(int(counts.sum()), _END)
    last = np.cumsum(counts) - 1
    inner = np.ones(len(tokens), bool)
    inner[last] = False
    tokens[inner] = words.hashes
    return tokens, np.concatenate([[_END], tokens[:-1]]).astype(np.uint64), text_of


def _keys(tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return mixed(tokens), mixed(tokens * np.uint64(0x9E3779B97F4A7C15) ^ mixed(before + np.uint64(1)))


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _blocks(block_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents in compressed blocks; held-out documents, drawn by hash, have blocks of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: dict[bool, list[pa.Table]] = {True: [], False: []}

        def row(held: bool) -> pa.RecordBatch:
            nonlocal number
            number += 1
            data = _packed(pa.concat_tables(waiting[held]))
            waiting[held] = []
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([held]), pa.array([data], pa.binary())], ["block", "held", "docs"])

        for batch in batches:
            for first, end, texts in blocks(batch.column("text"), block_bytes // 8):
                part = pa.table([batch.column("id").slice(first, end - first), batch.column("trains").slice(first, end - first), texts], ["id", "trains", "text"])
                drawn = batch.column("drawn").slice(first, end - first)
                for held in (True, False):
                    rows = part.filter(pc.equal(drawn, held)).combine_chunks()
                    if rows.num_rows:
                        waiting[held].append(rows)
                    if sum(x.nbytes for x in waiting[held]) >= block_bytes:
                        yield row(held)
        for held in (True, False):
            if waiting[held]:
                yield row(held)

    return run


class _Block:
    """A block's documents with the sorted distinct keys of their words and word pairs."""

    def __init__(self, data: bytes):
        self.docs = pa.ipc.open_stream(data).read_all().combine_chunks()
        parts = [words_of(texts) for _, _, texts in blocks(self.docs.column("text"))]
        words = Words(*(np.concatenate([getattr(x, name) for x in parts]) for name in ("hashes", "counts")))
        tokens, before, self.text_of = _with_ends(words)
        self.trains = self.docs.column("trains").to_numpy()[self.text_of]
        self.hashes = _keys(tokens, before)
        self.first = np.append(True, self.text_of[1:] != self.text_of[:-1])
        self.unique, self.place = zip(*(np.unique(x, return_inverse=True) for x in self.hashes), strict=True)

    def before(self, counts: np.ndarray, ends: int) -> np.ndarray:
        """How often each token's context was seen, from its tokens' counts."""
        return np.where(self.first, ends, np.concatenate([[0], counts[:-1]]))


def _questions(range_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch.column("block").to_pylist(), batch.column("docs"), strict=True):
                block = _Block(data.as_buffer())
                for kind in (0, 1):
                    keys = block.unique[kind]
                    seen = np.bincount(block.place[kind][block.trains], minlength=len(keys)).astype(np.uint32)
                    bounds = np.searchsorted(keys >> np.uint64(64 - range_bits), np.arange((1 << range_bits) + 1, dtype=np.uint64))
                    raw = keys.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
                    spans = [(r, a, b) for r, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if a < b]
                    columns = [[kind] * len(spans), [r for r, _, _ in spans], [number] * len(spans), [raw[a:b].tobytes() for _, a, b in spans], [seen[a:b].tobytes() for _, a, b in spans]]
                    types = (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["kind", "part", "block", "keys", "seen"])

    return run


def _answers(table: pa.Table) -> pa.Table:
    """Total counts of one hash range's keys, for each block in the order in which it asked."""
    raw = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint8).reshape(-1, _KEY_BYTES)
    keys = np.zeros((len(raw), 8), np.uint8)
    keys[:, :_KEY_BYTES] = raw
    seen = np.frombuffer(b"".join(table.column("seen").to_pylist()), np.uint32)
    unique, place = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
    totals = np.bincount(place, seen, len(unique))
    answers = totals[place].astype(np.uint32)
    ends = np.cumsum([len(x.as_buffer()) // 4 for x in table.column("seen")])
    rows = table.num_rows
    once = [0] * (rows - 1)
    columns = [
        *(table.column(x) for x in ("kind", "part", "block")),
        pa.array([x.tobytes() for x in np.split(answers, ends[:-1])], pa.binary()),
        pa.array([int(totals.sum()), *once], pa.int64()),
        pa.array([int(np.count_nonzero(totals)), *once], pa.int64()),
    ]
    return pa.table(columns, ["kind", "part", "block", "counts", "tokens", "known"])


def _counted(docs: pa.Table, answers: pa.Table) -> tuple[_Block, np.ndarray, np.ndarray]:
    """A block with the training counts of each token and of each pair it ends."""
    block = _Block(docs.column("docs")[0].as_buffer())
    order = sorted(zip(*(answers.column(x).to_pylist() for x in ("kind", "part", "counts")), strict=True), key=lambda x: x[:2])
    counts = [np.frombuffer(b"".join(c for k, _, c in order if k == kind), np.uint32).astype(np.int64) for kind in (0, 1)]
    return block, counts[0][block.place[0]], counts[1][block.place[1]]


def _own(text_of: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How often each key is in its own text."""
    both = mixed(keys + text_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, place, counts = np.unique(both, return_inverse=True, return_counts=True)
    return counts[place]


def _context(counts: np.ndarray) -> np.ndarray:
    return np.minimum(_CONTEXTS - 1, np.ceil(np.log2(counts + 1)).astype(int))


def _held_out_counts(n_tokens: int, n_texts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """How often tokens of training texts, each text left out of the counts in turn, have which context frequency, pair estimate and word estimate."""

    def step(p: np.ndarray) -> np.ndarray:
        return np.where(p > 0, np.minimum(_STEPS - 2, np.round(-10 * np.log10(np.maximum(p, 1e-300)))), _STEPS - 1).astype(int)

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return pa.table({"cell": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        block, words, pairs = _counted(docs, answers)
        own_words, own_pairs = (_own(block.text_of, x) for x in block.hashes)
        left = np.maximum(0, words - own_words)
        before = block.before(left, max(1, n_texts - 1))
        cells = (_context(before) * _STEPS + step(np.maximum(0, pairs - own_pairs) / np.maximum(1, before))) * _STEPS + step(left / max(1, n_tokens))
        cells, n = np.unique(cells[block.trains], return_counts=True)
        return pa.table({"cell": pa.array(cells, pa.int64()), "n": pa.array(n, pa.int64())})

    return run


def mixture_weights(cells: np.ndarray, n: np.ndarray, known: int, rounds: int = 50) -> np.ndarray:
    """Weights of the pair, word and uniform estimates for each context frequency, a row each."""
    steps = np.append(10 ** (-np.arange(_STEPS - 1) / 10), 0)
    context, pair, word = cells // _STEPS**2, cells // _STEPS % _STEPS, cells % _STEPS
    estimates = np.stack([steps[pair], steps[word], np.full(len(cells), 1 / (known + 1))], axis=1)
    weights = np.full((_CONTEXTS, 3), 1 / 3)
    for _ in range(rounds):
        shares = weights[context] * estimates
        shares *= (n / shares.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(context, shares[:, k], _CONTEXTS) for k in range(3)], axis=1) + 1e-3
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def scored_texts(docs: DataFrame, trains: Column, id_col: str = "doc_id", block_bytes: int = 8 << 20) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    The model learns from the rows where ``trains`` is true. Tokens are the words, A-Z lower-cased, and
    the text's end; ``n_known`` of them are in the training texts, which have ``train_tokens`` tokens.
    ``base_score`` is the text's log10 probability under smoothed word counts alone, ``score`` under the
    mixed model. A null or empty text has just its end; repeated rows are scored and counted each.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(trains, F.lit(False)).alias("trains"), F.col("text").alias("text"))
    source = source.withColumn("drawn", F.pmod(F.xxhash64("id"), F.lit(_HELD_OUT)) == 0)
    parts = written(source.mapInArrow(_blocks(block_bytes), "block long, held boolean, docs binary"), "blocks")
    range_bits = max(3, min(14, parts.count().bit_length()))
    questions = parts.mapInArrow(_questions(range_bits), "kind int, part int, block long, keys binary, seen binary")
    answers = written(questions.groupBy("kind", "part").applyInArrow(_answers, "kind int, part int, block long, counts binary, tokens long, known long"), "answers")
    n_tokens, known = answers.where("kind = 0").agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0))).first()
    n_texts = docs.where(trains).count()

    held = parts.where("held").select("block", "docs")
    replies = answers.select("block", "kind", "part", "counts")
    asked = replies.join(held.select("block"), "block", "left_semi")
    found = held.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(_held_out_counts(n_tokens, n_texts), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    weights = mixture_weights(*(np.array([row[k] for row in found], np.int64) for k in (0, 1)), known)

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        block, words, pairs = _counted(docs, answers)
        before = block.before(words, n_texts)
        mix = weights[_context(before)]
        p = mix[:, 0] * pairs / np.maximum(1, before) + mix[:, 1] * words / max(1, n_tokens) + mix[:, 2] / (known + 1)
        base = np.log10((words + 0.5) / (n_tokens + 0.5 * (known + 1)))
        rows = block.docs.num_rows
        sums = [np.bincount(block.text_of, x, rows) for x in (np.ones(len(words)), words > 0, np.full(len(words), 0), base, np.log10(p))]
        columns = [pa.array(x.astype(np.int64)) for x in (sums[0], sums[1], sums[2] + n_tokens)] + [pa.array(x) for x in sums[3:]]
        return pa.table([block.docs.column("id"), *columns], ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = f"id {dict(source.dtypes)['id']}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return parts.select("block", "docs").groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(run, schema).withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = scored_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
