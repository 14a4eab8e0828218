"""Blocked Bloom filter in Spark expressions: each key sets four bits of one 64-bit word.

The number of words follows the number of keys, up to 16 MB, so the filter can always be sent to every
task. Still more keys only raise the share of false positives, which an exact join afterwards removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warcweave.llm.scratch import written

BITS_PER_KEY = 4
_MOST_WORDS = 1 << 21


def key_bits(key: Column) -> Column:
    """The bits that a hashed key sets in its word."""
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(BITS_PER_KEY)]
    out = bits[0]
    for bit in bits[1:]:
        out = out.bitwiseOR(bit)
    return out


def word_of(key: Column, n_words: Column) -> Column:
    """Index of a hashed key's word; ``n_words`` is a power of two."""
    return F.shiftrightunsigned(key, 30).bitwiseAND(n_words - 1).cast("int")


def filter_words(keys: DataFrame, key: Column) -> DataFrame:
    """One row with the array ``words`` of the filter over the hashed long column ``key``; nulls set nothing.

    ``keys`` is read twice, first to count it, so it should be a written table. Each key gets 16 bits or more.
    """
    spark = keys.sparkSession
    n_words = min(_MOST_WORDS, max(1 << 10, 1 << (keys.count() // 4).bit_length()))
    none = spark.range(n_words).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("long").alias("bits"))
    given = keys.where(key.isNotNull()).select(word_of(key, F.lit(n_words)).alias("word"), key_bits(key).alias("bits"))
    merged = given.unionByName(none).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return merged.agg(F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("words"))


def may_contain(words: Column, key: Column) -> Column:
    """Whether the filter may hold the hashed key; false only for keys that it does not hold."""
    bits = key_bits(key)
    return F.coalesce(words[word_of(key, F.size(words))].bitwiseAND(bits) == bits, F.lit(False))


def without(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id isn't in ``ids``; rows with a null id stay.

    Only rows that the filter can't clear move to the join, so texts that stay are hardly shuffled.
    """
    ids = written(ids.select(F.col(id_col)).distinct(), "dropped")
    words = filter_words(ids, F.xxhash64(id_col)).scalar()
    possible = may_contain(words, F.xxhash64(id_col))
    return docs.where(~possible).unionByName(docs.where(possible).join(ids, id_col, "left_anti").select(docs.columns))
