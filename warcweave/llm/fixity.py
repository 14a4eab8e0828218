"""Fixity audit of archive replicas with Merkle trees over ordered offset ranges.

Records are hashed once. A leaf range's digest covers the hashes of the records that begin in it, and
every range above covers a fixed number of ranges below, up to one root per archive. Replicas with
equal roots are done; of the others, only ranges under differing ones are compared, down to records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warcweave.llm.scratch import written

RANGE_BYTES = 1 << 20
FANOUT = 64


def record_hashes(records: DataFrame, content: Column) -> DataFrame:
    """``(archive_path, record_offset, hash)`` of each record, one row for repeated records; null content counts as empty."""
    digest = F.sha2(F.coalesce(content, F.lit(b"")), 256)
    return records.select("archive_path", F.col("record_offset").cast("long").alias("record_offset"), digest.alias("hash")).where("archive_path is not null and record_offset is not null").distinct()


def hash_tree(hashes: DataFrame, levels: int) -> DataFrame:
    """``(level, archive_path, node, digest)`` of every range, level 0 being the leaves' ranges."""
    nodes = _combined(hashes.withColumn("node", _range_of(F.col("record_offset"))), "record_offset", "hash")
    tree = nodes.withColumn("level", F.lit(0))
    for level in range(1, levels):
        above = nodes.withColumnRenamed("node", "child").withColumn("node", F.floor(F.col("child") / FANOUT))
        nodes = _combined(above, "child", "digest")
        tree = tree.unionByName(nodes.withColumn("level", F.lit(level)))
    return tree


def _range_of(offset: Column) -> Column:
    return F.floor(offset / RANGE_BYTES)


def _combined(parts: DataFrame, order: str, digest: str) -> DataFrame:
    """One digest over the ordered parts of each node; a node has a bounded number of parts."""
    listed = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(order, digest))), lambda x: F.concat_ws(":", x[order], x[digest])), ",")
    return parts.groupBy("archive_path", "node").agg(F.sha2(listed, 256).alias("digest"))


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two sets of :func:`record_hashes` differ.

    A row has ``archive_path``, ``record_offset``, a ``status`` (``changed``, ``missing`` from the replica
    or ``added`` there), and both hashes. Equal replicas, empty ones too, give no rows. Offsets are the
    original's, and the replica's for added records. Records that only moved within their archive are no damage.
    """
    original, replica = written(original, "hashes"), written(replica, "hashes")
    last = original.unionByName(replica).agg(F.coalesce(F.max(_range_of(F.col("record_offset"))), F.lit(0))).first()[0]
    levels = 1
    while last:
        last //= FANOUT
        levels += 1
    left, right = (written(hash_tree(x, levels), "tree") for x in (original, replica))

    wrong = None
    for level in reversed(range(levels)):
        a, b = (x.where(F.col("level") == level).drop("level") for x in (left, right))
        if wrong is not None:
            a, b = (x.withColumn("above", F.floor(F.col("node") / FANOUT)).join(wrong, ["archive_path", "above"], "left_semi").drop("above") for x in (a, b))
        differing = a.join(b.withColumnRenamed("digest", "other"), ["archive_path", "node"], "full").where(~F.col("digest").eqNullSafe(F.col("other")))
        wrong = differing.select("archive_path", F.col("node").alias("above"))

    a, b = (written(x.withColumn("above", _range_of(F.col("record_offset"))).join(wrong, ["archive_path", "above"], "left_semi").drop("above"), "records") for x in (original, replica))
    return _unlike(a, b)


def _unlike(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records without a counterpart of the same content, which may have moved within its archive.

    A changed record is where it should be by the record in front of it, so a record that is lost or has another
    length, and moves all behind it, counts as one. Only places and hashes of an archive's records are sorted together.
    """
    same = ["archive_path", "record_offset", "hash"]
    copies = Window.partitionBy("archive_path", "hash").orderBy("record_offset")
    left, right = (x.join(y, same, "left_anti").withColumn("copy", F.row_number().over(copies)) for x, y in ((original, replica), (replica, original)))
    right = right.withColumnRenamed("record_offset", "replica_offset")
    matched = written(left.join(right, ["archive_path", "hash", "copy"], "full"), "matched")

    shift = F.when(F.col("replica_offset").isNotNull(), F.col("replica_offset") - F.col("record_offset"))
    in_place = original.join(replica, same, "left_semi").withColumn("shift", F.lit(0).cast("long"))
    known = matched.where("record_offset is not null").select(*same, shift.alias("shift")).unionByName(in_place)
    before = Window.partitionBy("archive_path").orderBy("record_offset", "hash").rowsBetween(Window.unboundedPreceding, -1)
    expected = F.col("record_offset") + F.coalesce(F.last("shift", ignorenulls=True).over(before), F.lit(0))
    gone = known.withColumn("replica_offset", expected).where("shift is null").drop("shift")
    new = matched.where("record_offset is null").select("archive_path", "replica_offset", F.col("hash").alias("replica_hash"))
    both = gone.join(new, ["archive_path", "replica_offset"], "full")
    status = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("hash").isNull(), "added").otherwise("changed")
    return both.select("archive_path", F.coalesce("record_offset", "replica_offset").alias("record_offset"), status.alias("status"), "hash", "replica_hash")
