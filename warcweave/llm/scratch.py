"""Intermediate tables, written once to the cluster's shared folder so that no later step repeats their work."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from warcweave.session import shared_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table below ``spark.checkpoint.dir``, read back.

    The table outlives lost executors and cuts the lineage. Like checkpoints, these tables belong to
    the run; clear the folder when no job uses it.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
