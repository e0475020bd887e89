"""Materializing an intermediate result in the shared folder.

A result that several later branches read (or that a range partitioner
samples before shuffling) would otherwise be recomputed from the source for
each of them.  A reliable checkpoint writes it once to the folder named by
``spark.checkpoint.dir`` and cuts the lineage, so a lost executor costs a
re-read, not a recomputation of the whole plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def cut_lineage(df: DataFrame) -> DataFrame:
    from touchline.plans.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
