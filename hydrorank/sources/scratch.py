"""Materialising intermediate results in the cluster's shared checkpoint folder.

Writing a table and reading it back computes the plan once, cuts the lineage
(a lost executor re-reads files instead of replaying every earlier step) and
gives later stages exact sizes to plan with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from hydrorank.sources.tables import work_dir


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint folder and read it back."""
    path = work_dir(df.sparkSession, "scratch", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
