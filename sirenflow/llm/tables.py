"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ..session import new_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared folder and read it back.

    Later steps then neither repeat the work nor depend on executors that may be
    lost. The table stays until the folder is cleared.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schema_with(df: DataFrame, **types: str) -> StructType:
    """The schema of ``df`` with further columns, given as name=type."""
    return StructType([*df.schema.fields, *StructType.fromDDL(", ".join(f"{n} {t}" for n, t in types.items())).fields])
