"""Intermediate results: written tables that cut lineage, and joins of small findings to large texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hotgrid.session import checkpoint_root, new_folder

BROADCAST_BYTES = 64 << 20  # findings are joined to texts by broadcast up to this size in memory, by a shuffle beyond


def written(df: DataFrame) -> DataFrame:
    """The same rows, read back from a new Parquet folder under the shared checkpoint folder."""
    path = new_folder(f"{checkpoint_root(df.sparkSession)}/hotgrid/llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def memory_bytes(found: DataFrame) -> int:
    """Size of a table of numbers and lists of numbers in memory, rather too large than too small."""
    lists = [F.coalesce(F.greatest(F.size(f.name), F.lit(0)), F.lit(0)) * 8 for f in found.schema if isinstance(f.dataType, ArrayType)]
    return found.agg(F.sum(sum(lists, F.lit(48 + 16 * len(found.columns))).cast("bigint"))).first()[0] or 0


def join_small(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Joins per-document findings to the texts by ``doc_id``, without moving the texts if the findings are small."""
    found = written(found)
    return docs.join(F.broadcast(found) if memory_bytes(found) <= BROADCAST_BYTES else found, "doc_id", how)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
