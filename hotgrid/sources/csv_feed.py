"""Delivered CSV files as one table with gapless record numbers, however large each file is.

A quoted field may hold line breaks, so where a record begins depends on all
quotes before it. Files are still read in many pieces: each piece is numbered for
both cases, a beginning inside and outside quotes, and the number of quotes in
the pieces before it tells which case holds.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.session import run_dir

# Columns of a delivered incident feed.
FEED_COLUMNS = (
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name", "rpt_dist_no", "crm_cd", "crm_cd_desc", "mocodes",
    "vict_age", "vict_sex", "premis_cd", "premis_desc", "weapon_desc", "status", "location", "cross_street", "lat", "lon",
)
PIECE = ("file", "start")


def snake(name: str) -> str:
    """``Crm Cd Desc`` becomes ``crm_cd_desc``."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip("﻿ \t\r\n").lower()).strip("_")


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each line's quotes and its running numbers within its piece; a task reads the lines of a piece in order."""
    piece, quotes_before, begun = None, 0, {"outside": 0, "inside": 0}
    for batch in batches:
        rows = batch.to_struct_array()
        keys = pc.run_end_encode(pc.binary_join_element_wise(batch["file"], pc.cast(batch["start"], pa.string()), "\n"))
        first = 0
        for key, end in zip(keys.values.to_pylist(), keys.run_ends.to_pylist()):
            if key != piece:
                piece, quotes_before, begun = key, 0, {"outside": 0, "inside": 0}
            part = pa.RecordBatch.from_struct_array(rows.slice(first, end - first))
            first = end
            quotes = pc.count_substring(part["line"], '"').to_numpy(zero_copy_only=False).astype(np.int64)
            filled = ~pc.is_in(part["line"], pa.array(["", "\r"], part["line"].type)).to_numpy(zero_copy_only=False)
            so_far = quotes_before + np.cumsum(quotes)
            odd_before = (so_far - quotes) % 2 == 1
            numbers = {"outside": begun["outside"] + np.cumsum(filled & ~odd_before), "inside": begun["inside"] + np.cumsum(filled & odd_before)}
            quotes_before, begun = int(so_far[-1]), {name: int(n[-1]) for name, n in numbers.items()}
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, (quotes, odd_before, numbers["outside"], numbers["inside"]))],
                                             [*part.schema.names, "quotes", "odd_before", "outside", "inside"])


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file, the start of the piece that it was read in, its place there and its numbers in the piece.

    The lines are written once, so that a repeated task finds the same pieces again.
    """
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
             .mapInArrow(_number_lines, "file string, start bigint, place bigint, line string, quotes bigint, odd_before boolean, outside bigint, inside bigint"))
    folder = run_dir(spark, path, "csv_lines")
    lines.write.parquet(folder)
    return spark.read.schema(lines.schema).parquet(folder)


def _numbered_pieces(lines: DataFrame) -> DataFrame:
    """For every piece: whether it begins inside quotes, and how many records begin before it, in its file and in earlier ones."""
    pieces = lines.groupBy(*PIECE).agg(F.sum("quotes").alias("quotes"), F.max("outside").alias("outside"), F.max("inside").alias("inside"),
                                       F.min_by("line", F.when(~F.col("line").isin("", "\r"), F.col("place"))).alias("header"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)  # one row per piece
    begun = (pieces.withColumn("quoted", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
             .withColumn("records", F.when(F.col("quoted"), F.col("inside")).otherwise(F.col("outside")))
             .withColumn("before", F.coalesce(F.sum("records").over(earlier), F.lit(0))))
    files = begun.groupBy("file").agg(F.greatest(F.sum("records") - 1, F.lit(0)).alias("records"), F.min_by("header", "start").alias("header"))
    in_order = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("file", "header", F.coalesce(F.sum("records").over(in_order), F.lit(0)).alias("offset"))
    return begun.select(*PIECE, "quoted", "before").join(files, "file")


def _names(header: str) -> list[str]:
    return [snake(name) for name in next(csv.reader([header]))]


def _fields(record: Column, header: str, columns: Sequence[str]) -> Column:
    """The wanted fields of a record under this header line, in a list of one, so that the record is parsed once and not for every field."""
    names = _names(header)
    missing = sorted(set(columns) - set(names))
    if missing:
        raise ValueError(f"the CSV header lacks {', '.join(missing)}: {header!r}")
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    options = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}
    parsed = F.from_csv(record, schema, options)
    return F.transform(F.array(parsed), lambda row: F.struct(*[F.nullif(row[f"c{names.index(c)}"], F.lit("")).alias(c) for c in columns]))


def read_csv_feed(spark: SparkSession, path: str, columns: Sequence[str] | None = FEED_COLUMNS) -> DataFrame:
    """``record_id`` and the text ``columns`` of all records of the header CSV files under ``path``.

    ``record_id`` counts from 0 over all files, by file name and then by place in
    the file. Columns are found by header name (``Crm Cd Desc`` is
    ``crm_cd_desc``); their order may differ between files, and others are left
    out. Without ``columns``, all are read, and a ``record_id`` among them is kept
    instead. Values keep blanks, leading zeros and quotes; an empty value is null.
    Lines are separated by LF or CR LF. A header takes one line. Fields that hold
    commas, quotes or line breaks must be quoted, with quotes inside doubled.
    Blank lines between records are skipped.
    """
    lines = _read_lines(spark, path)
    filled = ~F.col("line").isin("", "\r")
    pieces = _numbered_pieces(lines)
    folder = run_dir(spark, path, "csv_pieces")
    pieces.write.parquet(folder)
    pieces = spark.read.schema(pieces.schema).parquet(folder)

    within = F.col("odd_before") != F.col("quoted")  # the line begins inside quotes
    place = F.col("before") + F.when(F.col("quoted"), F.col("inside")).otherwise(F.col("outside")) - 1  # 0 is the header
    placed = (lines.join(F.broadcast(pieces), list(PIECE)).where(filled | within)
              .select("header", (F.col("offset") + place - 1).alias("record_id"), "start", "place", "line", place.alias("row"),
                      (within | (F.col("quotes") % 2 == 1)).alias("broken")).where("row > 0"))
    # Only records with a line break inside quotes have to be put together.
    joined = (placed.where("broken").groupBy("header", "record_id")
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "place", "line"))), lambda x: x["line"]), "\n").alias("record")))
    records = placed.where("not broken").select("header", "record_id", F.col("line").alias("record")).unionByName(joined)
    records = records.withColumn("record", F.regexp_replace("record", "\r$", ""))
    headers = sorted(r[0] for r in pieces.select("header").where("header is not null").distinct().collect())  # one feed has few different headers
    columns = columns or (_names(headers[0]) if headers else [])
    own = [] if "record_id" in columns else ["record_id"]
    if not headers:
        return spark.createDataFrame([], ", ".join(["record_id bigint"] * len(own) + [f"{c} string" for c in columns]))
    fields = F.coalesce(*[F.when(F.col("header") == h, _fields(F.col("record"), h, columns)) for h in headers])
    return records.select(*own, F.inline_outer(fields))
