"""Detect malformed files and lines in uploads, with actionable rejection reasons for the sender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions import csv_text
from cardsift.operators.files import is_well_formed
from cardsift.operators.quality import cast_source
from cardsift.schemas import BRONZE_REJECTS, SOURCE_COLUMNS
from cardsift.skew import join_lookup
from cardsift.sources.landing import LandingSource
from cardsift.sources.scratch import materialize
from cardsift.statuses import BAD_VALUE, TOO_FEW_CELLS, TOO_MANY_CELLS


def bronze_rejects(landing: LandingSource, checked_df: DataFrame) -> DataFrame:
    """Return one reject record per malformed file or line in the checked uploads.

    File-level records have ``line_number`` 0 and the file's ``verdict`` as the ``reason``.
    """
    id_columns = ["upload_id", "object_key", "batch_id"]
    well_formed_df = checked_df.where(is_well_formed())
    candidates_df = materialize(
        landing.numbered_lines(well_formed_df, csv_text.may_be_malformed(F.col("line")))
    )
    # The header is non-numeric, so it is always the first candidate line in its file.
    headers_df = candidates_df.groupBy("upload_id").agg(
        F.min("line_number").alias("header_number")
    )
    files_df = materialize(
        well_formed_df.select(id_columns).join(headers_df, "upload_id")
    )
    lines_df = join_lookup(candidates_df, files_df, "upload_id").where(
        "line_number > header_number"
    )
    malformed_df = checked_df.where(~is_well_formed())
    file_rejects_df = malformed_df.selectExpr(
        *id_columns, "0L AS line_number", "verdict AS reason"
    )
    rejects_df = find_malformed_lines(lines_df).unionByName(
        file_rejects_df, allowMissingColumns=True
    )
    return rejects_df.select(BRONZE_REJECTS.names)


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return data lines that fail to parse correctly, with ``reason`` and ``bad_columns``.

    A field is malformed if it is non-blank but loads as null. Empty fields, negative amounts and
    unknown classes load unchanged and are handled by Silver validation.
    """
    # Use explode so each line is parsed only once, however many fields are referenced downstream.
    parsed_df = lines_df.withColumn(
        "cells", F.explode(F.array(csv_text.parse_source_fields("line")))
    )
    typed_df = cast_source(parsed_df.select("*", "cells.*"))
    bad_column_exprs = (
        f"if({c} IS NULL AND trim(cells.{c}) <> '', '{c}', NULL)"
        for c in SOURCE_COLUMNS
    )
    field_count = csv_text.count_fields(F.col("raw_line"))
    reason = (
        F.when(field_count < len(SOURCE_COLUMNS), TOO_FEW_CELLS)
        .when(field_count > len(SOURCE_COLUMNS), TOO_MANY_CELLS)
        .when(F.col("bad_columns") != "", BAD_VALUE)
    )
    return (
        typed_df.selectExpr(
            *lines_df.columns,
            f"concat_ws(',', {', '.join(bad_column_exprs)}) AS bad_columns",
        )
        .withColumnRenamed("line", "raw_line")
        .withColumn("reason", reason)
        .where("reason IS NOT NULL")
    )
