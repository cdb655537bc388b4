"""CSV exports for end users, with sorted rows and human-readable headers.

Each export is a single Spark write to a new ``version=N`` folder, whose file names sort in row
order. A version becomes current only after its write commits. A failed export therefore leaves the
previous version current and intact, files never change during a download, and nothing is deleted.

A queue export spans many files, and a missing file can't be detected from the remaining ones. Its
control totals are recorded in a manifest so the files can be validated before they are distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cardsift.functions.categories import ascii_lower
from cardsift.functions.measures import coalesce_zero
from cardsift.operators.dashboard import SHOWN_COLUMNS, filter_queue, normalize_queue
from cardsift.operators.ordering import Order, number_presorted_rows
from cardsift.operators.reports import MAX_REPORT_ROWS, review_order
from cardsift.schemas import DOUBLE, INT, LONG, MONEY, STRING, TIMESTAMP_NTZ, schema
from cardsift.skew import join_lookup, get_shuffle_partitions
from cardsift.sources.filesystem import escape_glob, filter_existing_paths, last_match
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import AppendOnlyTable, empty
from cardsift.statuses import FAIL, PASS

# Queue export columns in output order, mapped to their CSV headers.
QUEUE_HEADERS = {
    "review_priority": "Review Priority",
    "review_transaction_id": "Transaction ID",
    "transaction_time": "Transaction Time",
    "transaction_amount": "Transaction Amount",
    "amount_range": "Amount Range",
    "time_segment": "Time Segment",
    "time_window": "Time Window",
    "rapid_repeat_indicator": "Rapid Repeat Indicator",
    "amount_deviation_score": "Amount Deviation Score",
    "amount_percentile_rank": "Amount Percentile Rank",
}
_QUEUE_FILE_SCHEMA = schema(
    ("review_priority review_transaction_id", STRING),
    ("transaction_time", TIMESTAMP_NTZ),
    ("transaction_amount", MONEY),
    ("amount_range time_segment time_window", STRING),
    ("rapid_repeat_indicator", INT),
    ("amount_deviation_score amount_percentile_rank", DOUBLE),
)
_CSV_OPTIONS = {"escape": '"', "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
_DOWNLOAD_CSV_OPTIONS = {
    "quoteAll": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MANIFEST_SCHEMA = schema(
    ("filter_id", LONG), ("version", INT), ("row_count", LONG), ("checksum", STRING)
)
_SPLIT_SCHEMA = schema(("file_path", STRING), ("file_block_start", LONG))
# Spark pads part file numbers to five digits, so names no longer sort correctly past this limit.
_MAX_FILES = 100_000
_ID, _ID_PREFIX = "review_transaction_id", "txn_"


class _VersionedExport:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current(self) -> str:
        """Return the folder of the latest committed export."""
        if not (version := self._last_version(holding="_SUCCESS")):
            raise FileNotFoundError(f"Nothing has been exported to {self.path}.")
        return self._folder(version)

    def _last_version(self, holding: str = "") -> int:
        latest_path = last_match(self.spark, self.path, f"version=*/{holding}")
        return (
            int(latest_path.rpartition("version=")[2].partition("/")[0])
            if latest_path
            else 0
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version:09d}"

    def _publish(self, writer: DataFrameWriter) -> str:
        folder = self._folder(self._last_version() + 1)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).csv(
            folder
        )
        return folder


def _csv_writer(rows: DataFrame, **options: object) -> DataFrameWriter:
    """Build a writer for one uncompressed file per task and folder, overriding session defaults."""
    return rows.write.options(
        **_CSV_OPTIONS | {"compression": "none", "maxRecordsPerFile": 0} | options
    )


def _get_read_options(lenient: bool) -> dict[str, object]:
    """Return queue export read options. If ``lenient``, a read error skips the rest of that file."""
    return _CSV_OPTIONS | {
        "header": True,
        "ignoreCorruptFiles": lenient,
        "ignoreMissingFiles": lenient,
    }


def _number_rows_in_file_order(
    rows: DataFrame, position_col: str, *by: str
) -> DataFrame:
    return number_presorted_rows(rows, F.col("split"), position_col, by).drop("split")


def _with_file_split(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "split", F.struct("_metadata.file_path", "_metadata.file_block_start")
    )


def _control_totals(prefix: str = "") -> list[Column]:
    """Build ``row_count`` and ``checksum`` aggregates, truncating times to seconds as in the CSV."""
    truncated_time = F.substring_index(F.col("transaction_time").cast("string"), ".", 1)
    hash_cols = [
        truncated_time if name == "transaction_time" else name for name in QUEUE_HEADERS
    ]
    checksum = F.sum(F.xxhash64(*hash_cols).cast("decimal(28)")).cast("string")
    return [
        F.count("*").alias(f"{prefix}row_count"),
        checksum.alias(f"{prefix}checksum"),
    ]


def _build_id_codec(rows: DataFrame) -> tuple[Column, Column]:
    """Build order-preserving ID encode and decode expressions. Binary halves the size of a hash."""
    is_hash = F.col(_ID).rlike(rf"\A{_ID_PREFIX}[0-9a-f]{{64}}\z")
    if rows.where(~is_hash).count():
        return F.col(_ID), F.col(_ID)
    hex_digits = F.substr(_ID, F.lit(len(_ID_PREFIX) + 1))
    return F.unhex(hex_digits), F.concat(F.lit(_ID_PREFIX), ascii_lower(F.hex(_ID)))


class QueueExport(_VersionedExport):
    """Exports a review queue of any size in review order, either in full or per analyst selection."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._manifest = AppendOnlyTable(
            spark, f"{self.path}/manifest", _MANIFEST_SCHEMA
        )

    def write(self, queue: DataFrame) -> str:
        """Export the full queue as the new current version and return its folder."""
        queue_df = materialize(normalize_queue(queue), compact=True)
        manifest_cols = {
            "filter_id": F.lit(None),
            "version": F.lit(self._last_version() + 1),
        }
        self._manifest.append(
            queue_df.agg(*_control_totals()).withColumns(manifest_cols)
        )
        return self._publish(self._in_review_order(queue_df))

    def write_selections(self, queue: DataFrame, selections: DataFrame) -> str:
        """Export each selection in full to a ``filter_id=<id>`` partition and return the parent folder.

        A selection with no matches gets a header-only file. Exports of other selections stay current.
        """
        filtered_df = materialize(filter_queue(queue, selections), compact=True)
        version = self._last_version() + 1
        totals_df = filtered_df.groupBy("filter_id").agg(*_control_totals())
        filter_ids_df = selections.select("filter_id").distinct()
        totals_df = materialize(
            filter_ids_df.join(totals_df, "filter_id", "left").fillna(0, ["row_count"])
        )

        # Spark writes no file for an empty partition, so write its header as a data row.
        header_cols = [
            F.lit(header).alias(name) for name, header in QUEUE_HEADERS.items()
        ]
        header_writer = _csv_writer(
            totals_df.where("row_count = 0").select("filter_id", *header_cols)
        )
        for writer in (
            self._in_review_order(filtered_df, "filter_id"),
            header_writer.mode("append"),
        ):
            no_marker_writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            )
            no_marker_writer.partitionBy("filter_id").csv(self._folder(version))
        self._manifest.append(totals_df.withColumn("version", F.lit(version)))
        return self._folder(version)

    def manifest(self) -> DataFrame:
        """Return each selection's current ``filter_id``, ``version``, ``row_count`` and ``folder``.

        A version is recorded, and becomes current, only after all of its files are committed.
        """
        folder = F.format_string(
            "%s/filter_id=%d", self._folder_of_version(), "filter_id"
        )
        entries_df = self._current_entries().where("filter_id IS NOT NULL")
        return entries_df.select(
            "filter_id", "version", "row_count", folder.alias("folder")
        )

    def read(self) -> DataFrame:
        """Read the full queue export with typed columns and the row number as ``queue_position``."""
        numbered_df = _number_rows_in_file_order(self._whole_rows(), "queue_position")
        return numbered_df.select("queue_position", *SHOWN_COLUMNS)

    def read_selections(self) -> DataFrame:
        """Read each selection's current export as in ``read``, including its ``filter_id``."""
        numbered_df = _number_rows_in_file_order(
            self._selected_rows(), "queue_position", "filter_id"
        )
        return numbered_df.select("filter_id", "queue_position", *SHOWN_COLUMNS)

    def validate(self) -> DataFrame:
        """Reconcile the files of each current export against the manifest in a single scan.

        The full queue has a null ``filter_id``. Each row has the manifest's ``version`` and
        ``row_count`` plus the actual ``file_row_count`` and ``file_amount``. ``result`` is FAIL if
        any row is missing, added, modified or unreadable. Row order is not checked.
        """
        exported_df = self._selected_rows(lenient=True)
        if self._last_version(holding="_SUCCESS"):
            exported_df = exported_df.unionByName(
                self._whole_rows(lenient=True), allowMissingColumns=True
            )
        file_totals_df = exported_df.groupBy(F.col("filter_id").alias("found_id")).agg(
            *_control_totals("file_"), F.sum("transaction_amount").alias("file_amount")
        )
        joined_df = self._current_entries().join(
            file_totals_df, F.expr("filter_id <=> found_id"), "left"
        )
        totals_match = F.expr(
            "row_count = zeroifnull(file_row_count) AND checksum <=> file_checksum"
        )
        return joined_df.select(
            "filter_id",
            "version",
            "row_count",
            *(
                coalesce_zero(name).alias(name)
                for name in ("file_row_count", "file_amount")
            ),
            F.when(totals_match, PASS).otherwise(FAIL).alias("result"),
        )

    def obsolete(self) -> DataFrame:
        """Return the ``version`` and ``folder`` of each superseded or failed export.

        Age alone is not enough: an old version stays current for any selection that hasn't been
        re-exported. The latest version is always excluded because it may still be in progress.
        """
        older_versions_df = self.spark.range(1, self._last_version()).selectExpr(
            "int(id) AS version"
        )
        obsolete_df = older_versions_df.join(
            self._current_entries(), "version", "left_anti"
        )
        return obsolete_df.withColumn("folder", self._folder_of_version())

    def _current_entries(self) -> DataFrame:
        """Return the current manifest entry for each ``filter_id``.

        Full queue entries are recorded before the write, so only a committed version qualifies.
        """
        is_committed = F.col("version") == self._last_version(holding="_SUCCESS")
        entries_df = self._manifest.scan().where(
            F.col("filter_id").isNotNull() | is_committed
        )
        latest = F.max_by(
            F.struct("version", "row_count", "checksum"), "attempt"
        ).alias("latest")
        return (
            entries_df.groupBy("filter_id").agg(latest).select("filter_id", "latest.*")
        )

    def _folder_of_version(self) -> Column:
        return F.format_string("%s/version=%09d", F.lit(self.path), "version")

    def _whole_rows(self, lenient: bool = False) -> DataFrame:
        reader = self.spark.read.schema(_QUEUE_FILE_SCHEMA).options(
            **_get_read_options(lenient)
        )
        return _with_file_split(reader.csv(escape_glob(self.current())))

    def _selected_rows(self, lenient: bool = False) -> DataFrame:
        current_df = materialize(self.manifest().select("version", "filter_id"))
        read_schema = schema(_QUEUE_FILE_SCHEMA, current_df.schema)
        folders = [
            self._folder(version)
            for (version,) in current_df.select("version").distinct().collect()
        ]
        if not (
            folders := (
                filter_existing_paths(self.spark, folders) if lenient else folders
            )
        ):
            return empty(self.spark, read_schema).withColumn(
                "split", F.lit(None).cast(_SPLIT_SCHEMA)
            )
        reader = self.spark.read.schema(read_schema).options(
            **_get_read_options(lenient), basePath=self.path
        )
        exported_df = _with_file_split(reader.csv(list(map(escape_glob, folders))))
        return join_lookup(exported_df, current_df, current_df.columns, "left_semi")

    @staticmethod
    def _in_review_order(rows: DataFrame, *by: str) -> DataFrameWriter:
        """Build a CSV writer that outputs ``rows`` in review order.

        Materialize ``rows`` first: a distributed sort reads them twice, to sample and then to sort.
        """
        sort_cols = [*by, *review_order(rows)]
        partition_cap = (
            [_MAX_FILES] if get_shuffle_partitions(rows) > _MAX_FILES else []
        )
        encoded_id, decoded_id = _build_id_codec(rows)
        sorted_df = (
            rows.withColumn(_ID, encoded_id)
            .repartitionByRange(*partition_cap, *sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        output_cols = [
            (decoded_id if name == _ID else F.col(name)).alias(header)
            for name, header in QUEUE_HEADERS.items()
        ]
        return _csv_writer(
            sorted_df.select(*by, *output_cols), header=True, lineSep="\n"
        )


class ReportExport(_VersionedExport):
    """Exports a report as one CSV download, with all fields quoted, empty nulls and CRLF endings."""

    def write(self, report: DataFrame, order: Order) -> str:
        """Export a report and return its folder. Raise ``ValueError`` if it exceeds 1,000 rows."""
        report_df = materialize(report)
        if (row_count := report_df.count()) > MAX_REPORT_ROWS:
            raise ValueError(
                f"A download holds at most {MAX_REPORT_ROWS:,} rows, not {row_count:,}."
            )
        headers = [name.replace("_", " ").title() for name in report_df.columns]
        sorted_df = report_df.coalesce(1).sortWithinPartitions(*order).toDF(*headers)
        return self._publish(
            _csv_writer(sorted_df, **_DOWNLOAD_CSV_OPTIONS, header=True, lineSep="\r\n")
        )

    def read_lines(self) -> DataFrame:
        """Read the lines of the current export, numbered from 1."""
        lines_df = _with_file_split(self.spark.read.text(escape_glob(self.current())))
        return _number_rows_in_file_order(lines_df, "line_number").toDF(
            "line_number", "line_text"
        )
