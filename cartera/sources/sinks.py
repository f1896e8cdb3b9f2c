"""Report outputs: CSV exports and dated snapshots.

Outputs are folders of files written by the executors in parallel; nothing is
collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from cartera.sources.editions import current, new_edition, publish

# CSV settings that keep text exact: NULL is written as \N and an empty string
# as "", so the two stay distinct; blanks around values are kept. In text, a
# backslash is written twice and a line break as \n or \r, so a row is one line
# and the text \N is no NULL.
CSV_NULL = "\\N"
CSV_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
CSV_READ_OPTIONS = {k: v for k, v in CSV_WRITE_OPTIONS.items() if k != "emptyValue"}
_BREAKS = (("\n", "\\n"), ("\r", "\\r"))


def _replaced(text: Column, pairs) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _text_columns(schema: StructType, change) -> dict[str, Column]:
    return {f.name: change(F.col(f.name)) for f in schema.fields if isinstance(f.dataType, StringType)}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, replacing whatever the folder held."""
    escaped = _text_columns(df.schema, lambda text: _replaced(text, (("\\", "\\\\"), *_BREAKS)))
    df.withColumns(escaped).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back with its declared column types."""

    def plain(text: Column) -> Column:
        between = F.split(text, r"\\\\", -1)
        return F.array_join(F.transform(between, lambda part: _replaced(part, ((new, old) for old, new in _BREAKS))), "\\")

    read = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return read.withColumns(_text_columns(schema, plain))


def export_report(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a report's output folder with ``df`` (Parquet or CSV)."""
    if fmt == "csv":
        export_csv(df, path)
    else:
        df.write.mode("overwrite").format(fmt).save(path)


SNAPSHOT_COLUMN = "as_of"


def snapshot_schema(schema: StructType) -> StructType:
    """A result's schema with the snapshot date column in front."""
    return StructType([StructField(SNAPSHOT_COLUMN, DateType(), True), *schema.fields])


def write_snapshot(df: DataFrame, path: str, as_of: dt.date) -> None:
    """Store ``df`` as the ``as_of`` slice of a snapshot table.

    Only this date's rows are replaced, also by a result without rows, so a rerun neither repeats
    nor keeps old rows. Readers see the earlier slice until the new one is complete.
    """
    slice_folder = f"{new_edition()}/{SNAPSHOT_COLUMN}={as_of.isoformat()}"
    df.write.parquet(f"{path}/{slice_folder}")
    publish(df.sparkSession, path, {as_of.isoformat(): slice_folder})


def write_snapshots(df: DataFrame, path: str, days: Sequence[dt.date]) -> None:
    """Store the rows of several dates, told apart by ``as_of``, as these dates' slices.

    All of them appear together, and other dates stay as they are. A date without rows gets an
    empty slice.
    """
    edition = new_edition()
    df.hint("rebalance", SNAPSHOT_COLUMN).write.partitionBy(SNAPSHOT_COLUMN).parquet(f"{path}/{edition}")
    stored = df.sparkSession.read.schema(f"{SNAPSHOT_COLUMN} date").parquet(f"{path}/{edition}").distinct().collect()
    filled = {r[0] for r in stored}
    folder = lambda day: f"{edition}/{SNAPSHOT_COLUMN}={day.isoformat()}" if day in filled else None
    publish(df.sparkSession, path, {day.isoformat(): folder(day) for day in days})


def snapshot_dates(spark: SparkSession, path: str) -> list[dt.date]:
    """The dates a snapshot table has slices of, also empty ones, in order."""
    return sorted(map(dt.date.fromisoformat, current(spark, path)))


def read_snapshot(spark: SparkSession, path: str, schema: StructType, days: Sequence[dt.date] | None = None) -> DataFrame:
    """The snapshot table or some of its dates, ``as_of`` first, with declared types.

    A given date that was never stored raises a ``ValueError``.
    """
    slices = current(spark, path)
    if days is not None:
        missing = sorted(day.isoformat() for day in days if day.isoformat() not in slices)
        if missing:
            raise ValueError(f"{path} has no snapshot of {', '.join(missing)}")
        slices = {day.isoformat(): slices[day.isoformat()] for day in days}
    full = snapshot_schema(schema)
    folders = [f"{path}/{folder}" for folder in slices.values() if folder]
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", f"{path}/_table/editions").parquet(*folders).select(*full.fieldNames())
