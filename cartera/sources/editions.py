"""What readers of a table see while it is being replaced.

New rows go to a folder of their own, an edition. Once it is complete, one small file is added
that says which folders hold the table from now on. Until that file is there, readers find the
earlier rows; a run that fails on the way leaves no trace for them. Editions aren't deleted here,
since a reader may still be busy with one.
"""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER_SCHEMA = "number long, name string, value string"


def _pointers(spark: SparkSession, location: str) -> DataFrame:
    try:
        return spark.read.schema(POINTER_SCHEMA).parquet(f"{location}/_table/pointers")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], POINTER_SCHEMA)


def new_edition() -> str:
    """A folder for new rows, relative to the table's location."""
    return f"_table/editions/edition=e{uuid4().hex}"


def current(spark: SparkSession, location: str) -> dict[str, str | None]:
    """What each name points to now: as many entries as the table has slices."""
    last = _pointers(spark, location).groupBy("name").agg(F.max_by("value", F.struct("number", "value")).alias("value"))
    return {r["name"]: r["value"] for r in last.collect()}


def publish(spark: SparkSession, location: str, values: Mapping[str, str | None]) -> None:
    """Lets readers see what ``values`` point to, all at once; other names stay as they are."""
    number = (_pointers(spark, location).agg(F.max("number")).first()[0] or 0) + 1
    rows = [(number, name, value) for name, value in values.items()]
    # A single file: it is complete when its name appears.
    spark.createDataFrame(rows, POINTER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{location}/_table/pointers")
