"""Reading the tenant tables and combining tenants.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of files, for example partitioned by ``origen``). All
tenants share one dataset per table, told apart by ``origen``; sources that
arrive per tenant are stacked with :func:`tenant_union`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table's dataset in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (never inferred)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass
class Tables:
    """Lazy access to the tables of one folder; each is read at most once."""

    spark: SparkSession
    tables_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


def tenant_tag(df: DataFrame, label: str) -> DataFrame:
    """Add the constant tenant label ``origen`` as the first column."""
    rest = [c for c in df.columns if c != "origen"]
    return df.select(F.lit(label).alias("origen"), *rest)


def tenant_union(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Stack per-tenant frames into one table tagged by tenant, keeping every row.

    Rows equal across tenants stay separate because their ``origen`` differs;
    the result does not depend on the order of the tenants.
    """
    tagged = [tenant_tag(df, label) for label, df in sorted(frames.items())]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def tenant_slices(df: DataFrame, labels: Sequence[str]) -> dict[str, DataFrame]:
    """Split an all-tenant table into per-tenant frames without ``origen``."""
    return {lab: df.where(F.col("origen") == lab).drop("origen") for lab in labels}


def tenant_labels(df: DataFrame) -> list[str]:
    """Distinct tenant labels of a table, one for each operational database."""
    rows = df.where("origen IS NOT NULL").select("origen").distinct().collect()
    return sorted(r[0] for r in rows)


def jdbc_custom_schema(name: str) -> str:
    """Declared column types of a tenant table (without ``origen``) as a JDBC ``customSchema``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name].fields if f.name != "origen")


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    label: str,
    options: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read one tenant table from its database with the declared column types.

    ``customSchema`` makes the source return the declared types, so text
    dates (which may hold the zero date) arrive as text and money as
    DECIMAL(18,2). With a partition column the read is split into
    ``num_partitions`` parallel range queries. The rows are tagged with the
    tenant ``label``.
    """
    declared = [f for f in SCHEMAS[name].fields if f.name != "origen"]
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", name)
        .option("customSchema", jdbc_custom_schema(name))
        .options(**dict(options or {}))
    )
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return tenant_tag(reader.load().select(*[f.name for f in declared]), label).select(*SCHEMAS[name].fieldNames())


@dataclass(frozen=True)
class JdbcTenant:
    """A tenant database reached over JDBC; the query text runs inside it."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict)
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None

    def run(self, spark: SparkSession, query: str) -> DataFrame:
        plain = query.format_map(_PlainNames())
        reader = spark.read.format("jdbc").option("url", self.url).options(**self.options)
        if self.partition_column is None:
            return reader.option("query", plain).load()
        # Parallel read: the query becomes a derived table split on a numeric column.
        return (
            reader.option("dbtable", f"({plain}) AS tenant_query")
            .option("partitionColumn", self.partition_column)
            .option("lowerBound", str(self.lower_bound))
            .option("upperBound", str(self.upper_bound))
            .option("numPartitions", str(self.num_partitions))
            .load()
        )


@dataclass(frozen=True)
class FrameTenant:
    """A tenant whose tables are already DataFrames; the query runs in Spark SQL."""

    tables: Mapping[str, DataFrame]

    def run(self, spark: SparkSession, query: str) -> DataFrame:
        return spark.sql(query, **dict(self.tables))


class _PlainNames(dict):
    def __missing__(self, key: str) -> str:
        return key


def federated_query_scan(
    spark: SparkSession, tenants: Mapping[str, JdbcTenant | FrameTenant], query: str
) -> DataFrame:
    """Run ``query`` inside each tenant's database and stack the results by tenant.

    Table names in the text are written ``{venta}``: they become plain table
    names for a JDBC database and DataFrame references for Spark SQL.
    """
    return tenant_union({label: t.run(spark, query) for label, t in tenants.items()})


def sql_file_query(
    spark: SparkSession,
    path: str,
    tables: Mapping[str, DataFrame],
    as_of: dt.date,
    encoding: str = "utf-8",
) -> DataFrame:
    """Run the Spark SQL text in ``path`` over ``tables``, binding ``:as_of``.

    Tables are referenced as ``{name}`` in the text. The file is small and
    read once on the driver; the query itself runs distributed.
    """
    with open(path, encoding=encoding) as fh:
        text = fh.read()
    return spark.sql(text, args={"as_of": as_of}, **dict(tables))
