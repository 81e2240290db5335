"""Read input tables with their declared schemas.

Source files may spell columns in camelCase (``userId``); the readers map
every spelling onto the snake_case schema. A column whose stored type cannot
be read as the declared type fails the job at read time: the stored schema is
checked against the declaration before any row is read. In a folder of several
files, each file's footer is checked, since Spark reads a column that one file
lacks as NULL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyarrow import fs
from pyarrow import parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from pricewise.sources import schemas


class SchemaMismatch(ValueError):
    """A stored file cannot be read with the declared schema."""


def _snake(name: str) -> str:
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def _widens(stored: T.DataType, declared: T.DataType) -> bool:
    """True when values of ``stored`` read as ``declared`` without loss."""
    if stored == declared:
        return True
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        return (stored.scale <= declared.scale and
                stored.precision - stored.scale <= declared.precision - declared.scale)
    if isinstance(declared, T.DecimalType) and isinstance(stored, (T.IntegerType, T.ShortType, T.ByteType)):
        return declared.precision - declared.scale >= 10
    if isinstance(declared, T.LongType) and isinstance(stored, (T.IntegerType, T.ShortType, T.ByteType)):
        return True
    if isinstance(declared, T.IntegerType) and isinstance(stored, (T.ShortType, T.ByteType)):
        return True
    if isinstance(declared, T.TimestampType) and isinstance(stored, T.TimestampNTZType):
        return True
    return False


def _problems(stored: dict[str, T.DataType], schema: T.StructType, spelled: dict[str, str]) -> list[str]:
    """What keeps columns stored as ``stored`` from being read as ``schema``."""
    found = []
    for want in schema.fields:
        name = spelled.get(want.name, want.name)
        if name not in stored:
            found.append(f"missing column {name}")
        elif not _widens(stored[name], want.dataType):
            found.append(f"{name}: stored {stored[name].simpleString()}, declared {want.dataType.simpleString()}")
    return found


def _check_files(files: DataFrame, schema: T.StructType, spelled: dict[str, str]) -> None:
    """Fail if the footer of one of ``files`` does not fit; footers are read on the executors."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for file in batch["file"]:
                system, path = fs.FileSystem.from_uri(file)
                stored = {f.name: from_arrow_type(f.type) for f in pq.read_schema(path, filesystem=system)}
                # Partition columns stand in the path.
                own = T.StructType([f for f in schema.fields if f"/{spelled.get(f.name, f.name)}=" not in file])
                found += [(file, problem) for problem in _problems(stored, own, spelled)]
            yield pd.DataFrame(found, columns=["file", "problem"])

    bad = files.mapInPandas(check, "file string, problem string").first()
    if bad:
        raise SchemaMismatch(f"{bad['file']}: {bad['problem']}")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read parquet at ``path`` as ``schema``: rename to snake_case, check, cast.

    Only file footers are consulted for the check; rows are read lazily,
    so column pruning and filter pushdown still reach the scan.
    """
    raw = spark.read.parquet(path)
    stored = {f.name: f.dataType for f in raw.schema.fields}
    spelled: dict[str, str] = {}
    for name in stored:
        spelled.setdefault(_snake(name), name)
    files = raw.inputFiles()
    if len(files) > 1:
        _check_files(spark.createDataFrame([(f,) for f in files], "file string"), schema, spelled)
    if problems := _problems(stored, schema, spelled):
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    columns = []
    for want in schema.fields:
        name = spelled[want.name]
        col = F.col(f"`{name}`")
        columns.append((col if stored[name] == want.dataType else col.cast(want.dataType)).alias(want.name))
    return raw.select(*columns)


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    """Raw order lines, one row per imported line, unchanged in content."""
    return read_table(spark, path, schemas.ORDER_LINES)


def read_ads(spark: SparkSession, path: str) -> DataFrame:
    """Raw daily advertising report rows (any number per SKU and day)."""
    return read_table(spark, path, schemas.AD_REPORTS)


def read_costs(spark: SparkSession, path: str) -> DataFrame:
    """Per-unit product costs entered by sellers."""
    return read_table(spark, path, schemas.PRODUCT_COSTS)


def read_plans(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.OPTIMIZATION_PLANS)


def read_plan_items(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.OPTIMIZATION_PLAN_ITEMS)


def read_recommendations(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.PRICE_RECOMMENDATIONS)


def read_experiments(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.PRICE_EXPERIMENTS)


@dataclass(frozen=True)
class InputTables:
    """Lazily read input tables of one data folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), schemas.TABLE_SCHEMAS[name])

    @property
    def orders(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def ads(self) -> DataFrame:
        return self.table("ad_reports")

    @property
    def costs(self) -> DataFrame:
        return self.table("product_costs")

    @property
    def plans(self) -> DataFrame:
        return self.table("optimization_plans")

    @property
    def plan_items(self) -> DataFrame:
        return self.table("optimization_plan_items")

    @property
    def recommendations(self) -> DataFrame:
        return self.table("price_recommendations")

    @property
    def experiments(self) -> DataFrame:
        return self.table("price_experiments")


def load_inputs(spark: SparkSession, folder: str) -> InputTables:
    """Inputs stored as ``<folder>/<table>.parquet``."""
    return InputTables(spark, folder)
