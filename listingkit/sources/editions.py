"""Output tables that change all at once.

A run writes its results to folders of its own, called an edition.  Only when
all of them are written, one small file lists which parts of which tables the
edition replaces; readers take each part from the latest edition listed for
it.  So a run that stops halfway changes nothing, and a part that became empty
is empty from then on.  Older editions stay on disk until they are cleared.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTED = "table string, part string, edition string, columns string"


def part_of(keys: list[str]) -> Column:
    """The name of the part that a row belongs to."""
    return F.concat_ws("/", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])


class Editions:
    """The tables under ``folder``, and one new edition of some of them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.edition = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        self._schemas: dict[str, T.StructType] = {}
        self._replaced: list[DataFrame] = []

    def path(self, table: str) -> str:
        """Where this edition keeps a table."""
        return os.path.join(self.folder, table, f"edition={self.edition}")

    def write(self, table: str, rows: DataFrame, keys: list[str], order: list[str], covers: DataFrame | None = None) -> DataFrame:
        """Write rows in parts by ``keys``, each in the given order, and return them as written.

        ``covers`` has the keys of all parts that the run worked out, empty
        ones too; without it the whole table is replaced.
        """
        (rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
         .write.partitionBy(*keys).parquet(self.path(table)))
        self.add(table, rows.schema, keys, covers)
        return self.written(table)

    def written(self, table: str) -> DataFrame:
        """What this edition has of a table."""
        return self.spark.read.schema(self._schemas[table]).parquet(self.path(table))

    def add(self, table: str, schema: T.StructType, keys: list[str], covers: DataFrame | None = None) -> None:
        """List a table that was written to its ``path``."""
        self._schemas[table] = schema
        if covers is None:
            covers = self.spark.read.schema(T.StructType([schema[k] for k in keys])).parquet(self.path(table))
            parts = covers.select(part_of(keys).alias("part")).union(self._listed().where(F.col("table") == table).select("part"))
        else:
            parts = covers.select(part_of(keys).alias("part"))
        columns = json.dumps({"schema": schema.json(), "keys": ",".join(keys)})
        self._replaced.append(parts.distinct().select(
            F.lit(table).alias("table"), "part", F.lit(self.edition).alias("edition"), F.lit(columns).alias("columns")))

    def publish(self) -> None:
        """Make all tables of this edition visible, in one step."""
        reduce(DataFrame.union, self._replaced).coalesce(1).write.mode("append").parquet(self._list)
        self._replaced = []

    def read(self, table: str, unpublished: bool = False) -> DataFrame | None:
        """The published rows of a table; None if it was never published.

        ``unpublished`` reads it as it will be once this edition is published.
        """
        listed = reduce(DataFrame.union, self._replaced if unpublished else [], self._listed()).where(F.col("table") == table)
        newest = listed.agg(F.max_by(F.from_json("columns", "schema string, keys string"), "edition")).first()[0]
        if newest is None:
            return None
        schema = T.StructType.fromJson(json.loads(newest.schema))
        current = listed.groupBy(F.col("part").alias("_part")).agg(F.max("edition").alias("edition"))
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("edition", T.StringType())])).parquet(
            os.path.join(self.folder, table))
        return rows.withColumn("_part", part_of(newest["keys"].split(","))).join(current, ["edition", "_part"], "left_semi").select(*schema.names)

    @property
    def _list(self) -> str:
        return os.path.join(self.folder, "editions")

    def _listed(self) -> DataFrame:
        try:
            return self.spark.read.schema(LISTED).parquet(self._list)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LISTED)
