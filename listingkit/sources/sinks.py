"""CSV files for readers outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def decimal_comma(c: str) -> F.Column:
    """A double as text with a decimal comma."""
    return F.translate(F.col(c).cast("string"), ".", ",")


def write_details_csv(details: DataFrame, path: str, keys: list[str], order: list[str]) -> None:
    """UTF-8 CSV with a header, ';' separator and decimal commas; lists are
    joined with ' | '.  One file per key value (task and date)."""
    cols = []
    for f in details.schema.fields:
        if f.name in keys:
            cols.append(F.col(f.name))
        elif f.dataType.typeName() == "double":
            cols.append(decimal_comma(f.name).alias(f.name))
        elif f.dataType.typeName() == "array":
            cols.append(F.array_join(f.name, " | ").alias(f.name))
        else:
            cols.append(F.col(f.name))
    (details.select(*cols)
     .repartition(*keys)
     .sortWithinPartitions(*keys, *order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys)
     .option("header", True).option("sep", ";").option("encoding", "UTF-8").option("escape", '"')
     .csv(path))
