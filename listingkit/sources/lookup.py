"""The contact lookup kept as a CSV file (link, phone) with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingkit.session import work_dir

#: Lets Spark read texts in any encoding that Java knows.
CHARSETS = "spark.sql.legacy.javaCharsets"
LOOKUP = T.StructType([T.StructField("link", T.StringType()), T.StructField("phone", T.StringType())])
# Encodings Spark reads without the legacy charset setting.
STANDARD = {"utf-8", "utf8", "us-ascii", "iso-8859-1", "utf-16", "utf-16be", "utf-16le", "utf-32"}


def read_lookup(spark: SparkSession, path: str, encoding: str = "cp1251") -> DataFrame:
    """The lookup rows with their write order as ``log_seq``.

    The file is append-only, so line order is write order; the generated id
    increases with file position across splits of one file.  Encodings
    outside Spark's standard set (such as cp1251) need a setting of the
    session, so the file is read at once and the setting put back.
    """
    rows = (spark.read.schema(LOOKUP).option("header", True).option("encoding", encoding)
            .csv(path).withColumn("log_seq", F.monotonically_increasing_id()))
    if encoding.lower() in STANDARD:
        return rows
    work_dir(spark)
    before = spark.conf.get(CHARSETS, "false")
    spark.conf.set(CHARSETS, "true")
    try:
        return rows.checkpoint()
    finally:
        spark.conf.set(CHARSETS, before)
