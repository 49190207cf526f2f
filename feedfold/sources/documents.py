"""Document collections stored as JSON Lines folders: one flat JSON object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedfold.operators.documents import encode_documents

ID_FIELD = "_id"


def write_documents(df: DataFrame, path: str) -> None:
    """Replace the collection at ``path`` with one document per row.

    Every column becomes a key, nulls written explicitly; the store adds a unique ``_id``.
    """
    with_id = df.select(F.expr("uuid()").alias(ID_FIELD), *[F.col(f"`{c}`") for c in df.columns])
    encode_documents(with_id).write.mode("overwrite").text(path)


def read_documents(spark: SparkSession, path: str, schema: T.StructType,
                   keep_id: bool = False) -> DataFrame:
    """Read a whole collection with a declared schema (no inference, fields in declared order)."""
    full = T.StructType([T.StructField(ID_FIELD, T.StringType(), True), *schema.fields])
    df = spark.read.schema(full).option("mode", "FAILFAST").json(path)
    return df if keep_id else df.drop(ID_FIELD)
