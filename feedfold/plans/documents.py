"""Jobs that move the feeds through a document store and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedfold.operators import clean
from feedfold.operators import documents as doc_ops
from feedfold.plans import covid
from feedfold.session import run_dir
from feedfold.sources import documents as doc_store
from feedfold.sources.feeds import read_table
from feedfold.sources.tables import TableStore

FEED_DOCUMENTS = "feed_documents"
COLLECTIONS = {"daily_cases": covid.DAILY_CASES, "vaccinations": covid.VACCINATIONS}


def encode_case_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each daily-case row as one flat JSON document with explicit nulls."""
    cases = read_table(spark, folder, covid.DAILY_CASES.table)
    return doc_ops.encode_documents(cases, covid.DAILY_CASES.names)


def decoded_collection(docs: DataFrame, collection: str) -> DataFrame:
    """Typed rows (``_id`` plus the feed's columns) of one exported collection."""
    feed = COLLECTIONS[collection]
    chosen = docs.where(F.col("collection") == F.lit(collection))
    return doc_ops.decode_documents(chosen, covid.landed_schema(feed), keep=["_id"])


def decode_case_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exported daily-case documents decoded into typed rows."""
    return decoded_collection(read_table(spark, folder, FEED_DOCUMENTS), "daily_cases")


def decode_vaccination_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exported vaccination documents decoded into typed rows."""
    return decoded_collection(read_table(spark, folder, FEED_DOCUMENTS), "vaccinations")


def document_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection and key: how often present, null, text or numeric."""
    return doc_ops.key_profile(read_table(spark, folder, FEED_DOCUMENTS), "collection")


def round_trip_cases(spark: SparkSession, cases: DataFrame, collection_path: str) -> DataFrame:
    """Store daily-case rows as documents (replacing the collection) and read them back."""
    feed = covid.DAILY_CASES
    doc_store.write_documents(cases.select(*feed.names), collection_path)
    return doc_store.read_documents(spark, collection_path, covid.landed_schema(feed))


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The daily-case feed stored in a fresh document collection and read back as a table."""
    path = f"{run_dir(spark, 'documents')}/daily_cases"
    return round_trip_cases(spark, read_table(spark, folder, covid.DAILY_CASES.table), path)


def staged_documents(docs: DataFrame, store: TableStore) -> DataFrame:
    """Decode both collections, drop the store's id, fill, round rates and replace the staging tables.

    Returns (collection, n_rows, n_columns) counted on the tables read back.
    """
    counts = []
    for collection, feed in COLLECTIONS.items():
        rows = decoded_collection(docs, collection).drop("_id")
        staged = clean.conform(clean.fill_missing(rows), feed.columns, by="name")
        table = store.replace(collection, staged)
        counts.append(table.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(collection).alias("collection"), "n_rows",
            F.lit(len(table.columns)).cast(T.IntegerType()).alias("n_columns")))
    return counts[0].unionByName(counts[1])


def stage_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Both exported collections loaded into typed, zero-filled staging tables, with row counts."""
    path = run_dir(spark, "document-staging")
    store = TableStore(spark, path.rsplit("/", 1)[1].replace("-", "_"), path)
    return staged_documents(read_table(spark, folder, FEED_DOCUMENTS), store)
