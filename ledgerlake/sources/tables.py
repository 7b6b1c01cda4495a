"""Readers for the landed tables.

A landing folder holds one Parquet dataset per table. Reads are lazy, so each
query's filters and column selections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..functions.columns import nan_to_null

LANDED_TABLES = ("price_bars", "vendor_payloads", "filing_documents",
                 "instrument_catalog", "questions", "chunk_vectors")


# Inferred schema per (application, table path). Inferring a Parquet schema runs a
# small job; a query plan reads the same landed tables many times, so the first
# read's schema is reused and later reads only list the files.
_SCHEMAS: dict[tuple[str, str], StructType] = {}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    key = (spark.sparkContext.applicationId, path)
    schema = _SCHEMAS.get(key)
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    df = spark.read.parquet(path)
    _SCHEMAS[key] = df.schema
    return df


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed daily bars with NaN measures read as NULL."""
    df = read_table(spark, data_dir, "price_bars")
    for c in ("open", "high", "low", "close", "adj_close"):
        df = df.withColumn(c, nan_to_null(df[c]))
    return df


def vendor_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vendor_payloads")


def filing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filing_documents")


def instrument_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instrument_catalog")


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions")


def chunk_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chunk_vectors")
