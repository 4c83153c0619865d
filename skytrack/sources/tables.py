"""Readers for the tables the jobs work on.

Each reader applies the fixed schema's column list so later projections
prune columns at the Parquet scan, and time filters reach the scan as pushed
predicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import (API_PAYLOAD_SCHEMA, LOG_SCHEMA, OBJECT_CATALOG_SCHEMA, POSITIONS_SCHEMA,
                      REGION_BOXES_SCHEMA)
from ..session import configure


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema, fmt: str = "parquet", options=None) -> DataFrame:
    configure(spark)
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.load(path)
    # Cast to the fixed types and column order; extra stored columns are ignored.
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_positions(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """The stored positions table with its ten fixed columns, unchanged."""
    return _read(spark, path, POSITIONS_SCHEMA, fmt, options)


def read_message_log_batch(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """The whole message log as a batch: offsets, arrival time, key and value bytes."""
    return _read(spark, path, LOG_SCHEMA, fmt, options)


def read_api_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Raw poll results of the position API."""
    return _read(spark, path, API_PAYLOAD_SCHEMA)


def read_object_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The catalog of listed objects and their expected ranges."""
    return _read(spark, path, OBJECT_CATALOG_SCHEMA)


def read_region_boxes(spark: SparkSession, path: str) -> DataFrame:
    """A region grid of latitude/longitude boxes."""
    return _read(spark, path, REGION_BOXES_SCHEMA)


def positions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_positions(spark, table_path(tables_dir, "positions"))


def message_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_message_log_batch(spark, table_path(tables_dir, "fix_messages"))


def api_payloads_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_api_payloads(spark, table_path(tables_dir, "api_payloads"))


def object_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_object_catalog(spark, table_path(tables_dir, "object_catalog"))


def region_boxes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_region_boxes(spark, table_path(tables_dir, "region_boxes"))
