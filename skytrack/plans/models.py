"""Model jobs over the stored positions: ``job(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import models
from ..sources.tables import positions_table


def orbit_element_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.orbit_element_fit(positions_table(spark, tables_dir))


def visibility_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.visibility_classifier(positions_table(spark, tables_dir))


def position_forecast(spark: SparkSession, tables_dir: str, horizon_s: int = 600) -> DataFrame:
    return models.position_forecast(positions_table(spark, tables_dir), horizon_s)
