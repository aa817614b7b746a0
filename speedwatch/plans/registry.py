"""Dimension loads: cameras, vehicles and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speedwatch.operators import registry
from speedwatch.plans import inputs
from speedwatch.sources.readings import stored_cameras


def load_cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The camera dimension renamed and cast for storage."""
    return stored_cameras(inputs.cameras(spark, tables_dir))


def load_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per plate with its newest valid registration."""
    return registry.latest_vehicles(inputs.table(spark, tables_dir, "vehicle"))


def registration_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid registration line classed insert, update or ignored, in file order."""
    return registry.registration_changes(inputs.table(spark, tables_dir, "vehicle"))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of one vehicle load."""
    return registry.load_audit(inputs.table(spark, tables_dir, "vehicle"))
