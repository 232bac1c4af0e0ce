"""Readers for the landed Parquet tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy: Catalyst prunes
the columns an operator does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def order_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_events")


def courier_pings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "courier_pings")


def legacy_pings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "legacy_pings")


def feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_messages")


def zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "zones")


def restaurants(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "restaurants")


def couriers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "couriers")


def dropoffs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dropoffs")
