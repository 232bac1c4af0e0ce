"""File exports and landed-folder scans.

Exports are ordinary distributed writes (one file per task) followed by a read-back, so the
returned DataFrame is what a consumer of the files would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierlens import schemas as S
from courierlens.functions.exprs import utc_date

# The Avro file source, addressed by class so that it works whether or not the short name
# "avro" is registered in the deployment.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def export_avro(df: DataFrame, path: str, wire_schema_json: str = S.ORDER_WIRE_SCHEMA_JSON) -> None:
    """Write uncompressed Avro container files carrying ``wire_schema_json``."""
    (df.write.format(AVRO_FORMAT).option("avroSchema", wire_schema_json)
     .option("compression", "uncompressed").mode("errorifexists").save(path))


def read_avro(spark: SparkSession, path: str,
              wire_schema_json: str = S.ORDER_WIRE_SCHEMA_JSON) -> DataFrame:
    """Read Avro container files under the given reader schema."""
    return spark.read.format(AVRO_FORMAT).option("avroSchema", wire_schema_json).load(path)


def json_view(pings: DataFrame) -> DataFrame:
    """Ping columns with both times as epoch milliseconds, the JSON export's shape."""
    return pings.select(*[F.unix_millis(c).alias(c) if c in ("event_time", "ingestion_time")
                          else F.col(c) for c in S.PING_COLUMNS])


def json_schema() -> T.StructType:
    """Read schema of exported ping JSON Lines."""
    return T.StructType([
        T.StructField(n, T.LongType() if n in ("event_time", "ingestion_time") else t, True)
        for n, t, _ in S.PING_FIELDS])


def export_json(pings: DataFrame, path: str) -> None:
    """Write pings as JSON Lines with epoch-millisecond times (null fields are omitted)."""
    json_view(pings).write.mode("errorifexists").json(path)


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """Read exported ping JSON Lines with an explicit schema (no inference)."""
    return spark.read.schema(json_schema()).json(path)


def recent_file_paths(spark: SparkSession, folder: str, max_files: int = 200,
                      glob: str = "*.parquet") -> list[str]:
    """Paths of the newest ``max_files`` non-empty files under ``folder`` by modification time.

    Only file metadata is read (the binary file source prunes the content column); at most
    ``max_files`` paths reach the driver.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
               .option("recursiveFileLookup", "true").load(folder)
               .select("path", "modificationTime", "length"))
    newest = (listing.filter(F.col("length") > 0)
              .orderBy(F.col("modificationTime").desc(), F.col("path")).limit(max_files))
    return [r["path"] for r in newest.collect()]


def scan_recent_files(spark: SparkSession, folder: str, max_files: int = 200,
                      glob: str = "*.parquet", schema: T.StructType | None = None) -> DataFrame:
    """Read only the newest ``max_files`` non-empty Parquet files of a landed folder, as the live
    dashboard does for quick counts. Use :func:`scan_landed` for the complete table."""
    paths = recent_file_paths(spark, folder, max_files, glob)
    if not paths:
        if schema is None:
            raise ValueError(f"no non-empty files match {glob} under {folder}")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def write_by_date(df: DataFrame, path: str) -> None:
    """Write events as a Parquet table partitioned by the UTC date of ``event_time``.

    Every column stays in the files, and the date is an extra column ``event_date``: Spark would turn an
    empty string in a partition folder into a null. Each day gets files of a good size.
    """
    dated = df.withColumn("event_date", utc_date("event_time"))
    dated.hint("rebalance", "event_date").write.mode("errorifexists").partitionBy("event_date").parquet(path)


def scan_landed(spark: SparkSession, path: str, where: str | None = None) -> DataFrame:
    """Read a landed table back, optionally filtered (the filter is pushed into the scan)."""
    df = spark.read.parquet(path)
    return df.filter(where) if where else df


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a file stream: new files of the table become new rows.

    ``<folder>/<name>.parquet`` may be a folder of part files or a single file, on any file system:
    the pattern matches the table's name alone, and a stream accepts a file only by pattern.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
