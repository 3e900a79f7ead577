"""Export and import topics as JSON Lines, for transfer and processing without a broker."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtally.functions.json_values import is_parsed, parse_object
from logtally.sources.records import RECORD_SCHEMA
from logtally.sources.store import save_table

# Spark's default format would truncate timestamps to milliseconds.
_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class ParsedExport(NamedTuple):
    """An export's valid records, and its malformed lines as ``file`` and ``line`` columns."""

    records: DataFrame
    damaged: DataFrame


def export_topic(records: DataFrame, folder: str) -> None:
    """Write one JSON object per row, with all six fields. `folder` must not already exist."""
    df = records.to(StructType.fromDDL(RECORD_SCHEMA))
    df.write.options(ignoreNullFields="false", **_TIME_OPTIONS).json(folder)


def read_topic(spark: SparkSession, folder: str) -> ParsedExport:
    """Read an export. A valid line is exactly one complete JSON object matching the schema."""
    parsed = parse_object(F.col("value"), RECORD_SCHEMA, **_TIME_OPTIONS)
    # Explode a single-element array so that the filters below do not re-parse each line.
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_name").alias("file"),
        F.col("value").alias("line"),
        F.explode(F.array(parsed)).alias("record"),
    )
    is_valid = is_parsed(F.col("record"))
    return ParsedExport(
        lines.filter(is_valid).select("record.*").to(StructType.fromDDL(RECORD_SCHEMA)),
        lines.filter(~is_valid).drop("record"),
    )


def import_topic(spark: SparkSession, folder: str, quarantine_path: str) -> DataFrame:
    """Return an export's valid records and save malformed lines as a table at `quarantine_path`."""
    parsed = read_topic(spark, folder)
    save_table(parsed.damaged, quarantine_path)
    return parsed.records
