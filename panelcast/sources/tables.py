"""Declared schemas of the raw tables, typed readers and table sinks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.columns import parse_date, parse_flag, parse_number, parse_timestamp

_D = T.DoubleType()

SCHEMAS: dict[str, T.StructType] = {
    "weekly_sales": T.StructType([
        T.StructField("Store", T.LongType()),
        T.StructField("Dept", T.IntegerType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Weekly_Sales", _D),
        T.StructField("IsHoliday", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    "forecast_requests": T.StructType([
        T.StructField("Store", T.LongType()),
        T.StructField("Dept", T.IntegerType()),
        T.StructField("Date", T.DateType()),
        T.StructField("IsHoliday", T.BooleanType()),
    ]),
    "submission_template": T.StructType([
        T.StructField("Id", T.StringType()),
        T.StructField("Weekly_Sales", _D),
    ]),
    "store_features": T.StructType(
        [T.StructField("Store", T.LongType()), T.StructField("Date", T.DateType())]
        + [T.StructField(c, _D) for c in (
            "Temperature", "Fuel_Price", "MarkDown1", "MarkDown2", "MarkDown3",
            "MarkDown4", "MarkDown5", "CPI", "Unemployment")]
        + [T.StructField("IsHoliday", T.BooleanType())]
    ),
    "stores": T.StructType([
        T.StructField("Store", T.LongType()),
        T.StructField("Type", T.StringType()),
        T.StructField("Size", T.IntegerType()),
    ]),
    "holiday_calendar": T.StructType([
        T.StructField("holiday", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("lower_window", T.IntegerType()),
        T.StructField("upper_window", T.IntegerType()),
    ]),
}

TABLE_NAMES = tuple(SCHEMAS)


class MissingTablesError(FileNotFoundError):
    """Raised once, naming every table absent from a folder."""

    def __init__(self, missing: list[str], folder: str):
        self.missing = list(missing)
        super().__init__(f"missing tables in {folder}: {', '.join(missing)}")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (Parquet)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw table from CSV with a header, its declared schema and NA as missing."""
    return (spark.read.schema(SCHEMAS[name]).option("header", True)
            .option("nullValue", "NA").option("nanValue", "NaN").csv(path))


def read_sales_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a sales feed delivered as comma-separated text under a header.

    Dates are yyyy-MM-dd, load times carry microseconds and no time zone, missing sales are
    NA. A line or value that cannot be read stops the job instead of becoming null.
    """
    schema = SCHEMAS["weekly_sales"]
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    parse = {T.DateType: parse_date, T.TimestampNTZType: parse_timestamp, T.BooleanType: parse_flag}
    lines = spark.read.schema(text).option("header", True).option("enforceSchema", False).option("mode", "FAILFAST").csv(path)
    return lines.select(*[(parse[type(f.dataType)](f.name) if type(f.dataType) in parse else parse_number(f.name, f.dataType.simpleString()))
                          .alias(f.name) for f in schema.fields])


def load_tables(spark: SparkSession, data_dir: str,
                names: tuple[str, ...] = TABLE_NAMES) -> dict[str, DataFrame]:
    """Read every named table; raise one error listing all that are absent."""
    frames, missing = {}, []
    for name in names:
        try:
            frames[name] = read_table(spark, data_dir, name)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc).lower():
                missing.append(name)
            else:
                raise
    if missing:
        raise MissingTablesError(missing, data_dir)
    return frames


def table_census(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table: name, row count as read, column count and names.

    Each count is its own aggregate over the table's scan.
    """
    parts = []
    for name, df in frames.items():
        cols = df.columns
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("name"),
                F.col("rows").cast("bigint").alias("rows"),
                F.lit(len(cols)).cast("int").alias("columns"),
                F.lit(", ".join(cols)).alias("column_names"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a new folder; refuses to replace an existing one.

    CSV gets a header, ``NA`` for missing values and ``NaN`` for NaN, the
    conventions ``read_csv_table`` reads back; surrounding spaces are kept.
    """
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        (writer.option("header", True).option("nullValue", "NA").option("nanValue", "NaN")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        writer.format(fmt).save(path)
    return path
