"""Raw shop tables: declared schemas, loading, and the load-log row counts.

Each raw table is one Parquet dataset named ``<raw_dir>/<table>.parquet``.
Tables are read with their declared column types, so a drifting file fails at
read time instead of producing silently re-typed marts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_TABLES = ("users", "products", "shop_orders", "order_items", "web_events")

_TS = T.TimestampNTZType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "users": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("email", T.StringType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("gender", T.StringType()),
            T.StructField("age", T.IntegerType()),
            T.StructField("country", T.StringType()),
            T.StructField("traffic_source", T.StringType()),
            T.StructField("created_at", _TS),
        ]
    ),
    "products": T.StructType(
        [
            T.StructField("product_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("brand", T.StringType()),
            T.StructField("cost", T.DoubleType()),
            T.StructField("retail_price", T.DoubleType()),
        ]
    ),
    "shop_orders": T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("status", T.StringType()),
            T.StructField("created_at", _TS),
            T.StructField("device", T.StringType()),
            T.StructField("channel", T.StringType()),
        ]
    ),
    "order_items": T.StructType(
        [
            T.StructField("order_item_id", T.LongType()),
            T.StructField("order_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("category", T.StringType()),
            T.StructField("created_at", _TS),
            T.StructField("status", T.StringType()),
            T.StructField("retail_price", T.DoubleType()),
            T.StructField("sale_price", T.DoubleType()),
            T.StructField("cost", T.DoubleType()),
            T.StructField("discount_pct", T.DoubleType()),
        ]
    ),
    "event_deliveries": T.StructType(
        [
            T.StructField("delivery_id", T.LongType()),
            T.StructField("event_id", T.LongType()),
            T.StructField("received_at", _TS),
        ]
    ),
    "web_events": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("session_id", T.LongType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("device", T.StringType()),
            T.StructField("channel", T.StringType()),
            T.StructField("occurred_at", _TS),
        ]
    ),
}


class MissingInputError(FileNotFoundError):
    """A raw input table could not be found; nothing has been written."""


@dataclass(frozen=True)
class RawTables:
    users: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame
    web_events: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}


def raw_path(raw_dir: str, table: str) -> str:
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def read_raw_table(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema; fail naming the file if it is absent."""
    path = raw_path(raw_dir, table)
    try:
        return spark.read.schema(RAW_SCHEMAS[table]).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(f"raw input table '{table}' not found at {path}") from exc
        raise


def read_raw(spark: SparkSession, raw_dir: str) -> RawTables:
    """Open all five raw tables; every file is checked before any work starts."""
    frames = {t: read_raw_table(spark, raw_dir, t) for t in RAW_TABLES}
    return RawTables(**frames)


def input_version(spark: SparkSession, raw_dir: str) -> tuple:
    """Changes whenever a file of the raw tables is added, removed or rewritten."""
    paths = [raw_path(raw_dir, table) for table in RAW_TABLES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = F.xxhash64("path", "modificationTime", "length").cast("decimal(20,0)")
    return raw_dir, *files.agg(F.count(F.lit(1)), F.sum(state)).first()


def raw_row_counts(raw: RawTables) -> DataFrame:
    """One row per raw table with its stored row count (repeats and null rows included)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count")
        )
        for name, df in raw.as_dict().items()
    ]
    return reduce(DataFrame.unionByName, parts)
