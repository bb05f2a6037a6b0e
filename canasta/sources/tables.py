"""Declared schemas and readers for the Parquet tables the jobs consume.

Each table lives at ``<data_dir>/<name>.parquet``. Reading with a declared
schema fixes the types once (decimals stay exact, times stay wall-clock
``timestamp_ntz``) and lets Spark prune columns and push filters into the scan.
A missing table fails the read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

OBSERVATION_FIELDS = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("scrape_status", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("address_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("zone_type", T.StringType()),
        T.StructField("full_address", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("restaurant", T.StringType()),
        T.StructField("price_product", MONEY),
        T.StructField("delivery_fee", MONEY),
        T.StructField("service_fee", MONEY),
        T.StructField("estimated_delivery_min", T.IntegerType()),
        T.StructField("estimated_delivery_max", T.IntegerType()),
        T.StructField("discounts_active", T.ArrayType(T.StringType())),
        T.StructField("restaurant_available", T.BooleanType()),
        T.StructField("final_price_total", MONEY),
        T.StructField("screenshot_path", T.StringType()),
    ]
)

OBSERVATION_SCHEMA = T.StructType([T.StructField("snapshot_file", T.StringType())] + OBSERVATION_FIELDS.fields)

PLATFORM_SCHEMA = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("profile", T.StringType()),
        T.StructField("service_rate", T.DecimalType(6, 4)),
        T.StructField("sort_pos", T.IntegerType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("restaurant", T.StringType()),
        T.StructField("search_terms", T.ArrayType(T.StringType())),
        T.StructField("reference_price_mxn", MONEY),
        T.StructField("notes", T.StringType()),
    ]
)

ADDRESS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("zone_type", T.StringType()),
        T.StructField("full_address", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("cp", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("referencia", T.StringType()),
    ]
)

VISIT_SCHEMA = T.StructType(
    [
        T.StructField("visit_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("address_id", T.StringType()),
        T.StructField("restaurant", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("load_error", T.StringType()),
    ]
)

ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("visit_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("address_id", T.StringType()),
        T.StructField("restaurant", T.StringType()),
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("role", T.StringType()),
        T.StructField("selector_rank", T.IntegerType()),
        T.StructField("dom_pos", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

SCHEMAS = {
    "observations": OBSERVATION_SCHEMA,
    "platforms": PLATFORM_SCHEMA,
    "products": PRODUCT_SCHEMA,
    "addresses": ADDRESS_SCHEMA,
    "visits": VISIT_SCHEMA,
    "elements": ELEMENT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "platforms")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "addresses")


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visits")


def elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "elements")


def read_json_files(reader: DataFrameReader, paths: str | list[str]) -> DataFrame:
    """Records of files that hold one JSON array each or one record a line (JSON Lines), in any mix.

    Only an array has a line that starts with a bracket.
    """
    lines = SparkSession.active().read.text(paths).select(F.col("_metadata.file_path").alias("path"), F.ltrim("value").alias("line"))
    files = lines.groupBy("path").agg(F.max(F.col("line").startswith("[")).alias("array")).collect()
    return read_json_forms(reader, {row.path: row.array for row in files}) if files else reader.json(paths)


def read_json_forms(reader: DataFrameReader, arrays: dict[str, bool]) -> DataFrame:
    """Records of the files whose paths ``arrays`` names, each marked as one JSON array (true) or JSON Lines."""
    parts = []
    for array in (True, False):
        if chosen := [path for path, is_array in arrays.items() if is_array == array]:
            parts.append(reader.option("multiLine", array).json(chosen))
    return reduce(DataFrame.unionByName, parts)
