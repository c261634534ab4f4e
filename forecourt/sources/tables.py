"""Schemas and readers for the input tables, each a Parquet file or folder named `<table>.parquet` in a data folder."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.domain import listing_schema

SCHEMAS = {
    "car_listings": f"{listing_schema()}, arrived_at timestamp_ntz",
    "landing_files": "file_path string, arrived_at timestamp_ntz, content string",
    "dim_concession": (
        "concession_id string, concession_name string, city string, region string, country string, "
        "group_id string, group_name string, size string"
    ),
    "dim_concession_group": "group_id string, group_name string, regions array<string>",
    "dim_model": (
        "model_id string, brand string, model string, version string, segment string, "
        "price_min bigint, price_max bigint, year_min bigint, year_max bigint"
    ),
    "user_group_mapping": "user_or_group string, group_id string, group_name string, is_admin boolean",
    "mapping_changes": (
        "change_id bigint, change_kind string, user_or_group string, group_id string, group_name string, "
        "is_admin boolean, changed_at timestamp_ntz"
    ),
    "directory_members": "member_name string, member_type string, directory_group string",
    "sp_group_mapping": "sp_role string, group_id string",
    "billing_usage": (
        "record_id bigint, sku_name string, billing_origin_product string, usage_quantity decimal(18,6), "
        "usage_start_time timestamp_ntz, usage_date date, custom_tags map<string,string>, "
        "usage_metadata struct<dlt_pipeline_id:string,job_id:string>"
    ),
    "list_prices": (
        "sku_name string, price_start_time timestamp_ntz, price_end_time timestamp_ntz, "
        "pricing struct<default:decimal(10,4)>"
    ),
    "etl_flows": "pipeline_id string, name string, tags map<string,string>, change_time timestamp_ntz",
}

FILE_STREAM_OPTIONS = {
    # By default a stream skips files a week older than the newest it has seen, such as copies with a preserved mtime.
    "maxFileAge": "36500d",
    # Limits reprocessing after a failure and the per-file state held by a micro-batch.
    "maxFilesPerTrigger": 50_000,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an append-only input table as a file stream."""
    # File streams require a folder or a glob. Using a glob lets the path match a single file too.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**FILE_STREAM_OPTIONS)
        .parquet(path_glob)
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or job results, embedded in the plan to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
