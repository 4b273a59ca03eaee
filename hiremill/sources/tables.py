"""Load input tables from a data directory that holds one `<name>.parquet` file or directory per table."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hiremill.sources import filesystem
from hiremill.sources.legacy_csv import read_csv_dataset
from hiremill.sources.versioned import VersionedTable

# Tables with a fixed schema. Posting tables aren't listed, since they pass unknown columns through.
SCHEMAS = {
    "csv_files": "path string, modified_at timestamp_ntz, content string",
    "log_lines": "line_id bigint, path string, modified_at timestamp_ntz, line string",
    "search_plan": "search_no bigint, term string, place string, remote_only boolean, sites array<string>",
    "tech_tags": "name string, popularity bigint",
    "skip_words": "word string, kind string",
    "geo_cache": "location string, country string, city string",
    "geocoder_answers": """
        answer_id bigint, location string, failed boolean, address string,
        attributes struct<country: string, cntry_name: string, city: string, region: string, district: string>,
        longitude double, latitude double""",
    "province_shapes": "feature_no bigint, feature string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table from a data directory, applying its fixed schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def find_dataset(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the versioned table, plain Parquet or `.csv` file at `path`. Return None if there is no dataset."""
    table = VersionedTable(spark, path)
    if table.latest():
        return table.read()
    if not has_unversioned_data(spark, path):
        return None
    return (
        read_csv_dataset(spark, path)
        if path.endswith(".csv")
        else spark.read.parquet(filesystem.escape_glob(path))
    )


def open_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset like `find_dataset`, but raise FileNotFoundError if there is none."""
    df = find_dataset(spark, path)
    if df is None:
        raise FileNotFoundError(f"No dataset at {path}")
    return df


def has_unversioned_data(spark: SparkSession, path: str) -> bool:
    """Return True if `path` holds data other than the committed or uncommitted writes of a versioned table."""
    if not filesystem.is_folder(spark, path):
        return filesystem.exists(spark, path)
    entries = filesystem.glob(spark, f"{filesystem.escape_glob(path)}/[^_.]*")
    return any(
        not entry.rpartition("/")[2].startswith("write_id=") for entry in entries
    )


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of literal rows embedded in the query plan, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
