"""Access to source tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slotcast.sources.files import Folder
from slotcast.sources.schemas import TABLE_SCHEMAS
from slotcast.sources.storage import output_folder, write_tables


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named source tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]


def save_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Write tables derived from ``data_dir`` so that ``out_dir`` can be another job's source."""
    out_dir = output_folder(spark, out_dir, "snapshot")
    if Folder(spark, out_dir).uri() == Folder(spark, data_dir).uri():
        raise ValueError(
            "out_dir must differ from data_dir; source tables are never overwritten"
        )
    written = write_tables(
        {f"{name}.parquet": df for name, df in tables.items()}, out_dir
    )
    return dict(zip(tables, written.values(), strict=True))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a file stream, processing the oldest files first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or glob; the braces turn a single file path into a glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def check_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise :class:`SchemaMismatch` if a declared column is missing or has the wrong type.

    Reading with a declared schema would silently fill a missing column with nulls.
    """
    actual = dict(spark.read.parquet(f"{data_dir}/{name}.parquet").dtypes)
    expected = {
        f.name: f.dataType.simpleString()
        for f in StructType.fromDDL(TABLE_SCHEMAS[name])
    }
    mismatches = [
        f"{column} should be {dtype} but is {actual.get(column, 'missing')}"
        for column, dtype in expected.items()
        if actual.get(column) != dtype
    ]
    if mismatches:
        raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)
