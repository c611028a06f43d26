"""Writing results: Parquet datasets, catalog tables that switch to a new dataset in one step, and ordered CSV files."""

from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.sources.files import filesystem


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write df as a Parquet dataset, replacing the folder, and return the written rows read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Make the catalog table show a written Parquet dataset instead of what it showed before.

    No row is copied. A table with the same columns only changes its location, in one
    step, so readers see the old dataset or the new one, each whole. A table with
    other columns is created anew.
    """
    columns = spark.read.parquet(path).schema
    if spark.catalog.tableExists(table) and spark.read.table(table).schema == columns:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=path, source="parquet")
    return spark.read.table(table)


def refresh_table(spark: SparkSession, rows: DataFrame, table: str, path: str, batch_rows: int = 0) -> DataFrame:
    """Load rows into a catalog table as a full refresh.

    The rows are read once and written to a new folder, in files of at most
    `batch_rows` rows if that is given. The table switches to the folder when all of
    them are there. So a failed or stopped load leaves the table as it was, and a
    later load starts afresh.
    """
    rows.write.mode("errorifexists").option("maxRecordsPerFile", batch_rows).parquet(path)
    return publish_table(spark, table, path)


def write_ordered_csv(rows: DataFrame, path: str, columns: list[str], *order: str) -> str:
    """Write columns of a small table as one CSV file with a header line, its lines in the given order.

    All rows pass through one task, so this is for summaries. Spark writes a folder
    beside the file first, and the finished file then takes its name, so readers never
    meet half a file.
    """
    ordered = rows.repartition(1).sortWithinPartitions(*order).select(*columns)
    ordered.write.mode("overwrite").option("header", True).option("escape", '"').csv(f"{path}-parts")
    fs, parts = filesystem(f"{path}-parts")
    (part,) = (f.path for f in fs.get_file_info(FileSelector(parts)) if f.path.endswith(".csv"))
    fs.move(part, filesystem(path)[1])
    return path


def read_ordered_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a summary's CSV file back, with line_no, the place of each data line from 1."""
    lines = spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    return lines.withColumn("place", place).withColumn("line_no", F.row_number().over(Window.orderBy("place")).cast("bigint")).drop("place")
