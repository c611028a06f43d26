"""Read landed trip CSV files, matching each file's columns by its own header.

Files in one landing area may list their columns in different orders. The
header of every file is read on its own: the file listing is metadata only and
Spark tasks read just the first line of each file, so this costs about a
kilobyte per file. All data lines are then read in one splittable scan as rows
of positional text fields. Each is joined to what its file's header says of the
places of the columns, a table of one row per file that is sent to every task.
"""

from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources.files import filesystem
from farebox.sources.tables import RAW_TRIP_SCHEMA


def _typed(text: Column, data_type: T.DataType) -> Column:
    """Text to the column's type; empty text and NaN are null, integral text like '1.0' is accepted."""
    text = F.when(text != "", text)
    if isinstance(data_type, T.StringType):
        return text
    as_double = F.nanvl(text.try_cast("double"), F.lit(None).cast("double"))
    if isinstance(data_type, T.DoubleType):
        return as_double
    return F.coalesce(text.try_cast(data_type), F.when(as_double == F.floor(as_double), as_double.try_cast(data_type)))


def _first_lines(batches):
    for pdf in batches:
        names, headers = [], []
        for path in pdf["path"]:
            fs, local = filesystem(unquote(path))
            with fs.open_input_stream(local) as stream:
                head = b""
                while b"\n" not in head:
                    chunk = stream.read(4096)
                    if not chunk:
                        break
                    head += chunk
            names.append(local.rsplit("/", 1)[-1])
            headers.append(head.split(b"\n", 1)[0].decode("utf-8").rstrip("\r"))
        yield pd.DataFrame({"source_file": names, "header": headers})


def file_headers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """(source_file, header fields) for every .csv file in landing_dir, reading only first lines."""
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(landing_dir).select("path")
    )
    headers = listing.mapInPandas(_first_lines, "source_file string, header string")
    return headers.select("source_file", F.split("header", ",").alias("_header"))


def _landed_fields(spark: SparkSession, landing_dir: str, headers: DataFrame, line_breaks: bool) -> DataFrame:
    """One row per data line: _fields (its texts by position), source_file, the columns of `headers` and _place.

    _place orders the lines of a file from top to bottom: the part of the file that a
    task reads, then the task's own running number. So the order is the same however
    Spark splits the files. A line with more fields than its header fails the
    read, since its values cannot be told apart.
    """
    widest = headers.agg(F.max(F.size("_header"))).first()[0] or 1
    names = [f"_c{i}" for i in range(widest)]
    # With one field more than any header has, Spark takes good lines for short ones and keeps their text in _line.
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*names, "_surplus", "_line"]])
    lines = (
        spark.read.schema(schema)
        .option("header", False)
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("columnNameOfCorruptRecord", "_line")
        .option("pathGlobFilter", "*.csv")
        .csv(landing_dir)
    )
    place = F.struct(F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("line"))
    rows = lines.select(F.array(*names, "_surplus").alias("_fields"), "_line", F.col("_metadata.file_name").alias("source_file"), place.alias("_place"))
    rows = rows.join(F.broadcast(headers), "source_file")
    first, second = F.get("_fields", F.lit(0)), F.get("_fields", F.lit(1))
    maybe_header = first.eqNullSafe(F.get("_header", F.lit(0))) & second.eqNullSafe(F.get("_header", F.lit(1)))
    is_header = F.when(maybe_header, F.slice("_fields", 1, F.size("_header")) == F.col("_header")).otherwise(F.lit(False))
    # An empty surplus field reads as null, so commas are counted. Those inside quotes are left out only if they could matter.
    def longer(text: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(","))) >= F.size("_header")

    too_long = F.col("_line").isNull() | (longer(F.col("_line")) & longer(F.regexp_replace("_line", '"[^"]*+"', "")))
    broken = F.raise_error(F.concat(F.lit("more fields than the header has in a line of "), "source_file")).cast("boolean")
    return rows.where(~is_header).where(F.when(too_long, broken).otherwise(F.lit(True)))


def _landed_columns(spark: SparkSession, landing_dir: str, headers: DataFrame, columns: dict[str, tuple[str, T.DataType]], line_breaks: bool) -> DataFrame:
    """source_file, _place and the given columns of every data line, by their names in the files and their types.

    A column that a file lacks is null there. Where the columns lie is found once per
    file. Those of one type are converted together, as an array: an expression for each
    would make a method too long for the JVM to compile.
    """
    types = {data_type.typeName(): data_type for _, data_type in columns.values()}
    of_type = {kind: [c for c, (_, data_type) in columns.items() if data_type == types[kind]] for kind in types}
    places = {kind: F.array(*(F.array_position("_header", F.lit(columns[c][0])).cast("int") - 1 for c in of_type[kind])) for kind in types}
    rows = _landed_fields(spark, landing_dir, headers.withColumns({f"_{kind}_at": at for kind, at in places.items()}), line_breaks)

    def values(kind: str) -> Column:
        return F.transform(f"_{kind}_at", lambda at: _typed(F.get("_fields", at), types[kind])).alias(f"_{kind}")

    rows = rows.select("source_file", "_place", *map(values, types))
    return rows.select("source_file", "_place", *(F.get(f"_{t.typeName()}", F.lit(of_type[t.typeName()].index(c))).alias(c) for c, (_, t) in columns.items()))


def read_raw_trips(spark: SparkSession, landing_dir: str, line_breaks: bool = False) -> DataFrame:
    """Every data line of every landed .csv file (case-sensitive suffix) as a typed raw trip row.

    source_file is the file's name. Files not ending in .csv are ignored. Quotes
    inside quoted text are doubled, as CSV writers do. A line with more fields than its
    file's header fails the read. With line_breaks, quoted text may span lines; Spark
    then reads each file in one task, so leave it off for very large files.
    """
    columns = {f.name: (f.name, f.dataType) for f in RAW_TRIP_SCHEMA.fields if f.name != "source_file"}
    return _landed_columns(spark, landing_dir, file_headers(spark, landing_dir), columns, line_breaks).select(*RAW_TRIP_SCHEMA.names)


def read_published_trips(
    spark: SparkSession, landing_dir: str, line_breaks: bool = False, reserved: tuple[str, ...] = ()
) -> tuple[DataFrame, dict[str, str]]:
    """Trip files as they are published: no row_id, and perhaps columns that are not known here.

    Returns the typed rows, with source_order (file name, then place in the file) instead
    of row_id, and the unknown columns as texts. Those keep their names unless
    Spark would confuse them with a known or reserved one; the second result maps
    the rows' column names to the names in the files.
    """
    headers = file_headers(spark, landing_dir)
    known = {f.name for f in RAW_TRIP_SCHEMA.fields}
    listed = headers.select(F.explode("_header").alias("name")).distinct().orderBy("name")
    unknown, taken = {}, {name.lower() for name in (*known, *reserved, "source_order")}
    for (name,) in listed.where(~F.col("name").isin(*known)).collect():
        column = name
        while column.lower() in taken:
            column += "_text"
        taken.add(column.lower())
        unknown[column] = name
    columns = {f.name: (f.name, f.dataType) for f in RAW_TRIP_SCHEMA.fields if f.name not in ("row_id", "source_file")}
    columns |= {column: (name, T.StringType()) for column, name in unknown.items()}
    rows = _landed_columns(spark, landing_dir, headers, columns, line_breaks)
    return rows.select(F.struct("source_file", "_place").alias("source_order"), "source_file", *(F.col(f"`{c}`") for c in columns)), unknown
