"""Land raw files once: copy a source folder into an empty landing area.

The listing runs on the driver (metadata only); the bytes are copied by Spark
tasks, one file per task at most, through pyarrow's file systems, so local,
HDFS and object-store paths all work. Files are first copied into a hidden
staging folder inside the target, which is renamed once every copy has
succeeded. Only then are they moved into place. A run that stops earlier leaves
no data files, and one that stops during the moves is completed by the next.
"""

import uuid

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from farebox.sources.files import filesystem as _fs


def _data_files(filesystem, folder: str) -> list:
    """Regular files directly in folder, except hidden entries (names starting with '.')."""
    info = filesystem.get_file_info(folder)
    if info.type == pafs.FileType.NotFound:
        return []
    entries = filesystem.get_file_info(pafs.FileSelector(folder, recursive=False))
    return [e for e in entries if e.type == pafs.FileType.File and not e.base_name.startswith(".")]


def _copy_partition(batches):
    for pdf in batches:
        copied = []
        for src, dst in zip(pdf["src"], pdf["dst"]):
            src_fs, src_path = _fs(src)
            dst_fs, dst_path = _fs(dst)
            pafs.copy_files(src_path, dst_path, source_filesystem=src_fs, destination_filesystem=dst_fs)
            copied.append(dst_fs.get_file_info(dst_path).size)
        yield pd.DataFrame({"name": pdf["name"], "bytes": copied})


def _finish_moves(filesystem, target: str) -> int:
    """Move the files of completely copied staging folders into place, and count them."""
    if filesystem.get_file_info(target).type == pafs.FileType.NotFound:
        return 0
    moved = 0
    for folder in filesystem.get_file_info(pafs.FileSelector(target, recursive=False)):
        if folder.type == pafs.FileType.Directory and folder.base_name.startswith(".ready-"):
            for entry in _data_files(filesystem, folder.path):
                filesystem.move(entry.path, f"{target.rstrip('/')}/{entry.base_name}")
                moved += 1
    return moved


def land_raw_files(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Copy every source file into target_dir unless it already holds a data file.

    Returns one row: file_count, the data files in the target afterwards, and
    copied, true exactly when this run wrote files.
    """
    target_fs, target = _fs(target_dir)
    finished = _finish_moves(target_fs, target)
    if present := _data_files(target_fs, target):
        return spark.createDataFrame([(len(present), finished > 0)], "file_count bigint, copied boolean")
    source_fs, source = _fs(source_dir)
    names = sorted(e.base_name for e in _data_files(source_fs, source))
    staging = f"{target_dir.rstrip('/')}/.landing-{uuid.uuid4().hex}"
    _, staging_path = _fs(staging)
    target_fs.create_dir(staging_path, recursive=True)
    plan = spark.createDataFrame(
        [(n, f"{source_dir.rstrip('/')}/{n}", f"{staging}/{n}") for n in names], "name string, src string, dst string"
    )
    tasks = max(1, min(len(names), spark.sparkContext.defaultParallelism * 4))
    copied = plan.repartition(tasks, "name").mapInPandas(_copy_partition, "name string, bytes bigint")
    done = copied.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if done != len(names):
        raise RuntimeError(f"copied {done} of {len(names)} files into {target_dir}")
    ready = staging_path.replace("/.landing-", "/.ready-")
    target_fs.move(staging_path, ready)
    _finish_moves(target_fs, target)
    target_fs.delete_dir(ready)
    count = len(_data_files(target_fs, target))
    return spark.createDataFrame([(count, True)], "file_count bigint, copied boolean")
