"""File-system access by path or URI (local, file:, hdfs:, s3:, gs: and others pyarrow supports)."""

from pyarrow import fs as pafs


def filesystem(path: str):
    """(file system, path within it) for a local path or a URI."""
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def exists(path: str) -> bool:
    fs, local = filesystem(path)
    return fs.get_file_info(local).type != pafs.FileType.NotFound
