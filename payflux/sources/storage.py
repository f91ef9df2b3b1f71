"""File-level helpers for partitioned Parquet tables.

Jobs that rewrite or drop partitions work only inside folders created by
this process (see :func:`payflux.session.new_work_dir`); removing anything
else is refused. Partition listing and file statistics come from the
Hadoop file system of the session, so the same code runs on a local disk
or a distributed store.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_CREATED_ROOTS: set[str] = set()


def register_created(path: str) -> str:
    """Record a folder this process created; removals are allowed below it."""
    _CREATED_ROOTS.add(path.rstrip("/"))
    return path


def is_own(path: str) -> bool:
    """True for paths below a folder that this process created."""
    p = path.rstrip("/")
    return any(p == r or p.startswith(r + "/") for r in _CREATED_ROOTS)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to overwrite an existing path this process did not create."""
    if exists(spark, path) and not is_own(path):
        raise PermissionError(f"refusing to overwrite {path!r}: not created by this job run")


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder created by this process (refuses any other path)."""
    if not is_own(path):
        raise PermissionError(f"refusing to remove {path!r}: not created by this job run")
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_partitions(spark: SparkSession, table: str, column: str) -> list[str]:
    """Values of the top-level partition column ``column`` present under ``table``."""
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    prefix = f"{column}="
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix):])
    return sorted(out)


def partition_path(table: str, column: str, value) -> str:
    return f"{table.rstrip('/')}/{column}={value}"


def tree_size(spark: SparkSession, path: str) -> int:
    """Total bytes of the files below ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())
