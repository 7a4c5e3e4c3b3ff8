"""File-system actions through the cluster's Hadoop FileSystem.

The same calls work on local disks, HDFS and object stores. They act on
metadata only (listing, renaming, marker files); data always moves through
DataFrame reads and writes.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> list[tuple[str, int]]:
    """(path, length) of every file under a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, recursive)
    out = []
    while it.hasNext():
        status = it.next()
        out.append((status.getPath().toString(), int(status.getLen())))
    return out


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a completion marker or a manifest."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_staging(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the calling job created in this run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` in one rename that replaces an existing ``dst``."""
    replace_many(spark, [(src, dst)])


def replace_many(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Replacing renames of many files through one file context (metadata calls only)."""
    if not moves:
        return
    sc = spark.sparkContext
    jvm = sc._jvm
    hfs = jvm.org.apache.hadoop.fs
    first = hfs.Path(moves[0][1])
    context = hfs.FileContext.getFileContext(first.toUri(), sc._jsc.hadoopConfiguration())
    options = sc._gateway.new_array(hfs.Options.Rename, 1)
    options[0] = hfs.Options.Rename.OVERWRITE
    made = set()
    permission = hfs.permission.FsPermission.getDirDefault()
    for src, dst in moves:
        d = hfs.Path(dst)
        parent = d.getParent()
        key = parent.toString() if parent is not None else ""
        if parent is not None and key not in made:
            context.mkdir(parent, permission, True)
            made.add(key)
        context.rename(hfs.Path(src), d, options)


ARROW_SCHEMES = ("", "file", "s3", "gs", "hdfs", "abfs")


def arrow_filesystem(uri: str):
    """A pyarrow file system and base path for ``uri`` (plain local paths included)."""
    from pyarrow import fs as pafs

    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri


def _scheme(uri: str) -> str:
    return uri.split(":", 1)[0] if ":" in uri.split("/", 1)[0] else ""


def move_on_executors(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Replacing moves of many files, run in parallel on the executors.

    Falls back to driver-side Hadoop renames for schemes pyarrow cannot open.
    """
    if not moves:
        return
    if any(_scheme(d) not in ARROW_SCHEMES or _scheme(s) not in ARROW_SCHEMES for s, d in moves):
        replace_many(spark, moves)
        return
    import pandas as pd

    def move(batches):
        for batch in batches:
            for src, dst in zip(batch["src"], batch["dst"]):
                filesystem, source = arrow_filesystem(src)
                _, target = arrow_filesystem(dst)
                parent = target.rsplit("/", 1)[0]
                filesystem.create_dir(parent, recursive=True)
                filesystem.move(source, target)
            yield pd.DataFrame({"dst": batch["dst"]})

    tasks = max(1, min(len(moves) // 64 + 1, spark.sparkContext.defaultParallelism * 4))
    plan = spark.createDataFrame(moves, "src string, dst string").repartition(tasks)
    plan.mapInPandas(move, "dst string").write.format("noop").mode("overwrite").save()
