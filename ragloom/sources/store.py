"""Where jobs keep what they write: the shared folder and versioned tables.

Jobs materialise intermediate results once (so external calls and pinned
inputs are never evaluated twice) and write their outputs as tables. Both go
under the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach. Only a local session without that setting gets a private
temporary folder.

A versioned table is a folder with one Parquet folder per version, so an empty
version keeps its schema, and old versions stay readable for change feeds and
restarts. A version counts once its write has finished.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up once per session."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ragloom-"))
    return sc.getCheckpointDir()


def new_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts lineage and pins the result: later actions reuse the written rows
    instead of recomputing them, which matters for external calls and for
    inputs that may change while a job runs. Survives executor loss, unlike
    a cache.
    """
    spark = df.sparkSession
    path = new_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


class VersionedTable:
    """A Parquet table with numbered versions, one folder per version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def exists(self) -> bool:
        return bool(self.versions())

    def versions(self) -> list[int]:
        if not path_exists(self.spark, self.path):
            return []
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [str(f.getPath().getName()) for f in fs.listStatus(hpath)]
        found = [int(n.removeprefix("version=")) for n in names if n.startswith("version=")]
        return sorted(v for v in found if path_exists(self.spark, f"{self._folder(v)}/_SUCCESS"))

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of one version, the latest by default."""
        if version is None:
            version = self.latest_version()
        if version is None:
            raise FileNotFoundError(f"table {self.path} does not exist")
        return self.spark.read.parquet(self._folder(version))

    def write_version(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number. What a
        failed write left under that number is replaced."""
        latest = self.latest_version()
        nxt = 0 if latest is None else latest + 1
        df.write.mode("overwrite").parquet(self._folder(nxt))
        return nxt

    def append(self, df: DataFrame) -> int:
        """Add rows to the latest version, or write them as the first one.

        Only the new rows are written. Spark adds them when the write succeeds,
        or not at all.
        """
        latest = self.latest_version()
        if latest is None:
            return self.write_version(df)
        df.write.mode("append").parquet(self._folder(latest))
        return latest

    def create_if_missing(self, df: DataFrame) -> bool:
        """Write ``df`` as version 0 when the table does not exist yet."""
        if self.exists():
            return False
        self.write_version(df)
        return True

    def is_empty(self) -> bool:
        return not self.exists() or self.read().isEmpty()


def load_if_empty(table: VersionedTable, build) -> tuple[DataFrame, bool]:
    """Write ``build()`` as a new version only when ``table`` is missing or
    empty; otherwise leave it. Returns the table's rows and whether it wrote.
    ``build`` is only called when a write is due."""
    if not table.is_empty():
        return table.read(), False
    table.write_version(build())
    return table.read(), True


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``ragloom`` importable in Python workers, once per application.

    Python UDF stages unpickle functions of this package on executors, so the
    package is zipped from its source folder into the shared folder and added
    with ``addPyFile``; Spark distributes the file to every executor.
    Clusters that install the package on their executors can skip this by
    setting ``ragloom.shipPackage=false``.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if sc.getConf().get("ragloom.shipPackage", "true").lower() == "false":
        _SHIPPED.add(app)
        return
    pkg = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = os.path.dirname(pkg)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in os.walk(pkg):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in sorted(files):
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, root))
    target = f"{new_dir(spark, 'package')}/ragloom.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    out = hpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(hpath)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
