"""Publishing staging tables all at once, as numbered versions of a folder.

A load never rewrites the table it reads.  It writes the new table into a new
version folder; Spark's file commit protocol writes the ``_SUCCESS`` marker
only after every task's output is committed.  Readers take the highest version
that has the marker, so a failed or interrupted load is invisible and the
previous version stays readable.  The version name also records the last fetch
the table includes, from which the next run resumes.

A table with a key stores its versions in buckets of that key, so that the next
load joins a version without shuffling it.  A table with a name also stands in
Spark's catalog, with its column types; the name moves to each new version once
that is written, and queries on ``spark.table(name)`` see one version or the next.

Old versions, and folders of interrupted writes, are left in place; retention
is the owner's decision.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{6,})_l(-?\d+)_a(-?\d+)(?:_b(\d+))?$")

#: Marks the catalog tables whose location this module may move.
_OWNER = ("written_by", "tidemark")

#: Empty files that name a version and a later fetch which left it unchanged.
_REACHED = re.compile(r"^reached_v(\d{6,})_l(-?\d+)_a(-?\d+)$")


@dataclass(frozen=True)
class Version:
    number: int
    load_no: int
    attempt: int
    path: str
    buckets: int = 0

    @property
    def watermark(self) -> tuple[int, int]:
        return (self.load_no, self.attempt)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class VersionedTable:
    """A table stored as ``<path>/vNNNNNN_l<load>_a<attempt>[_b<buckets>]/`` Parquet folders.

    ``key`` names the columns that bucketed versions are cut by, and ``name`` (such as
    ``orders`` or ``staging.orders``) the catalog table that follows the newest version.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = (), name: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key, self.name = tuple(key), name

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self, committed: bool = True) -> list[Version]:
        """Versions, oldest first; only committed ones unless ``committed`` is false."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            m = _VERSION.match(name)
            if not m or not status.isDirectory():
                continue
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not committed or fs.exists(marker):
                found.append(Version(int(m.group(1)), int(m.group(2)), int(m.group(3)),
                                     f"{self.path}/{name}", int(m.group(4) or 0)))
        return sorted(found, key=lambda v: v.number)

    def latest(self) -> Version | None:
        """The newest committed version, with the last fetch that it is known to include."""
        versions = self.versions()
        if not versions:
            return None
        newest = versions[-1]
        fs, jvm = self._fs()
        reached = [newest.watermark]
        for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(self.path)):
            m = _REACHED.match(status.getPath().getName())
            if m and int(m.group(1)) == newest.number:
                reached.append((int(m.group(2)), int(m.group(3))))
        return replace(newest, load_no=max(reached)[0], attempt=max(reached)[1])

    def advance(self, version: Version, watermark: tuple[int, int]) -> None:
        """Notes that ``version`` also includes the fetches up to ``watermark``; no data is written."""
        fs, jvm = self._fs()
        name = f"reached_v{version.number:06d}_l{watermark[0]}_a{watermark[1]}"
        fs.createNewFile(jvm.org.apache.hadoop.fs.Path(self.path, name))

    def read(self, version: Version | None = None) -> DataFrame | None:
        version = version or self.latest()
        if version is None:
            return None
        plain = self.spark.read.parquet(version.path)
        if not (version.buckets and self.key):
            return plain
        # Only catalog tables know their buckets.  The entry is gone at once; the files stay.
        entry = self._entry()
        self._define(entry, plain.schema, version.path, version.buckets)
        bucketed = self.spark.table(entry)
        self.spark.sql(f"DROP TABLE {entry}")
        return bucketed

    @staticmethod
    def _entry() -> str:
        return f"tidemark_version_{uuid.uuid4().hex}"

    def _define(self, name: str, schema: StructType, path: str, buckets: int) -> None:
        """A catalog table over the files at ``path``."""
        columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema)
        keys = ", ".join(map(quoted, self.key))
        cut = f"CLUSTERED BY ({keys}) INTO {buckets} BUCKETS" if buckets else ""
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {cut} LOCATION '{location}' "
                       f"TBLPROPERTIES ('{_OWNER[0]}' = '{_OWNER[1]}')")

    def show(self, schema: StructType, version: Version | None = None) -> None:
        """Points the table's name at ``version``, or at no rows; without a name, does nothing.

        A table of that name that something else created is left alone, with an error.
        """
        if not self.name:
            return
        path = version.path if version else f"{self.path}/empty"
        buckets = version.buckets if version and self.key else 0
        if self.spark.catalog.tableExists(self.name):
            about = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}
            if about.get(_OWNER[0]) != _OWNER[1]:
                raise ValueError(f"the catalog already has another table {self.name}")
            known = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()}
            if self.spark.table(self.name).schema == schema and int(known.get("Num Buckets", 0)) == buckets:
                location = path.replace("\\", "\\\\").replace("'", "\\'")
                self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{location}'")
                self.spark.catalog.refreshTable(self.name)
                return
            # The columns or buckets are new, which a table in place can't follow.
            self.spark.sql(f"DROP TABLE {self.name}")
        self._define(self.name, schema, path, buckets)

    def beside(self, version: Version, what: str, make: Callable[[], DataFrame]) -> DataFrame:
        """A small table kept beside a version, such as an index of it; ``make`` gives its rows the first time."""
        fs, jvm = self._fs()
        prefix = f"{what}_v{version.number:06d}_"
        for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(self.path)):
            if status.getPath().getName().startswith(prefix) and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                return self.spark.read.parquet(f"{self.path}/{status.getPath().getName()}")
        # Each attempt has a folder of its own; an interrupted one stays unread.
        path = f"{self.path}/{prefix}{uuid.uuid4().hex}"
        make().write.parquet(path)
        return self.spark.read.parquet(path)

    def row_counts(self) -> DataFrame | None:
        """Rows of every committed version, counted in its own files; None without versions."""
        versions = self.versions()
        if not versions:
            return None
        parts = {"version": "bigint", "load_no": "int", "attempt": "int"}
        named = [F.regexp_extract("_metadata.file_path", r"/v(\d+)_l(-?\d+)_a(-?\d+)(?:_b\d+)?/[^/]*$", i)
                 .cast(kind).alias(name) for i, (name, kind) in enumerate(parts.items(), 1)]
        return (self.spark.read.parquet(*[v.path for v in versions]).select(*named)
                .groupBy(*parts).agg(F.count(F.lit(1)).alias("row_count")))

    def publish(self, df: DataFrame, watermark: tuple[int, int], buckets: int = 0) -> Version:
        """Write ``df`` as the next version; it becomes visible once fully written.

        With ``buckets``, rows are cut into so many by the table's key.

        The number is above every existing version folder, committed or left
        behind by an interrupted write, so nothing already on disk is replaced.
        """
        existing = self.versions(committed=False)
        number = (existing[-1].number + 1) if existing else 1
        name = f"v{number:06d}_l{watermark[0]}_a{watermark[1]}"
        if buckets:
            name += f"_b{buckets}"
        target = f"{self.path}/{name}"
        if buckets:
            entry = self._entry()
            df.write.bucketBy(buckets, *self.key).format("parquet").option("path", target).saveAsTable(entry)
            self.spark.sql(f"DROP TABLE {entry}")
        else:
            df.write.mode("errorifexists").parquet(target)
        version = Version(number, watermark[0], watermark[1], target, buckets)
        self.show(df.schema, version)
        return version
