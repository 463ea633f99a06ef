"""Versioned tables: every write is a new folder, published by its commit marker.

Plain Parquet has no MERGE, so a table is a root folder holding one
sub-folder per write attempt, named ``v<version>_<attempt>``. Spark's file
commit writes ``_SUCCESS`` last; readers take, for the highest version that
has committed, its first committed attempt. A reader therefore sees the old
table or the new one, never a mix, no job overwrites the path it reads, and
nothing is ever deleted: an attempt that died before committing is simply
never read. Streaming writers use the micro-batch id as the version, so a
replayed batch finds its version committed and writes nothing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MARKER = "_SUCCESS"
_NAME = re.compile(r"^v(\d{8})_([0-9a-f]+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def attempts(spark: SparkSession, root: str) -> dict[int, list[tuple[str, bool]]]:
    """Every attempt folder under ``root`` by version: (path, committed)."""
    fs, p = _fs(spark, root)
    out: dict[int, list[tuple[str, bool]]] = {}
    if not fs.exists(p):
        return out
    for st in fs.listStatus(p):
        m = _NAME.match(st.getPath().getName())
        if st.isDirectory() and m:
            done = fs.exists(st.getPath().suffix(f"/{_MARKER}"))
            out.setdefault(int(m.group(1)), []).append((st.getPath().toString(), done))
    for v in out:
        out[v].sort()
    return out


def committed(spark: SparkSession, root: str) -> dict[int, str]:
    """Version -> path of its first committed attempt."""
    out = {}
    for v, tries in attempts(spark, root).items():
        ok = [p for p, done in tries if done]
        if ok:
            out[v] = ok[0]
    return out


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root``, ascending."""
    return sorted(committed(spark, root))


def committed_path(spark: SparkSession, root: str, version: int) -> str:
    path = committed(spark, root).get(version)
    if path is None:
        raise FileNotFoundError(f"version {version} of {root} has not committed")
    return path


def latest_path(spark: SparkSession, root: str) -> str | None:
    done = committed(spark, root)
    return done[max(done)] if done else None


def read_latest(spark: SparkSession, root: str, schema: T.StructType,
                fallback: DataFrame | None = None) -> DataFrame:
    """The newest committed version; ``fallback`` (or no rows) when there is none."""
    path = latest_path(spark, root)
    if path is None:
        return fallback if fallback is not None else spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_before(spark: SparkSession, root: str, version: int, schema: T.StructType,
                seed: DataFrame | None = None) -> DataFrame:
    """The newest committed version older than ``version`` (``seed`` or no rows if none).

    A streaming batch with id ``b`` writes version ``b + 1`` and reads the
    one before it, so a replayed batch starts from the same table as before.
    """
    done = committed(spark, root)
    older = [v for v in done if v < version]
    if not older:
        return seed if seed is not None else spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(done[max(older)])


#: Characters that Spark spells as % and two hexadecimal digits in the folder names of partitions.
_ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def partition_folder(values: dict[str, str]) -> str:
    """The folder, relative to its table, in which Spark keeps a partition."""
    return "/".join(f"{k}=" + _ESCAPED.sub(lambda m: f"%{ord(m.group()):02X}", v) for k, v in values.items())


def write_version(df: DataFrame, root: str, version: int | None = None,
                  partition_by: Sequence[str] = (), empty: Iterable[str] = ()) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns its committed path.

    ``empty`` names partition folders that shall exist even if ``df`` has no rows for them.

    Without ``version`` the next number after every existing attempt is used.
    With an explicit ``version`` that has already committed, nothing is
    written and the committed path is returned.
    """
    spark = df.sparkSession
    tries = attempts(spark, root)
    if version is None:
        version = (max(tries) + 1) if tries else 1
    else:
        done = [p for p, ok in tries.get(version, []) if ok]
        if done:
            return done[0]
    path = f"{root.rstrip('/')}/v{version:08d}_{uuid.uuid4().hex[:12]}"
    for folder in empty:
        fs, p = _fs(spark, f"{path}/{folder}")
        fs.mkdirs(p)
    writer = df.write.mode("append")  # the folder is new: its name is a fresh attempt's
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return committed_path(spark, root, version)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key has no update, plus every update row, whole.

    An update replaces the stored row entirely (a NULL overwrites a value)
    and nothing is deleted. Both sides are joined on the key; the optimizer
    broadcasts the update side when its measured size is small, as it is for
    a refresh that rewrites a few rows per series.
    """
    cols = target.columns
    kept = target.join(updates.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(updates.select(*cols))


def upsert_version(spark: SparkSession, root: str, updates: DataFrame, keys: Sequence[str],
                   schema: T.StructType, seed: DataFrame | None = None,
                   version: int | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Upsert ``updates`` into the versioned table at ``root`` in one atomic write.

    The current version (or ``seed`` when the table has none yet) is read,
    merged and written as the next version; the written data is returned.
    """
    current = read_latest(spark, root, schema, seed)
    merged = upsert(current.select(*schema.fieldNames()), updates, keys)
    path = write_version(merged, root, version, partition_by)
    return spark.read.schema(schema).parquet(path)
