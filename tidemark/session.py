"""Session helpers: the shared scratch folder and settings the jobs rely on."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
FILE_LOOKUP_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


# Folders made for local sessions without the setting, by application.
_local_roots: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Staged tables, stream checkpoints and default result folders live below it,
    so they survive the loss of an executor.  When the setting is unset on a
    local master (tests, a laptop), a fresh folder is made once per application;
    on a cluster an unset setting is an error, because a machine-local folder
    would not be visible to the other executors.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder shared by all executors"
        )
    if context.applicationId not in _local_roots:
        _local_roots[context.applicationId] = tempfile.mkdtemp(prefix="tidemark-")
    return _local_roots[context.applicationId]


def bound_file_lookup(spark: SparkSession) -> None:
    """Let few tasks look up the files of a micro-batch, unless the session says how many.

    Before it reads a micro-batch Spark looks up all its files again, by default
    in a task for each, which takes longer than reading small files.  A running
    stream follows the setting of the session that made its reader.
    """
    if spark.conf.get(FILE_LOOKUP_KEY) == "10000":
        spark.conf.set(FILE_LOOKUP_KEY, str(4 * spark.sparkContext.defaultParallelism))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name below the shared root for one run of a job."""
    return f"{shared_root(spark)}/tidemark/{purpose}/{uuid.uuid4().hex}"


def results_dir(spark: SparkSession, name: str, source: str) -> str:
    """The default result folder of a job over the tables of ``source``.

    It is the same for every run over the same tables, so reruns replace their
    own results and leave those of other inputs alone.
    """
    of_source = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/tidemark/results/{name}/{of_source}"


def to_local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Operators that run Python in tasks (grouped-map and stateful pandas
    functions) need it on every executor.  The package is zipped into the
    shared folder (through Arrow's file systems, so any scheme the cluster
    uses works) and added with ``addPyFile``, as ``--py-files`` would; an
    installed package makes this a harmless no-op.
    """
    import io
    import os
    import zipfile

    from pyarrow import fs

    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = scratch_dir(spark, "pyfiles") + "/tidemark.zip"
    if target.startswith("file:") or "://" not in target:
        filesystem, path = fs.LocalFileSystem(), to_local_path(target)
    else:
        filesystem, path = fs.FileSystem.from_uri(target)
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(path) as out:
        out.write(buffer.getvalue())
    spark.sparkContext.addPyFile(target)
    _shipped.add(app)
