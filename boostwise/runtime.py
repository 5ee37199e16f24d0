"""What all jobs need of a session: where output goes, lineage cuts, and this package on every executor."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.boostwise.outputDir"

_shipped: set[str] = set()


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` by a function that needs this package, which goes to the executors once for each application."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parent
        archive = os.path.join(tempfile.mkdtemp(prefix=f"{package.name}-"), f"{package.name}.zip")
        with zipfile.ZipFile(archive, "w") as out:
            for source in sorted(package.rglob("*.py")):
                out.write(source, source.relative_to(package.parent))
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
    return df.mapInArrow(function, schema)


def output_root(spark: SparkSession) -> str:
    """Folder that jobs write their tables under.

    Taken from ``spark.boostwise.outputDir`` when set, else from the session's
    warehouse folder, which a cluster places on shared storage.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(root.rstrip("/"), "boostwise")


def output_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(output_root(spark), *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The cluster names it in ``spark.checkpoint.dir``; only when it is unset is
    a folder under the output root used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    target = conf_dir or output_path(spark, "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def run_tag() -> str:
    return uuid.uuid4().hex[:12]
