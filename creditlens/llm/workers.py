"""Makes this package importable in Spark's Python workers."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import creditlens

_ARCHIVE = "creditlens-workers.zip"


def ship_package(spark: SparkSession) -> None:
    """Send the package's modules to the executors, once per application."""
    context = spark.sparkContext
    if _ARCHIVE in context._python_includes:
        return
    root = Path(creditlens.__file__).parent
    path = Path(tempfile.mkdtemp(prefix="creditlens-")) / _ARCHIVE
    with zipfile.ZipFile(path, "w") as archive:
        for module in sorted(root.rglob("*.py")):
            archive.write(module, module.relative_to(root.parent))
    context.addPyFile(str(path))
