"""What tasks on other machines need: the package itself, and results kept in the shared folder."""

from __future__ import annotations

import pathlib
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

import salesmart
from salesmart.session import checkpoint_root

_equipped: set[str] = set()


def equip_workers(spark: SparkSession) -> None:
    """Send this package to the Python workers, so that they need no installation of it. Once per application."""
    app = spark.sparkContext.applicationId
    if app not in _equipped:
        package = pathlib.Path(salesmart.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(archive)
        _equipped.add(app)


def staged(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to the shared checkpoint folder and read it from there.

    The rows survive the loss of any executor, and later uses do not compute
    them again. Keep the columns few: texts are better read again from their source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """Address of a new folder, not yet made, beside the checkpoints that all executors reach."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
