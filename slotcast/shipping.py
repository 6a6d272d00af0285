"""Distribute this package to the executors for the few steps that run Python on them."""

from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

from slotcast.sources.files import ScratchFolder
from slotcast.sources.storage import shared_folder

_PACKAGE = Path(__file__).parent
_ARCHIVE = "slotcast-code.zip"


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it with ``addPyFile``, once per application.

    A package that is itself imported from an archive was already shipped by ``spark-submit``.
    """
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    folder = ScratchFolder(spark, shared_folder(spark))
    folder.publish(_ARCHIVE, buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{_ARCHIVE}")
