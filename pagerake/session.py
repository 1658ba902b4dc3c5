"""Session helpers: ship the package to executors, register the source and
table function, and find the shared folder for landed tables and checkpoints."""

from __future__ import annotations

import os
import sys
import tempfile
import uuid
import zipfile

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_SHIPPED: set[tuple[int, str]] = set()
_REGISTERED: set[int] = set()


def _zip_package(package_dir: str) -> str:
    """Zip one package directory (``.py`` files only) into a fresh folder of its own."""
    out_dir = tempfile.mkdtemp(prefix="pagerake-pyfiles-")
    name = os.path.basename(os.path.normpath(package_dir))
    target = os.path.join(out_dir, f"{name}.zip")
    root = os.path.dirname(os.path.normpath(package_dir))
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _dirs, files in os.walk(package_dir):
            for file_name in files:
                if file_name.endswith(".py"):
                    full = os.path.join(folder, file_name)
                    archive.write(full, os.path.relpath(full, root))
    return target


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Make a Python package importable in executor Python workers (once per context)."""
    sc = spark.sparkContext
    key = (sc.applicationId, os.path.abspath(package_dir))
    if key in _SHIPPED:
        return
    sc.addPyFile(_zip_package(package_dir))
    _SHIPPED.add(key)


def register(spark: SparkSession, force: bool = False) -> None:
    """Register the ``rest_api`` data source and the ``fetch_chain`` SQL table function."""
    from .operators.fetch_pages import FetchChain
    from .sources.rest_api import RestApiDataSource

    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))
    # Stream sources are unpickled before shipped files are importable; ship their code by value.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    key = (spark.sparkContext.applicationId, id(spark._jsparkSession))
    if key in _REGISTERED and not force:
        return
    spark.dataSource.register(RestApiDataSource)
    spark.udtf.register("fetch_chain", FetchChain)
    _REGISTERED.add(key)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for landed tables and stream checkpoints.

    It is read from ``spark.checkpoint.dir``.  Only when that is unset on a
    local master (tests, laptops) a fresh scratch folder is created and set.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; it holds landed tables and checkpoints")
        current = tempfile.mkdtemp(prefix="pagerake-work-")
        spark.conf.set("spark.checkpoint.dir", current)
        spark.sparkContext.setCheckpointDir(current)
    return current


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh location for one written table under the shared folder."""
    return os.path.join(work_dir(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def ship_self(spark: SparkSession) -> None:
    """Ship this package to executors; called by every job that runs Python inside tasks."""
    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))


def use_transport(spark: SparkSession, name: str, factory) -> None:
    """Make ``transport=<name>`` resolve to ``factory`` in every Python process of this session."""
    from .fetch import register_transport

    module = sys.modules.get(getattr(factory, "__module__", ""), None)
    if module is not None and not module.__name__.startswith(("requests", "urllib3")):
        cloudpickle.register_pickle_by_value(module)
    register_transport(name, factory)
    register(spark, force=True)
