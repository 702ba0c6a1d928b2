"""Views in Spark's session catalog that are refreshed on each write to a directory.

Each is a temporary view over the committed writes, so it copies no data and needs no metastore. Any job or stream in
the application that commits a write refreshes the view. A query sees the snapshot that was current when it was issued.
"""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.folders import qualify_path

# Maps (session, view name) to (qualified path, function that reads the current data in that session).
_registered_views: dict[
    tuple[SparkSession, str], tuple[str, Callable[[], DataFrame]]
] = {}
_registry_lock = Lock()


def register_view(
    spark: SparkSession, name: str, path: str, read_fn: Callable[[], DataFrame]
) -> None:
    """Create or replace the temporary view ``name`` and register it for refresh on writes to ``path``."""
    with _registry_lock:
        read_fn().createOrReplaceTempView(name)
        _registered_views[spark, name] = qualify_path(spark, path), read_fn


def unregister_view(spark: SparkSession, name: str) -> None:
    """Drop a view created by ``register_view``."""
    with _registry_lock:
        if _registered_views.pop((spark, name), None):
            spark.catalog.dropTempView(name)


def refresh_views(spark: SparkSession, path: str) -> None:
    """Refresh the views registered for ``path`` in every session of the application."""
    with _registry_lock:
        for (session, name), (view_path, read_fn) in _registered_views.items():
            if (
                session.sparkContext is spark.sparkContext
                and view_path == qualify_path(spark, path)
            ):
                read_fn().createOrReplaceTempView(name)
