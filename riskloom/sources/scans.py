"""Scan metrics for measuring how much of a table a query actually read."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from riskloom.session import checkpoint
from riskloom.sources.folders import qualify_path


def materialize_with_scan_count(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with the number of rows scanned from the files under ``path``.

    The count is the scans' ``numOutputRows`` metric: all rows in the row groups and pages that Parquet could not skip.
    """
    checkpointed_df = checkpoint(df)
    prefix = f"{qualify_path(df.sparkSession, path)}/"
    scans = _iter_file_scans(df._jdf.queryExecution().executedPlan())
    matching_scans = (
        scan
        for scan in scans
        if scan.relation().location().rootPaths().mkString().startswith(prefix)
    )
    return checkpointed_df, sum(
        scan.metrics().apply("numOutputRows").value() for scan in matching_scans
    )


def _iter_file_scans(plan: JavaObject) -> Iterator[JavaObject]:
    node_type = plan.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        yield plan
    elif node_type == "AdaptiveSparkPlanExec":
        yield from _iter_file_scans(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_file_scans(plan.plan())
    else:
        children = plan.children()
        for i in range(children.size()):
            yield from _iter_file_scans(children.apply(i))
