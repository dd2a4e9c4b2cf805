"""Walk Spark physical plans to check where windows and Python functions get their rows.

A window (and an Arrow-batched Python function) is only cheap at scale when
its input is already reduced: an aggregate, a top-k, a literal table or a
checkpointed table whose size the operator checked.  If the walk down from
such a node reaches a file scan first, the node would see raw fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# nodes whose output is bounded by groups, by a limit, or by a checked checkpoint
BOUNDED = {"HashAggregateExec", "ObjectHashAggregateExec", "SortAggregateExec", "TakeOrderedAndProjectExec",
           "GlobalLimitExec", "CollectLimitExec", "LocalTableScanExec", "RDDScanExec"}
RAW = {"FileSourceScanExec", "BatchScanExec", "InMemoryTableScanExec"}
WINDOWS = {"WindowExec", "WindowGroupLimitExec"}
PYTHON = {"ArrowEvalPythonExec", "BatchEvalPythonExec", "MapInPandasExec", "FlatMapGroupsInPandasExec",
          "FlatMapCoGroupsInPandasExec", "AggregateInPandasExec", "WindowInPandasExec", "ArrowWindowPythonExec"}


def _name(node) -> str:
    return node.getClass().getSimpleName()


def _children(node) -> list:
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def physical_plan(df: DataFrame):
    """The physical plan before adaptive re-planning (stable, and built without running the query)."""
    plan = df._jdf.queryExecution().executedPlan()
    return plan.inputPlan() if _name(plan) == "AdaptiveSparkPlanExec" else plan


def reaches_raw_rows(node) -> bool:
    """True when some path below ``node`` meets a scan before any bounding node."""
    for child in _children(node):
        name = _name(child)
        if name in RAW:
            return True
        if name in BOUNDED:
            continue
        if reaches_raw_rows(child):
            return True
    return False


def unreduced_nodes(df: DataFrame) -> list[str]:
    """Window and Python nodes of ``df``'s plan whose input is raw scanned rows."""
    found = []

    def walk(node):
        if _name(node) in WINDOWS | PYTHON and reaches_raw_rows(node):
            found.append(node.simpleString(200))
        for child in _children(node):
            walk(child)

    walk(physical_plan(df))
    return found


def scans(df: DataFrame) -> list[tuple[str, str, str]]:
    """(table file, read schema, pushed filters) for every Parquet scan of ``df``'s plan."""
    out = []

    def walk(node):
        if _name(node) == "FileSourceScanExec":
            meta = node.metadata()
            path = str(meta.get("Location").get()) if meta.contains("Location") else ""
            out.append((path, str(meta.get("ReadSchema").get()),
                        str(meta.get("PushedFilters").get()) if meta.contains("PushedFilters") else ""))
        for child in _children(node):
            walk(child)

    walk(physical_plan(df))
    return out


def node_names(df: DataFrame) -> list[str]:
    """Class names of every node of ``df``'s physical plan."""
    out = []

    def walk(node):
        out.append(_name(node))
        for child in _children(node):
            walk(child)

    walk(physical_plan(df))
    return out
