"""Log the metrics visible to readers of an open warehouse, to track load progress and mart lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from leanseason.plans.warehouse import Warehouse
from leanseason.quality.monitoring import SOURCES, Source
from leanseason.schemas import Field, Table
from leanseason.storage.store import starts_over

_COUNT_COLUMNS = (
    "raw_rows",
    "core_rows",
    "total_rows",
    "null_count",
    "country_periods",
    "mart_rows",
    "risk_rows",
)

WATCH_LOG = Table(
    "watch_log",
    (
        Field("stage", "int"),
        Field("source", "string"),
        *(Field(name, "bigint") for name in _COUNT_COLUMNS[:3]),
        Field("last_ingested_at", "timestamp", nullable=True),
        *(Field(name, "bigint") for name in _COUNT_COLUMNS[3:]),
    ),
    key=("stage", "source"),
)

_MART_BY_SOURCE = {"prices": "prices_monthly", "indicators": "macro_indicators_annual"}
_MONITORING_VIEWS = ("source_freshness", "null_rates", "row_counts")
_STAGE_COUNT_KEY = "watched_stages"


def count_logged_stages(warehouse: Warehouse) -> int:
    return int(warehouse.monitoring.snapshot().mark(_STAGE_COUNT_KEY) or 0)


@starts_over
def log_stage(warehouse: Warehouse) -> None:
    """Append the result of :func:`read_warehouse_metrics` to the log as the next stage."""
    with warehouse.monitoring.transaction() as transaction:
        stage = int(transaction.mark(_STAGE_COUNT_KEY) or 0)
        transaction.append(
            WATCH_LOG, read_warehouse_metrics(warehouse).withColumn("stage", lit(stage))
        )
        transaction.set_mark(_STAGE_COUNT_KEY, str(stage + 1))


def read_warehouse_metrics(warehouse: Warehouse) -> DataFrame:
    """Return each source's view and mart row counts and latest ingestion time, querying by name as any reader would.

    The views are queried in one statement because Spark detects shared files only within a statement. It then
    computes the totals for a source's raw, core and freshness views in a single scan.
    """

    def count_rows(mart: str) -> Column:
        return warehouse.catalog["marts"].read(mart).agg(count("*")).scalar()

    # Each reference to a view triggers a new file listing, so reference the shared views only once, in CTEs.
    monitoring = warehouse.catalog["monitoring"]
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {monitoring.qualified(name)})"
        for name in _MONITORING_VIEWS
    )
    metrics_sql = " UNION ALL ".join(
        _view_metrics_sql(warehouse, source) for source in SOURCES
    )
    view_metrics = monitoring.spark.sql(f"WITH {ctes} {metrics_sql}")
    mart_rows = coalesce(
        *(
            when(col("source") == name, count_rows(mart))
            for name, mart in _MART_BY_SOURCE.items()
        )
    )
    return view_metrics.withColumns(
        {"mart_rows": mart_rows, "risk_rows": count_rows("risk_score_monthly")}
    )


def _view_metrics_sql(warehouse: Warehouse, source: Source) -> str:
    """Build SQL for one row of metrics from a source's raw and core views and the ``_MONITORING_VIEWS``."""
    raw_view = warehouse.catalog["raw"].qualified(source.table)
    core_view = warehouse.catalog["core"].qualified(f"core_{source.name}")
    return f"""
        SELECT '{source.name}' AS source,
            (SELECT count(*) FROM {raw_view}) AS raw_rows,
            (SELECT count(*) FROM {core_view}) AS core_rows,
            (SELECT total_rows FROM source_freshness WHERE source_table = '{source.table}') AS total_rows,
            (SELECT last_ingested_at FROM source_freshness WHERE source_table = '{source.table}') AS last_ingested_at,
            (SELECT coalesce(sum(null_count), 0) FROM null_rates WHERE source = '{source.name}') AS null_count,
            (SELECT count(*) FROM row_counts WHERE source = '{source.name}') AS country_periods
    """
