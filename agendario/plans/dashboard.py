"""Jobs that publish public dashboard data: the catalog and aggregate views, never raw logs."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendario.analytics import reliability, usage
from agendario.analytics.sketches import active_users, daily_user_sketches
from agendario.operators.catalog import eventos_futuros
from agendario.session import run_concurrently
from agendario.sources.catalog_store import CatalogStore
from agendario.sources.logs import read_full_log
from agendario.sources.schemas import ERRORS_LOG, EVENTOS, QUERIES_LOG
from agendario.sources.snapshots import Snapshot, SnapshotStore

MANIFEST = "manifest"
USER_SKETCHES = "user_sketches"


def register_views(
    catalog: DataFrame,
    log: DataFrame,
    errors: DataFrame,
    as_of: datetime,
    time_zone: str = "UTC",
) -> dict[str, DataFrame]:
    """Register the eleven dashboard views as Spark SQL temp views, and return them by name."""
    views = {
        "eventos_futuros": eventos_futuros(catalog, as_of),
        **usage.build_usage_views(log, time_zone),
        "kpi_errores_24h": reliability.kpi_errores_24h(errors, log, as_of),
        "kpi_errores_por_tipo": reliability.kpi_errores_por_tipo(errors),
        "kpi_errores_por_dia": reliability.kpi_errores_por_dia(errors, time_zone),
        "kpi_errores_por_nodo": reliability.kpi_errores_por_nodo(errors),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def publish_dashboard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime,
    time_zone: str = "UTC",
) -> DataFrame:
    """Publish the catalog and its views as a single new snapshot, and return the manifest."""
    catalog = CatalogStore(spark, input_dir, output_dir).read()
    log = read_full_log(spark, input_dir, output_dir, QUERIES_LOG)
    errors = read_full_log(spark, input_dir, output_dir, ERRORS_LOG)
    datasets = {
        EVENTOS.name: catalog,
        **register_views(catalog, log, errors, as_of, time_zone),
    }

    draft = SnapshotStore(spark, f"{output_dir}/dashboard").draft()
    run_concurrently(
        spark, *[partial(draft.write, name, df) for name, df in datasets.items()]
    )
    manifest = draft.write(MANIFEST, _build_manifest(draft, list(datasets)))
    draft.commit(as_of=as_of.isoformat())
    return manifest


def publish_active_users(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish daily user sketches, and return active user estimates based only on the sketches."""
    sketches = daily_user_sketches(
        read_full_log(spark, input_dir, output_dir, QUERIES_LOG)
    )
    store = SnapshotStore(spark, f"{output_dir}/{USER_SKETCHES}")
    return active_users(store.publish(USER_SKETCHES, sketches))


def _build_manifest(draft: Snapshot, names: list[str]) -> DataFrame:
    """Read back each dataset and build its manifest row, computing all row counts in one pass."""
    datasets = {name: draft.read(name) for name in names}
    labels_df = reduce(
        DataFrame.union, [df.select(F.lit(name)) for name, df in datasets.items()]
    )
    row_counts = dict(labels_df.toDF("dataset").groupBy("dataset").count().collect())
    entries = [
        F.struct(
            F.lit(name).alias("dataset"),
            F.lit(row_counts.get(name, 0)).cast("bigint").alias("row_count"),
            F.lit(sorted(df.columns)).alias("column_names"),
            F.lit(draft.location(name)).alias("location"),
        )
        for name, df in datasets.items()
    ]
    return draft.spark.range(1, numPartitions=1).select(F.inline(F.array(*entries)))
