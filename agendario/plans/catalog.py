"""Jobs that validate events and load them into the stored catalog."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from agendario.functions.times import as_utc, instant
from agendario.operators.catalog import (
    RANK_COLUMNS,
    is_retained,
    purge_past_events,
    replay_runs,
    upsert_events,
    with_ranks,
)
from agendario.operators.events import (
    REQUIRED_COLUMNS,
    latest_per_link,
    parse_event_dates,
    prepare_events,
    validate_events,
)
from agendario.operators.harvest import (
    MIN_YIELD,
    detect_low_yield,
    load_status,
    drop_low_yield_events,
)
from agendario.operators.keyed import first_per_key, anti_join
from agendario.plans.ingest import (
    quarantine_unreadable,
    read_harvest,
    report_low_yields,
)
from agendario.session import materialize, run_concurrently
from agendario.sources.catalog_store import CatalogStore
from agendario.sources.constraints import check_constraints
from agendario.sources.logs import DailyPartitionedLog, quarantine
from agendario.sources.outbox import enqueue_messages
from agendario.sources.schemas import EVENTOS, SCRAPED_EVENTS, Table
from agendario.sources.tables import read_table

RUNS_PER_COMMIT = 32

VALID_EVENTS = Table(
    "valid_events",
    f"{SCRAPED_EVENTS.ddl}, fecha_iso timestamp",
    key=("item_id",),
    time_column="fetched_at",
)

CATALOG_LOADS = Table(
    "catalog_loads",
    "as_of timestamp, estado string, inserted bigint, updated bigint, purged bigint",
    key=("as_of",),
    time_column="as_of",
)


def refresh_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime,
    admin_chat: str,
    min_yield: int = MIN_YIELD,
    time_zone: str = "UTC",
) -> DataFrame:
    """Load all fetched feeds and extracted pages into the catalog, and purge past events.

    Unreadable fetches and invalid events are quarantined, low-yield sources are skipped with a
    warning, and the admin receives a report. Returns the new catalog with each row's
    ``action``.
    """
    harvested_df = materialize(read_harvest(spark, input_dir, output_dir))
    yields = materialize(detect_low_yield(harvested_df, min_yield))
    events = materialize(
        prepare_events(
            drop_low_yield_events(harvested_df, yields), instant(as_of), time_zone
        )
    )

    store = CatalogStore(spark, input_dir, output_dir)
    previous_version = store.versions.latest()
    metrics = Observation()
    batch = latest_per_link(events.filter(F.col("valid")), ties=["fetch_id", "item_no"])
    merged_df = _observe_change_counts(
        upsert_events(store.read_ranked(), batch, as_of), metrics, as_of
    )
    draft, *_ = run_concurrently(
        spark,
        lambda: store.draft(purge_past_events(merged_df, as_of)),
        lambda: quarantine_unreadable(harvested_df, output_dir),
        lambda: _quarantine_invalid(
            events, output_dir, "fetched_events", ["fetch_id", "item_no"]
        ),
        lambda: report_low_yields(yields, output_dir, admin_chat),
    )

    load_id = as_utc(as_of).isoformat()
    counts = metrics.get
    if previous_version and previous_version.notes.get("load") == load_id:
        # On a rerun the changes are already applied, so report the original run's counts.
        counts = previous_version.notes["counts"]
    draft.commit(load=load_id, counts=counts)
    _report_load(spark, output_dir, as_of, admin_chat, counts)
    return draft.read(EVENTOS.name).drop(*RANK_COLUMNS)


def backfill_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    runs_per_commit: int = RUNS_PER_COMMIT,
    time_zone: str = "UTC",
) -> DataFrame:
    """Load the pending staged scrape runs in order, and return the catalog.

    Each run is validated, upserted and purged as of its own latest ``fetched_at``. Up to
    ``runs_per_commit`` runs are batched into one catalog rewrite, which is committed together
    with the record of those runs and their counts.
    """
    if runs_per_commit < 1:
        raise ValueError("runs_per_commit must be at least 1.")
    store = CatalogStore(spark, input_dir, output_dir)
    staged_df = read_table(spark, input_dir, SCRAPED_EVENTS)
    runs = materialize(
        staged_df.groupBy("run_id").agg(F.max("fetched_at").alias("clock"))
    )
    while run_times := _get_pending_runs(runs, store.loaded_runs(), runs_per_commit):
        _load_runs(store, staged_df, run_times, time_zone)
    return store.read()


def upsert_staged_events(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: datetime
) -> DataFrame:
    """Upsert the staged events that have all required columns, without further validation.

    Returns the catalog with each row's ``action``.
    """
    staged_df = read_table(spark, input_dir, SCRAPED_EVENTS).dropna(
        subset=list(REQUIRED_COLUMNS)
    )
    store = CatalogStore(spark, input_dir, output_dir)
    batch = materialize(parse_event_dates(latest_per_link(staged_df)))
    draft = store.draft(upsert_events(store.read_ranked(), batch, as_of))
    draft.commit()
    return draft.read(EVENTOS.name).drop(*RANK_COLUMNS)


def purge_catalog(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: datetime
) -> DataFrame:
    """Delete events before ``as_of``; return a one-row summary of deleted and retained events."""
    store = CatalogStore(spark, input_dir, output_dir)
    catalog = store.read_ranked()
    draft = store.draft(purge_past_events(catalog, as_of))
    draft.commit()
    return draft.read(EVENTOS.name).agg(
        (catalog.count() - F.count("*")).alias("eliminados"),
        F.count("*").alias("kept"),
        F.count_if(F.col("fecha_iso").isNull()).alias("undated"),
        F.min("fecha_iso").alias("earliest"),
    )


def validate_staged_events(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: datetime
) -> DataFrame:
    """Store valid staged events, quarantine the rest, and return all with validation results."""
    staged_df = read_table(spark, input_dir, SCRAPED_EVENTS).distinct()
    events = materialize(validate_events(parse_event_dates(staged_df), instant(as_of)))
    run_concurrently(
        spark,
        lambda: DailyPartitionedLog(spark, output_dir, VALID_EVENTS).append(
            events.filter(F.col("valid"))
        ),
        lambda: _quarantine_invalid(events, output_dir, "staged_events", ["item_id"]),
    )
    return events


def screen_inserts(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Check staged events as plain inserts against catalog constraints; quarantine violations."""
    staged_df = read_table(spark, input_dir, SCRAPED_EVENTS).distinct()
    catalog = CatalogStore(spark, input_dir, output_dir).read()
    checked_df = materialize(
        check_constraints(staged_df, EVENTOS, catalog, position="item_id")
    )
    rejected_df = checked_df.filter(~F.col("accepted")).drop("accepted")
    quarantine(rejected_df, output_dir, "inserts", ["item_id"], "fetched_at")
    return checked_df


def _quarantine_invalid(
    events: DataFrame, output_dir: str, name: str, key: list[str]
) -> None:
    invalid_df = events.filter(~F.col("valid")).drop("valid", "was_cut", "step")
    quarantine(invalid_df, output_dir, name, key, "fetched_at")


def _observe_change_counts(
    merged_df: DataFrame, metrics: Observation, as_of: datetime
) -> DataFrame:
    """Collect a load's change counts in the write tasks, where retries are not double-counted."""
    retained = is_retained(as_of)
    action = F.col("action")
    return merged_df.observe(
        metrics,
        F.count_if(retained & (action == "inserted")).alias("inserted"),
        F.count_if(retained & (action == "updated")).alias("updated"),
        F.count_if(~retained & (action != "inserted")).alias("purged"),
    )


def _report_load(
    spark: SparkSession,
    output_dir: str,
    as_of: datetime,
    admin_chat: str,
    counts: dict[str, int],
) -> None:
    report = (
        spark.range(1, numPartitions=1)
        .withColumns(
            {"as_of": instant(as_of), **{name: F.lit(n) for name, n in counts.items()}}
        )
        .withColumn(
            "estado", load_status(F.lit(counts["inserted"] + counts["updated"]))
        )
    )
    text = F.format_string(
        "*Carga del catálogo: %s*\n%d eventos nuevos, %d actualizados y %d eliminados.",
        "estado",
        "inserted",
        "updated",
        "purged",
    )
    run_concurrently(
        spark,
        lambda: DailyPartitionedLog(spark, output_dir, CATALOG_LOADS).append(report),
        lambda: enqueue_messages(
            report,
            output_dir,
            "catalog_load",
            key=F.unix_micros("as_of"),
            text=text,
            chat_id=F.lit(admin_chat),
            ts="as_of",
        ),
    )


def _get_pending_runs(
    runs: DataFrame, loaded: DataFrame | None, limit: int
) -> dict[int, datetime]:
    """Return the timestamps of the first ``limit`` pending runs, keyed and sorted by ``run_id``."""
    pending = runs if loaded is None else anti_join(runs, loaded, ["run_id"])
    rows = (
        pending.orderBy("run_id")
        .limit(limit)
        .select("run_id", F.unix_micros("clock"))
        .collect()
    )
    epoch = datetime.fromtimestamp(0, UTC)
    return {
        run_id: epoch + timedelta(microseconds=run_time_us)
        for run_id, run_time_us in rows
    }


def _load_runs(
    store: CatalogStore,
    staged_df: DataFrame,
    run_times: dict[int, datetime],
    time_zone: str,
) -> None:
    run_ids = F.lit(list(run_times)).cast("array<bigint>")
    run_time = F.element_at(F.array(*map(instant, run_times.values())), F.col("step"))
    run_events = (
        staged_df.filter(F.col("run_id").isin(*run_times))
        .distinct()
        .withColumn("step", F.array_position(run_ids, F.col("run_id")).cast("int"))
    )
    events = materialize(prepare_events(run_events, run_time, time_zone))
    batches = first_per_key(
        events.filter(F.col("valid")),
        ["link", "step"],
        [F.desc("fetched_at"), "item_id"],
    )
    states = replay_runs(store.read_ranked(), batches, list(run_times.values()))

    changes = F.array(
        F.struct("step", "action"),
        F.struct(F.col("purged_in").alias("step"), F.lit("purged").alias("action")),
    )
    steps = store.spark.range(1, len(run_times) + 1).select(
        F.col("id").cast("int").alias("step")
    )
    actions = ("inserted", "updated", "purged")
    counts = (
        states.select(F.inline(changes))
        .filter(F.col("step") > 0)
        .unionByName(steps, allowMissingColumns=True)
        .groupBy(
            F.element_at(run_ids, F.col("step")).alias("run_id"),
            run_time.alias("clock"),
        )
        .agg(
            *[F.count_if(F.col("action") == action).alias(action) for action in actions]
        )
    )
    draft, _ = run_concurrently(
        store.spark,
        lambda: store.draft(with_ranks(states.filter(F.col("is_current"))), counts),
        lambda: _quarantine_invalid(
            events, store.output_dir, "run_events", ["item_id"]
        ),
    )
    draft.commit()
