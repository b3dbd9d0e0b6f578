"""End-to-end jobs over the input tables: stage the feeds, build the star schema, check it.

Each job works in a fresh folder under the session's shared checkpoint folder (see
``martforge.workspace``) and publishes to the ``datamart`` warehouse schema. The drop
folder, the store table and the registration export are read from the input tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.keys import register_uuid_function
from martforge.functions.stamps import stamp_load_date
from martforge.operators import online_feed
from martforge.plans import staging, star_schema
from martforge.plans.star_schema import Mart
from martforge.sinks.audit_log import AuditLog
from martforge.sinks.warehouse import ensure_schema
from martforge.sources.pipe_text import ONLINE_COLUMNS
from martforge.sources.staged import read_snapshot
from martforge.tables import Tables
from martforge.workspace import fresh_dir

DEFAULT_LOAD_DATE = "2024-01-31"
SCHEMA = "datamart"
ONLINE_STAGED_COLUMNS = [
    "file_name", "line_no", "txn_id", "consumer_id", "txn_date", "amount", "currency", "order_ref", "promo_code", "ins_ts",
]
FEEDS = {
    "OL": staging.FeedSource("OL", 1, "remote_csv", "drop", "OL_TXN_*.psv"),
    "SB": staging.FeedSource("SB", 2, "jdbc", "db", "retail.store_txn", ""),
    "1CP": staging.FeedSource("1CP", 3, "object_csv", "landing", "consumers_*.csv"),
}


def new_mart(spark: SparkSession, label: str) -> Mart:
    root = fresh_dir(spark, label)
    # Used only when the schema does not exist yet in this catalog.
    ensure_schema(spark, SCHEMA, f"{fresh_dir(spark, 'warehouse')}/{SCHEMA}.db")
    return Mart(staging_root=f"{root}/staging", schema=SCHEMA, audit=AuditLog(spark, f"{root}/audit"))


def stage(spark: SparkSession, t: Tables, mart: Mart, names: list[str], load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    sources = [FEEDS[n] for n in names]
    return staging.stage_sources(
        spark, sources, staging.table_readers(t), mart.staging_root, mart.audit, load_date, screen=mart.screen
    )


def stage_and_build(spark: SparkSession, t: Tables, mart: Mart, names: list[str], load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    """Build the named targets, and stored tables that read them, from freshly staged feeds."""
    targets = star_schema.with_stored_readers(spark, star_schema.configured_targets(t.mart_targets), names, mart.schema)
    stage(spark, t, mart, [feed for feed in FEEDS if any(feed in x.inputs for x in targets)], load_date)
    return star_schema.build_star_schema(spark, targets, mart, load_date)


def build_configured_mart(spark: SparkSession, feed_sources: DataFrame, mart_targets: DataFrame, mart: Mart,
                          load_date=DEFAULT_LOAD_DATE, jdbc_options: dict[str, dict] | None = None,
                          target_sql: dict[str, str] | None = None,
                          time_limit: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Stage every enabled source from where its configuration says, then build every target.

    `jdbc_options` holds logins by source name. A target's rows come from the `sql` column of
    `mart_targets`, or from `target_sql` by target name. With a `time_limit`, all sources are staged
    at once, and one that takes more seconds fails. Returns the outcomes of the sources and targets.
    """
    sources = staging.configured_sources(feed_sources)
    stage_all = partial(staging.stage_side_by_side, time_limit=time_limit) if time_limit else staging.stage_sources
    staged = stage_all(spark, sources, {}, mart.staging_root, mart.audit, load_date, jdbc_options=jdbc_options,
                       screen=mart.screen)
    targets = star_schema.configured_targets(mart_targets, target_sql)
    return staged, star_schema.build_star_schema(spark, targets, mart, load_date)


def full_build(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> tuple[Tables, Mart, DataFrame]:
    t = Tables(spark, root)
    mart = new_mart(spark, "star")
    outcomes = stage_and_build(spark, t, mart, ["REGIS_DIM", "CHILD_DIM", "RTL_TXN_FCT"], load_date)
    outcomes.cache().count()
    return t, mart, outcomes


def stored(spark: SparkSession, mart: Mart, name: str) -> DataFrame:
    return spark.table(f"{mart.schema}.{name}")


# Staging ---------------------------------------------------------------------------------


def stage_online_feed_from_tables(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    t, mart = Tables(spark, root), new_mart(spark, "stage-ol")
    stage(spark, t, mart, ["OL"], load_date)
    return read_snapshot(spark, mart.staging_root, "OL").select(*ONLINE_STAGED_COLUMNS)


def stage_consumer_feed_from_tables(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    t, mart = Tables(spark, root), new_mart(spark, "stage-1cp")
    stage(spark, t, mart, ["1CP"], load_date)
    return read_snapshot(spark, mart.staging_root, "1CP")


def count_loaded_rows_from_tables(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    t, mart = Tables(spark, root), new_mart(spark, "count")
    return stage(spark, t, mart, ["OL", "SB", "1CP"], load_date).select("source", "n_records")


def stage_sources_from_tables(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    t, mart = Tables(spark, root), new_mart(spark, "stage")
    sources = staging.configured_sources(t.feed_sources)
    return staging.stage_sources(spark, sources, staging.table_readers(t), mart.staging_root, mart.audit, load_date)


def latest_stopped_job(events: DataFrame) -> str | None:
    """The job of the most recent run whose final status is not ``Succeed``."""
    from martforge.operators.audit import status_view

    runs = status_view(events).where(F.col("job_id").isNotNull() & (F.col("status") != "Succeed"))
    row = runs.orderBy(F.col("start_ms").desc(), F.col("run_key").desc()).select("job_id").first()
    return row[0] if row else None


def resume_stage_after_stop_from_tables(spark: SparkSession, root: str, stopped_job: str | None = None,
                                        load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    """Stage what the stopped job finished, as it did, then resume it in the same staging folder."""
    t, mart = Tables(spark, root), new_mart(spark, "resume")
    history = t.load_events
    job = stopped_job or latest_stopped_job(history)
    sources = staging.configured_sources(t.feed_sources)
    finished = {r.source for r in staging.prior_status(history, job).where("prior_status = 'Succeed'").collect()}
    staging.stage_sources(
        spark, [source for source in sources if source.name in finished], staging.table_readers(t), mart.staging_root,
        mart.audit, load_date, job,
    )
    return staging.resume_stage(
        spark, sources, staging.table_readers(t), mart.staging_root, mart.audit, history, job, load_date
    )


def stamp_load_date_from_tables(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    return stamp_load_date(Tables(spark, root).store_txn, load_date)


def preview_rows_from_tables(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest key, in key order (a top-n, not a full sort)."""
    return Tables(spark, root).store_txn.orderBy("app_transaction_id").limit(n)


# Building -------------------------------------------------------------------------------


def build_registration_dim_from_tables(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    t, mart = Tables(spark, root), new_mart(spark, "regis")
    stage_and_build(spark, t, mart, ["REGIS_DIM"], load_date)
    return stored(spark, mart, "regis_dim")


def build_child_dim_from_tables(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    t, mart = Tables(spark, root), new_mart(spark, "child")
    stage_and_build(spark, t, mart, ["CHILD_DIM"], load_date)
    return stored(spark, mart, "child_dim")


def build_transaction_fact_from_tables(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    _, mart, _ = full_build(spark, root, load_date)
    return stored(spark, mart, "rtl_txn_fct")


def build_star_schema_from_tables(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    _, _, outcomes = full_build(spark, root, load_date)
    return outcomes


def segment_channel_spend_from_tables(spark: SparkSession, root: str) -> DataFrame:
    _, mart, _ = full_build(spark, root)
    return star_schema.segment_channel_spend(stored(spark, mart, "rtl_txn_fct"), stored(spark, mart, "regis_dim"))


def fact_referential_check_from_tables(spark: SparkSession, root: str) -> DataFrame:
    _, mart, _ = full_build(spark, root)
    return star_schema.referential_check(stored(spark, mart, "rtl_txn_fct"))


def fact_exactly_once_check_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t, mart, _ = full_build(spark, root)
    ol = online_feed.dedupe(online_feed.validate(t.online_txn_lines)).select(F.lit("OL").alias("channel"), "txn_id")
    sb = t.store_txn.select(F.lit("SB").alias("channel"), F.col("app_transaction_id").alias("txn_id"))
    return star_schema.exactly_once_check(stored(spark, mart, "rtl_txn_fct"), ol.unionByName(sb).distinct())


def dim_key_uniqueness_check_from_tables(spark: SparkSession, root: str) -> DataFrame:
    t, mart = Tables(spark, root), new_mart(spark, "dims")
    stage_and_build(spark, t, mart, ["REGIS_DIM", "CHILD_DIM"])
    return star_schema.dim_key_check(stored(spark, mart, "regis_dim"), stored(spark, mart, "child_dim"))


def resolve_target_inputs_from_tables(spark: SparkSession, root: str, schema: str = SCHEMA,
                                      staging_root: str = "staging") -> DataFrame:
    return star_schema.resolve_inputs(Tables(spark, root).mart_targets, schema, staging_root)


PROMO_FCT_SQL = """
SELECT nullif(upper(trim(t.promo_code)), '') AS promo_code, coalesce(r.segment, 'UNKNOWN') AS segment, t.currency,
       count(*) AS n_txn, count(DISTINCT t.consumer_id) AS n_consumers, sum(t.amount_cents) AS amount_cents
FROM OL_FULL_TXN t LEFT JOIN REGIS_DIM r ON t.consumer_id = r.consumer_id
GROUP BY ALL
"""


def add_target_by_config_from_tables(spark: SparkSession, root: str, name: str = "PROMO_FCT", inputs: tuple[str, ...] = ("OL", "REGIS_DIM"),
                                     sql: str = PROMO_FCT_SQL, table_name: str = f"{SCHEMA}.promo_fct") -> DataFrame:
    """Build a further target from its name, inputs, SQL text and table name alone.

    The online source is configured without `promo_code`, which only newer files have. Its staged
    rows keep the column, and the SQL reads it by name.
    """
    t, mart = Tables(spark, root), new_mart(spark, "configured")
    further = spark.createDataFrame(
        [(name, list(inputs), table_name, sql)], "target_name string, inputs array<string>, table_name string, sql string"
    ).withColumn("list_pos", F.lit(t.mart_targets.agg(F.max("list_pos")).first()[0] + 1))
    known = t.mart_targets.where(F.upper("target_name").isin([x.upper() for x in inputs]))
    targets = star_schema.configured_targets(known.unionByName(further, allowMissingColumns=True))
    columns = tuple(column for column in ONLINE_COLUMNS if column != "promo_code")
    readers = staging.table_readers(t) | {"OL": lambda: staging.online_rows(t.online_txn_lines, columns=columns)}
    sources = [feed for feed_name, feed in FEEDS.items() if any(feed_name in target.inputs for target in targets)]
    staging.stage_sources(spark, sources, readers, mart.staging_root, mart.audit, DEFAULT_LOAD_DATE)
    star_schema.build_star_schema(spark, targets, mart, DEFAULT_LOAD_DATE)
    return spark.table(table_name)


YEARLY_ROLLUP_SQL = """
SELECT yr, cents, CAST(rank() OVER (ORDER BY cents DESC) AS BIGINT) AS place
FROM (
  SELECT CAST(year(date_from_unix_date(CAST(floor(unix_micros(txn_ts) / 86400000000) AS INT))) AS INT) AS yr,
         CAST(sum(amount * 100) AS BIGINT) AS cents
  FROM SB
  GROUP BY ROLLUP (yr)
)
"""


def run_configured_sql_from_tables(spark: SparkSession, root: str, sql: str = YEARLY_ROLLUP_SQL) -> DataFrame:
    """Bind the store table as ``SB`` and run a configured SQL text over it.

    The name is bound in a session of its own, so the caller never sees it.
    """
    spark = spark.newSession()
    Tables(spark, root).store_txn.createOrReplaceTempView("SB")
    return star_schema.run_sql(spark, sql)


SURROGATE_KEYS_SQL = "SELECT app_transaction_id, FN_UUID() AS key_a, FN_UUID() AS key_b FROM SB"


def surrogate_keys_from_tables(spark: SparkSession, root: str) -> DataFrame:
    spark = spark.newSession()
    Tables(spark, root).store_txn.createOrReplaceTempView("SB")
    register_uuid_function(spark)
    return spark.sql(SURROGATE_KEYS_SQL)


# Snapshot and warehouse round trips ------------------------------------------------------


def write_staged_snapshot_from_tables(spark: SparkSession, root: str, first_date: str = "2024-01-30",
                                      second_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Stage the registration export on two dates; only the second snapshot remains visible."""
    from martforge.sinks.staged import write_snapshot

    t, mart = Tables(spark, root), new_mart(spark, "snapshot")
    write_snapshot(t.consumer_feed, mart.staging_root, "1CP", first_date)
    write_snapshot(t.consumer_feed, mart.staging_root, "1CP", second_date)
    return read_snapshot(spark, mart.staging_root, "1CP")


def write_staged_dynamic_from_tables(spark: SparkSession, root: str, first_date: str = "2024-01-30",
                                     second_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Stage on two dates keeping history per date; a repeated date replaces only itself."""
    from martforge.sinks.staged import write_dynamic
    from martforge.sources.staged import read_folder

    t = Tables(spark, root)
    folder = f"{fresh_dir(spark, 'dynamic')}/1CP"
    write_dynamic(t.consumer_feed, folder, first_date)
    write_dynamic(t.consumer_feed, folder, second_date)
    write_dynamic(t.consumer_feed, folder, second_date)
    return read_folder(spark, folder)


def read_staged_snapshot_from_tables(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    return stage_consumer_feed_from_tables(spark, root, load_date)


def read_warehouse_table_from_tables(spark: SparkSession, root: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    """Build and store the registration dimension, then read it back by qualified name."""
    from martforge.sources.warehouse import read_table

    build_registration_dim_from_tables(spark, root, load_date)
    return read_table(spark, f"{SCHEMA}.REGIS_DIM")


def single_file_export_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Export the store table as one Parquet file and report rows and files read back."""
    from martforge.sinks.warehouse import export_single_file

    path = fresh_dir(spark, "export")
    export_single_file(Tables(spark, root).store_txn, path)
    back = spark.read.parquet(path).select(F.input_file_name().alias("file"))
    return back.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file").alias("n_files"))


def register_input_views_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Bind two tables to the same view name in turn, unseen by the caller; the later binding wins."""
    spark = spark.newSession()
    t = Tables(spark, root)
    t.store_txn.createOrReplaceTempView("1CP")
    t.consumer_feed.createOrReplaceTempView("1CP")
    return spark.sql("SELECT * FROM `1CP`")
