"""Building the retail star schema from staged sources with configured Spark SQL.

A target is a name, a list of inputs, a SQL text and a table name. All four come from the
configuration: the table of targets may have a column ``sql``, and callers may pass texts by
target name. Targets without one are the three built-in tables. Each input is bound as
a view under its own name (plus a few cleaned views derived from it, see
``derived_views``); a name ending in ``_DIM`` in any case is read from the warehouse
schema as last stored, any other from staging. The SQL runs with ``FN_UUID()`` available
for surrogate keys, the result replaces the target's table, and the names then mean again
what they meant to the caller, so that nothing leaks into the next target.

Dimensions are stored before the fact is built, and the fact joins the *stored* keys, so
the keys in the fact always exist in the dimension even though ``FN_UUID()`` draws new
keys each time a plan runs.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martforge.functions.keys import is_wellformed_key, register_uuid_function
from martforge.functions.stamps import as_date
from martforge.operators import online_feed, registrations
from martforge.plans.staging import Screen, error_text
from martforge.sinks.audit_log import FAILED, STARTED, SUCCEED, AuditLog, iso_run_key
from martforge.sinks.warehouse import drop_versions, ensure_schema, overwrite_table, switch_versions, write_version
from martforge.sources.staged import read_snapshot
from martforge.sources.warehouse import read_table
from martforge.workspace import cut_lineage

REGIS_DIM_SQL = """
SELECT FN_UUID() AS regis_key, consumer_id, consumer_name, segment, email, city, registered_on,
       CAST(:load_date AS DATE) AS ins_ts
FROM `1CP_PROFILE`
"""

CHILD_DIM_SQL = """
SELECT FN_UUID() AS child_key, child_id, consumer_id, child_name, birth_date,
       CAST(:load_date AS DATE) AS ins_ts
FROM `1CP_CHILDREN`
"""

# One card can be on a large share of all transactions, so each transaction takes one of 16
# salts and meets the lookup, which holds every consumer once per salt, in a single join.
# Transactions without a card skip it: NULL keys would all hash to one shuffle partition.
RTL_TXN_FCT_SQL = """
WITH txn AS (
  SELECT 'OL' AS channel, txn_id, consumer_id, txn_date, amount_cents,
         CAST(NULL AS STRING) AS txn_status
  FROM OL_TXN
  UNION ALL
  SELECT 'SB' AS channel, app_transaction_id AS txn_id, consumer_id,
         date_from_unix_date(CAST(floor(unix_micros(txn_ts) / 86400000000) AS INT)) AS txn_date,
         CAST(amount * 100 AS BIGINT) AS amount_cents, txn_status
  FROM SB
),
kids AS (SELECT consumer_id, count(*) AS n_children FROM child_dim GROUP BY consumer_id),
consumers AS (
  SELECT consumer_id, r.regis_key, coalesce(k.n_children, 0) AS n_children
  FROM REGIS_DIM r FULL OUTER JOIN kids k USING (consumer_id)
),
lookup AS (SELECT *, explode(sequence(0, 15)) AS salt FROM consumers)
SELECT t.channel, t.txn_id, l.regis_key, t.consumer_id, t.txn_date, t.amount_cents, t.txn_status,
       coalesce(l.n_children, 0) AS n_children
FROM txn t
LEFT JOIN lookup l ON t.consumer_id = l.consumer_id AND pmod(hash(t.txn_id), 16) = l.salt
WHERE t.consumer_id IS NOT NULL
UNION ALL
SELECT channel, txn_id, CAST(NULL AS STRING) AS regis_key, consumer_id, txn_date, amount_cents,
       txn_status, CAST(0 AS BIGINT) AS n_children
FROM txn WHERE consumer_id IS NULL
"""

DEFAULT_SQL = {"REGIS_DIM": REGIS_DIM_SQL, "CHILD_DIM": CHILD_DIM_SQL, "RTL_TXN_FCT": RTL_TXN_FCT_SQL}


@dataclass
class Target:
    name: str
    list_pos: int
    inputs: list[str]
    table_name: str
    sql: str = ""


@dataclass
class Mart:
    """Where a build reads and writes: staging root, warehouse schema, audit log.

    With a ``jdbc_url`` the warehouse is that database, and ``jdbc_options`` hold its login,
    driver and the like. Its schema must exist. Without one it is the session's catalog.
    `screen` changes the rows of a source before they are staged.
    """

    staging_root: str
    schema: str = "datamart"
    audit: AuditLog | None = None
    views: dict = field(default_factory=dict)
    jdbc_url: str | None = None
    jdbc_options: dict = field(default_factory=dict, repr=False)
    screen: Screen | None = None
    # Tables that the build under way has written; only it can see them before they are published.
    versions: dict[str, str] = field(default_factory=dict, repr=False)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """A stored table, as the warehouse holds it or the build under way has just written it."""
        name = f"{self.schema}.{name.lower()}"
        if name in self.versions and self.jdbc_url is None:
            return spark.read.parquet(self.versions[name])
        return read_table(spark, self.versions.get(name, name), self.jdbc_url, self.jdbc_options)

    def write_version(self, df: DataFrame, name: str) -> None:
        """Write the next version of a table, which `publish` shows to everyone."""
        if self.jdbc_url is None:
            ensure_schema(df.sparkSession, self.schema)
        name = f"{self.schema}.{name.lower()}"
        self.versions[name] = write_version(df, name, jdbc_url=self.jdbc_url, options=self.jdbc_options)

    def publish(self, spark: SparkSession) -> None:
        """Switch all tables of the build under way together."""
        if self.versions:
            switch_versions(spark, self.versions, jdbc_url=self.jdbc_url, options=self.jdbc_options)
            self.versions.clear()

    def abandon(self, spark: SparkSession) -> None:
        """Leave all tables as they were before the build."""
        if self.versions:
            drop_versions(spark, self.versions, self.jdbc_url, self.jdbc_options)
            self.versions.clear()

    def replace_table(self, df: DataFrame, name: str) -> None:
        if self.jdbc_url is None:
            ensure_schema(df.sparkSession, self.schema)
        overwrite_table(df, f"{self.schema}.{name.lower()}", jdbc_url=self.jdbc_url, options=self.jdbc_options)


def is_dimension(name: str) -> bool:
    return name.upper().endswith("_DIM")


def configured_targets(mart_targets: DataFrame, sql: dict[str, str] | None = None) -> list[Target]:
    """Targets from the configuration table in build order (a handful of rows)."""
    if "sql" not in mart_targets.columns:
        mart_targets = mart_targets.withColumn("sql", F.lit(None).cast("string"))
    texts = {**DEFAULT_SQL, **{name.upper(): text for name, text in (sql or {}).items()}}
    targets = []
    for r in mart_targets.orderBy("list_pos").collect():
        text = r.sql or texts.get(r.target_name.upper())
        if not text:
            raise ValueError(f"target {r.target_name} has no SQL text")
        targets.append(Target(r.target_name, r.list_pos, list(r.inputs), r.table_name, text))
    return targets


def resolve_inputs(mart_targets: DataFrame, schema: str = "datamart", staging_root: str = "staging") -> DataFrame:
    """Route every target input: ``_DIM`` names (any case) to the warehouse, others to staging."""
    pairs = mart_targets.select("target_name", F.explode("inputs").alias("input_name"))
    warehouse = F.upper("input_name").endswith("_DIM")
    return pairs.select(
        "target_name",
        "input_name",
        F.when(warehouse, F.lit("warehouse")).otherwise(F.lit("staging")).alias("origin"),
        F.when(warehouse, F.concat(F.lit(schema + "."), F.col("input_name")))
        .otherwise(F.concat(F.lit(staging_root.rstrip("/") + "/"), F.col("input_name")))
        .alias("location"),
        F.col("input_name").alias("view_name"),
    )


def derived_views(name: str, df: DataFrame, sql: str = "") -> dict[str, DataFrame]:
    """Cleaned views offered next to a staged input, for configured SQL to use.

    ``OL_TXN`` has the current row of each online transaction; ``OL_FULL_TXN``, made only if the
    SQL names it, also has every other column that any of the feed's files brought.
    """
    key = name.upper()
    if key == "OL":
        views = {"OL_TXN": online_feed.dedupe(online_feed.validate_parsed(df))}
        if "OL_FULL_TXN" in sql.upper():
            rows = online_feed.with_named_columns(df)
            others = [c for c in rows.columns if c not in online_feed.PARSED]
            views["OL_FULL_TXN"] = online_feed.dedupe(online_feed.validate_parsed(rows, others), others)
        return views
    if key == "1CP":
        normalized = registrations.normalize(df)
        return {f"{name}_PROFILE": registrations.latest_profile(normalized), f"{name}_CHILDREN": children(normalized)}
    return {}


def children(normalized: DataFrame) -> DataFrame:
    """One row per child of a valid consumer, from the latest file holding the child; each
    attribute is the file's most frequent cleaned value."""
    return latest_children(normalized).drop("file_date")


def latest_children(normalized: DataFrame) -> DataFrame:
    """The rows of ``children`` with the date of the file that each comes from."""
    rows = normalized.where(F.col("consumer_id").isNotNull() & F.col("child_id").isNotNull())
    attrs = {
        "consumer_id": F.col("consumer_id").cast("string"),
        "child_name": F.col("child_name"),
        "birth_date": F.col("birth_date").cast("string"),
    }
    per_file = registrations.modal_values(rows, ["child_id", "file_date"], attrs)
    latest = per_file.groupBy("child_id").agg(
        F.max_by(F.struct("consumer_id", "child_name", "birth_date"), "file_date").alias("c"),
        F.max("file_date").alias("file_date"),
    )
    return latest.select(
        "child_id",
        F.col("c.consumer_id").cast("bigint").alias("consumer_id"),
        F.col("c.child_name").alias("child_name"),
        F.col("c.birth_date").cast("date").alias("birth_date"),
        "file_date",
    )


def input_views(spark: SparkSession, target: Target, mart: Mart) -> dict[str, DataFrame]:
    """The target's inputs and the views derived from them, by name."""
    views = {}
    for name in target.inputs:
        if is_dimension(name):
            df = mart.table(spark, name)
        elif name in mart.views:
            df = mart.views[name]()
        else:
            df = read_snapshot(spark, mart.staging_root, name)
        views |= {name: df, **derived_views(name, df, target.sql)}
    return views


@contextmanager
def bound_views(spark: SparkSession, views: dict[str, DataFrame]) -> Iterator[None]:
    """Offer views to SQL for a while; views that the caller has under the same names come back afterwards."""
    temporary = {r.viewName.lower() for r in spark.sql("SHOW VIEWS").where("isTemporary").collect()}
    hidden = {name: spark.table(f"`{name}`") for name in views if name.lower() in temporary}
    try:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        yield
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
        for name, df in hidden.items():
            df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run configured SQL over the bound views with ``FN_UUID()`` available."""
    register_uuid_function(spark)
    return spark.sql(sql, args=args or {})


def build_target(spark: SparkSession, target: Target, mart: Mart, load_date) -> int:
    """Build one target and write its table's next version; returns the number of rows stored."""
    with bound_views(spark, input_views(spark, target, mart)):
        result = run_sql(spark, target.sql, {"load_date": as_date(load_date).isoformat()})
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        mart.write_version(result.observe(obs, F.count(F.lit(1)).alias("n")), table_short_name(target))
        return int(obs.get["n"])


def table_short_name(target: Target) -> str:
    return target.table_name.split(".")[-1]


def with_stored_readers(spark: SparkSession, targets: list[Target], names: list[str], schema: str) -> list[Target]:
    """The named targets, and every stored table that reads one of them.

    A rebuilt dimension has new keys, so a fact that holds the old ones must be built again.
    """
    chosen = {name.upper() for name in names}
    for t in sorted(targets, key=lambda t: t.list_pos):
        reads = {name.upper() for name in t.inputs if is_dimension(name)}
        if reads & chosen and spark.catalog.tableExists(f"{schema}.{table_short_name(t)}"):
            chosen.add(t.name.upper())
    return [t for t in targets if t.name.upper() in chosen]


def order_problems(targets: list[Target]) -> dict[str, str]:
    """Targets that read a dimension built at the same or a later position."""
    pos = {t.name.upper(): t.list_pos for t in targets}
    problems = {}
    for t in targets:
        for name in t.inputs:
            if is_dimension(name) and name.upper() in pos and pos[name.upper()] >= t.list_pos:
                problems[t.name] = f"input {name} is built at position {pos[name.upper()]}, not before {t.list_pos}"
    return problems


def build_star_schema(spark: SparkSession, targets: list[Target], mart: Mart, load_date, job_id: str | None = None) -> DataFrame:
    """Build targets in list order, stopping at the first failure.

    The order is validated up front: if any target reads a dimension that is not built
    before it, nothing is built. Each target's outcome is also appended to the audit log. The new
    tables are published together once all targets are built; after a failure the old ones stay.
    """
    mart.versions.clear()
    job_id = job_id or spark.sparkContext.applicationId
    problems = order_problems(targets)
    outcomes = []
    failed = bool(problems)
    for t in targets:
        if problems:
            outcomes.append((t.name, t.list_pos, FAILED if t.name in problems else "Skipped", None, problems.get(t.name)))
            continue
        if failed:
            outcomes.append((t.name, t.list_pos, "Skipped", None, None))
            continue
        start_ms = int(time.time() * 1000)
        base = {"run_key": iso_run_key(start_ms), "job_id": job_id, "source": t.name, "start_ms": start_ms}
        if mart.audit:
            mart.audit.append_events([{**base, "status": STARTED}])
        try:
            n = build_target(spark, t, mart, load_date)
            outcomes.append((t.name, t.list_pos, SUCCEED, n, None))
            if mart.audit:
                mart.audit.append_events([{**base, "status": SUCCEED}])
        except Exception as exc:
            error = error_text(exc, mart.jdbc_options)
            outcomes.append((t.name, t.list_pos, FAILED, None, error))
            failed = True
            if mart.audit:
                mart.audit.append_events([{**base, "status": FAILED, "error": error}])
    if failed:
        mart.abandon(spark)
    else:
        mart.publish(spark)
    return spark.createDataFrame(outcomes, "target_name string, list_pos int, status string, n_records bigint, error string")


# ----------------------------------------------------------------------------------------
# Checks and reports over the stored tables


def dim_key_check(regis_dim: DataFrame, child_dim: DataFrame) -> DataFrame:
    def one(name, df, key, natural):
        return df.agg(
            F.lit(name).alias("dimension"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(key).alias("n_keys"),
            F.count(F.when(is_wellformed_key(F.col(key)), 1)).alias("n_wellformed"),
            F.count_distinct(natural).alias("n_naturals"),
        )

    return one("REGIS_DIM", regis_dim, "regis_key", "consumer_id").unionByName(
        one("CHILD_DIM", child_dim, "child_key", "child_id")
    )


def exactly_once_check(fact: DataFrame, expected: DataFrame) -> DataFrame:
    """Per channel: expected ids, fact rows, missing, extra and repeated ids.

    ``expected`` holds distinct (channel, txn_id) pairs.
    """
    in_fact = fact.groupBy("channel", "txn_id").agg(F.count(F.lit(1)).alias("n_rows"))
    exp = expected.select("channel", "txn_id", F.lit(True).alias("expected"))
    both = in_fact.join(exp, ["channel", "txn_id"], "full_outer")
    return both.groupBy("channel").agg(
        F.count(F.when(F.col("expected"), 1)).alias("n_expected"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_fact"),
        F.count(F.when(F.col("expected") & F.col("n_rows").isNull(), 1)).alias("n_missing"),
        F.count(F.when(F.col("expected").isNull() & F.col("n_rows").isNotNull(), 1)).alias("n_extra"),
        F.count(F.when(F.col("n_rows") > 1, 1)).alias("n_repeated"),
    )


def referential_check(fact: DataFrame) -> DataFrame:
    return fact.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.count(F.when(F.col("consumer_id").isNull(), 1)).alias("n_no_consumer"),
        F.count(F.when(F.col("consumer_id").isNotNull() & F.col("regis_key").isNull(), 1)).alias("n_orphans"),
        F.count(F.when(F.col("regis_key").isNotNull(), 1)).alias("n_resolved"),
    )


def published_tables(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Rows of each stored table; for the fact also its sum and the rows whose key no registration has."""
    keys = dimensions["REGIS_DIM"].select("regis_key", F.lit(1).alias("known"))
    rows = fact.select("regis_key", "amount_cents").join(keys, "regis_key", "left").agg(
        F.lit("RTL_TXN_FCT").alias("table_name"),
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum("amount_cents"), F.lit(0)).alias("amount_cents"),
        F.count_if(F.col("regis_key").isNotNull() & F.col("known").isNull()).alias("n_orphans"),
    )
    for name, table in dimensions.items():
        counted = table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_records"))
        rows = rows.unionByName(counted, allowMissingColumns=True)
    return rows


def segment_channel_spend(fact: DataFrame, regis_dim: DataFrame) -> DataFrame:
    """Spend per consumer segment and channel through the stored surrogate keys.

    Fact rows are reduced per (regis_key, channel) before meeting the dimension, so the
    join sees one row per consumer and channel however skewed the cards are.
    """
    per_key = fact.groupBy("regis_key", "channel").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_cents").alias("cents")
    )
    dim = regis_dim.select(F.col("regis_key").alias("d_key"), "segment")
    labelled = per_key.join(dim, F.col("regis_key") == F.col("d_key"), "left").select(
        F.coalesce("segment", F.lit("UNKNOWN")).alias("segment"), "channel", "regis_key", "n", "cents"
    )
    return labelled.groupBy("segment", "channel").agg(
        F.sum("n").cast("bigint").alias("n_txn"),
        F.count("regis_key").alias("n_consumers"),
        F.sum("cents").cast("bigint").alias("amount_cents"),
    )


def described_transactions(fact: DataFrame, regis_dim: DataFrame) -> DataFrame:
    """The fact with the tier and city that its surrogate keys lead to, NULL without one.

    A single join on the key, so Spark can split the rows of a card that very many sales share.
    """
    consumers = regis_dim.select("regis_key", "segment", "city")
    return fact.join(consumers, "regis_key", "left").select(
        "channel", "txn_id", "consumer_id", "segment", "city", "txn_date", "amount_cents", "txn_status", "n_children"
    )


def merge_registrations(stored_dim: DataFrame, newer_profile: DataFrame, load_date) -> DataFrame:
    """Merge newer consumer profiles into a stored registration dimension.

    Existing consumers keep their surrogate key and take the newer attributes; consumers
    seen for the first time get a fresh key. Consumers absent from the newer feed keep
    their stored row.
    """
    attrs = ["consumer_name", "segment", "email", "city", "registered_on"]
    keys = stored_dim.select("consumer_id", F.col("regis_key").alias("old_key"))
    updated = newer_profile.select("consumer_id", *attrs).join(keys, "consumer_id", "left").select(
        F.coalesce("old_key", F.expr("uuid()")).alias("regis_key"),
        "consumer_id",
        *attrs,
        F.lit(as_date(load_date)).alias("ins_ts"),
        F.col("old_key").isNull().alias("is_new"),
    )
    untouched = stored_dim.join(newer_profile.select("consumer_id"), "consumer_id", "left_anti").select(
        "regis_key", "consumer_id", *attrs, "ins_ts", F.lit(False).alias("is_new")
    )
    return updated.unionByName(untouched)


def patch_fact_keys(fact: DataFrame, merged_dim: DataFrame) -> DataFrame:
    """Fill the surrogate key of fact rows whose consumer was new to the dimension.

    Only rows with a card but no key meet the new consumers; all others pass by the join.
    """
    new_keys = merged_dim.where("is_new").select("consumer_id", F.col("regis_key").alias("new_key"))
    open_rows = F.col("regis_key").isNull() & F.col("consumer_id").isNotNull()
    patched = fact.where(open_rows).join(new_keys, "consumer_id", "left").withColumn("regis_key", F.col("new_key"))
    return fact.where(~open_rows).unionByName(patched.select(fact.columns))


def upsert_registrations(spark: SparkSession, mart: Mart, newer_feed: DataFrame, load_date) -> DataFrame:
    """Merge newer registration files into the stored dimension and give the stored fact the new keys.

    Returns the merged dimension with `is_new` for consumers that it did not hold before.
    """
    profile = registrations.latest_profile(registrations.normalize(newer_feed))
    stored = read_table(spark, f"{mart.schema}.regis_dim")
    merged = cut_lineage(merge_registrations(stored, profile, load_date))
    overwrite_table(merged.drop("is_new"), f"{mart.schema}.regis_dim")
    fact = f"{mart.schema}.rtl_txn_fct"
    if spark.catalog.tableExists(fact):
        overwrite_table(patch_fact_keys(read_table(spark, fact), merged), fact)
    return merged
