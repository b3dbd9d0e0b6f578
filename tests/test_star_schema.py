from pyspark.sql import functions as F

from martforge.plans import mart_jobs, star_schema
from martforge.plans.star_schema import Mart, Target
from martforge.sinks.warehouse import ensure_schema, overwrite_table


def test_order_validation_rejects_dimension_built_later():
    targets = [
        Target("RTL_TXN_FCT", 1, ["OL", "REGIS_DIM"], "datamart.rtl_txn_fct"),
        Target("REGIS_DIM", 2, ["1CP"], "datamart.regis_dim"),
    ]
    assert set(star_schema.order_problems(targets)) == {"RTL_TXN_FCT"}


def test_star_schema_laws(spark, root):
    _, mart, outcomes = mart_jobs.full_build(spark, root)
    assert {r.status for r in outcomes.collect()} == {"Succeed"}
    fact = spark.table("datamart.rtl_txn_fct")
    regis = spark.table("datamart.regis_dim")
    child = spark.table("datamart.child_dim")
    for r in star_schema.dim_key_check(regis, child).collect():
        assert r.n_rows == r.n_keys == r.n_wellformed == r.n_naturals
    orphans = fact.where("regis_key IS NOT NULL").join(regis, "regis_key", "left_anti").count()
    assert orphans == 0
    for r in star_schema.referential_check(fact).collect():
        assert r.n_txn == r.n_no_consumer + r.n_orphans + r.n_resolved
    assert fact.groupBy("channel", "txn_id").count().where("count > 1").count() == 0


def dead_keys(spark):
    fact = spark.table("datamart.rtl_txn_fct").where("regis_key IS NOT NULL")
    return fact.join(spark.table("datamart.regis_dim"), "regis_key", "left_anti").count()


def test_a_rebuilt_dimension_leaves_no_dead_key_in_the_fact(spark, small_root):
    mart_jobs.full_build(spark, small_root)
    before = {r.regis_key for r in spark.table("datamart.regis_dim").select("regis_key").collect()}
    mart_jobs.build_registration_dim_from_tables(spark, small_root)
    after = {r.regis_key for r in spark.table("datamart.regis_dim").select("regis_key").collect()}
    assert not before & after
    assert dead_keys(spark) == 0


def test_an_upsert_keeps_stored_keys_and_gives_the_fact_new_ones(spark, small_root):
    _, mart, _ = mart_jobs.full_build(spark, small_root)
    full = spark.table("datamart.regis_dim")
    overwrite_table(full.where("consumer_id % 2 = 0"), "datamart.regis_dim")
    fact = spark.table("datamart.rtl_txn_fct")
    odd = "consumer_id % 2 = 1"
    overwrite_table(
        fact.withColumn("regis_key", F.when(F.expr(odd), None).otherwise(F.col("regis_key"))), "datamart.rtl_txn_fct"
    )
    old = {r.consumer_id: r.regis_key for r in spark.table("datamart.regis_dim").collect()}
    n_rows = spark.table("datamart.rtl_txn_fct").count()
    feed = spark.read.parquet(f"{small_root}/consumer_feed.parquet")
    merged = {r.consumer_id: r for r in star_schema.upsert_registrations(spark, mart, feed, "2024-02-01").collect()}
    assert all(merged[c].regis_key == key and not merged[c].is_new for c, key in old.items())
    assert all(r.is_new for c, r in merged.items() if c not in old)
    assert dead_keys(spark) == 0
    patched = spark.table("datamart.rtl_txn_fct")
    assert patched.count() == n_rows
    known = patched.join(spark.table("datamart.regis_dim").select("consumer_id"), "consumer_id")
    assert known.where("regis_key IS NULL").count() == 0


def test_a_failed_build_keeps_the_old_table_and_the_callers_views(spark, tmp_path):
    ensure_schema(spark, "datamart")
    overwrite_table(spark.range(3), "datamart.failing")
    spark.range(7).createOrReplaceTempView("OTHER")
    mart = Mart(str(tmp_path), views={"OTHER": lambda: spark.range(5)})
    target = Target("FAILING", 1, ["OTHER"], "datamart.failing", "SELECT CAST(raise_error('stop') AS BIGINT) AS id FROM OTHER")
    outcome = star_schema.build_star_schema(spark, [target], mart, "2024-02-01").first()
    assert outcome.status == "Failed"
    assert spark.table("datamart.failing").count() == 3
    assert spark.table("OTHER").count() == 7


def test_a_table_can_change_its_columns_and_read_itself(spark):
    ensure_schema(spark, "datamart")
    overwrite_table(spark.range(3), "datamart.changing")
    overwrite_table(spark.table("datamart.changing").where("id > 0"), "datamart.changing")
    assert spark.table("datamart.changing").count() == 2
    overwrite_table(spark.table("datamart.changing").selectExpr("id", "'a' AS name"), "datamart.changing")
    assert spark.table("datamart.changing").columns == ["id", "name"]
