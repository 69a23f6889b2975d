"""Long tables are dealt to more tasks, so that no task grows with them."""

from pyspark.sql import functions as F

from duelens import warehouse
from duelens.operators import acceptance
from duelens.plans.report import overdue_by_month_and_amount
from duelens.session import setting
from duelens.sources.tables import Deliveries
from tests import golden


def test_more_payments_take_more_tasks(spark, monkeypatch):
    """With room for two records in a task, a loan's payments still meet, are picked and summed up in one shuffle."""
    given = golden.deliveries(spark, with_changes=True)
    plain = acceptance.load_portfolio(given)
    monkeypatch.setattr(acceptance, "ROWS_PER_TASK", 2)
    copies = F.explode(F.sequence(F.lit(1), F.lit(4)))  # exact repeats count once
    longer = Deliveries(given.borrowers, given.credits, given.repayments.withColumn("_copy", copies).drop("_copy"))
    tasks = -(-longer.repayments.count() // 2)
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = acceptance.load_portfolio(longer)
    assert dealt.payments.kept.rdd.getNumPartitions() == tasks
    assert sorted(dealt.facts().collect()) == sorted(plain.facts().collect())
    assert overdue_by_month_and_amount(dealt.facts()).collect() == overdue_by_month_and_amount(plain.facts()).collect()


def test_tasks_stay_small_with_many_shuffle_partitions(spark, monkeypatch):
    """More shuffle partitions than tasks are asked for aren't merged into a few large tasks."""
    given = golden.deliveries(spark, with_changes=True)
    plain = sorted(acceptance.load_portfolio(given).facts().collect())
    monkeypatch.setattr(acceptance, "ROWS_PER_TASK", 2)
    with setting(spark, "spark.sql.shuffle.partitions", "60"):
        assert 4 < -(-given.repayments.count() // 2) < 60
        facts = acceptance.load_portfolio(given).facts()
        assert facts.rdd.getNumPartitions() == 60
        assert sorted(facts.collect()) == plain


def test_more_payments_take_more_buckets(spark, scratch, monkeypatch):
    """Tables made for a long delivery get a bucket for every so many of its payments, and load the same rows.

    In each load only the batch is shuffled to find its new payments, not the table."""
    given = golden.deliveries(spark, with_changes=True)
    loaded, plans = [], []

    def planned(records, *args):
        plans.append(records._jdf.queryExecution().executedPlan().toString())
        return acceptance.distinct_records(records, *args)

    monkeypatch.setattr(warehouse, "distinct_records", planned)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # the tables here are small enough to be broadcast
    for name, room in (("few", 1_000_000), ("many", 1)):
        monkeypatch.setattr(warehouse, "ROWS_PER_BUCKET", room)
        wh = warehouse.Warehouse(spark, f"{scratch}/{name}")
        summary = wh.load_all(given)
        payments = wh.table("core", "payments").select("client_id", "loan_name", "payment_number", "paid_fact_amount", "status", "batch")
        loaded.append((summary, sorted(payments.collect()), spark.read.parquet(f"{wh.root}/table_buckets").first()[0]))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert loaded[0][:2] == loaded[1][:2]
    most = given.repayments.groupBy("file_name").count().agg(F.max("count")).first()[0]
    assert [buckets for *_, buckets in loaded] == [8, max(8, most)] and most > 8
    lookups = [plan for plan in plans if ".payments[" in plan]
    assert lookups and all(plan.count("Exchange hashpartitioning") == 1 for plan in lookups), lookups


def test_payments_are_dealt_once(spark, scratch, monkeypatch):
    """A long batch is dealt by loan once; its known payments and its loans are found there, and its rows get ids there."""
    plans, judge = [], warehouse.Warehouse._judged

    def planned(self, records, table, *args, **options):
        if table == "payments":
            plans.append(records._jdf.queryExecution().executedPlan().toString())
        return judge(self, records, table, *args, **options)

    monkeypatch.setattr(warehouse.Warehouse, "_judged", planned)
    monkeypatch.setattr(warehouse, "ROWS_PER_BUCKET", 1)
    given = golden.deliveries(spark, with_changes=True)
    wh = warehouse.Warehouse(spark, f"{scratch}/dealt")
    wh.load_all(given)
    # one exchange brings the payments, the other one the loans
    assert plans and all(plan.count("Exchange ") == 2 and plan.count("SortMergeJoin") == 0 for plan in plans), plans
    ids = [row["id"] for row in wh.table("core", "payments").orderBy("batch", "id").collect()]
    assert ids == list(range(1, len(ids) + 1)) != []
    staged = wh.table("staging", "payments").select("id", "client_id", "loan_name", "payment_number")
    assert sorted(staged.collect()) == sorted(wh.table("core", "payments").select(staged.columns).collect())
