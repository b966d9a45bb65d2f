"""The scheduled runs: files to bronze, bronze to silver, silver to the marts,
the quality gate, model training and table upkeep, in that order.

Tasks share only tables.  Each run holds a lock under its root for its whole
duration, so two runs never overlap.  A failed quality gate stops training,
after its report row is written, but not upkeep.
"""

from __future__ import annotations

import datetime as dt
import time
import traceback
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import marts, quality
from ledgerlake.operators.quality import QualityGateError
from ledgerlake.plans import bronze, jobs, ml_jobs, upkeep_jobs
from ledgerlake.plans.silver import CUSTOMER_COLUMNS, CUSTOMERS, EVENT_COLUMNS, EVENTS, TRANSACTIONS, Feed, merge_batch, silver_flow
from ledgerlake.sources import TableStore
from ledgerlake.sources.history_table import HistoryTable
from ledgerlake.sources.tables import exclusive_lock

REPORT_SCHEMA = "step int, stage string, table_name string, status string, rows bigint, seconds double, detail string"


class RunReport:
    """Collects one row per step."""

    def __init__(self):
        self.rows: list[tuple] = []
        self.stopped = False
        self.error: Exception | None = None

    def step(self, stage: str, table: str, fn: Callable[[], int | None], despite_gate: bool = False) -> None:
        """Run one step; after a failed step the rest are skipped, after a failed gate all but ``despite_gate`` ones."""
        if self.error or (self.stopped and not despite_gate):
            self.rows.append((len(self.rows) + 1, stage, table, "skipped", None, 0.0, "an earlier step stopped the run"))
            return
        t0 = time.time()
        try:
            n = fn()
            self.rows.append((len(self.rows) + 1, stage, table, "ok", n, time.time() - t0, None))
        except QualityGateError as err:
            self.rows.append((len(self.rows) + 1, stage, table, "failed", None, time.time() - t0, str(err)))
            self.stopped = True
        except Exception as err:
            detail = f"{type(err).__name__}: {err}\n{traceback.format_exc()}"
            self.rows.append((len(self.rows) + 1, stage, table, "failed", None, time.time() - t0, detail))
            self.stopped = True
            self.error = err

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, REPORT_SCHEMA)


def build_marts(store: TableStore, silver: DataFrame, customers: DataFrame, report: RunReport, as_of: dt.date, kpi_as_of: dt.date) -> None:
    """The four marts from the open silver versions, each replacing its previous version."""
    txns = marts.open_transactions(silver)

    def write(name: str, df: DataFrame) -> int:
        store.replace(name, df, rebalance=True)
        return store.read(name).count()

    report.step("gold", "daily_revenue_summary", lambda: write("daily_revenue_summary", marts.daily_revenue(txns)))
    report.step(
        "gold", "customer_360",
        lambda: write("customer_360", marts.customer_360(customers, marts.rfm_scores(marts.rfm_base(txns, as_of)))),
    )
    report.step(
        "gold", "product_performance",
        lambda: write("product_performance", marts.product_performance(marts.product_monthly(txns))),
    )
    report.step("gold", "operational_kpis", lambda: write("operational_kpis", marts.operational_kpis(txns, kpi_as_of)))


def transaction_flow(
    spark: SparkSession,
    store: TableStore,
    txn_bronze: DataFrame,
    customers: DataFrame,
    report: RunReport,
    as_of: dt.date = jobs.MART_AS_OF,
    kpi_as_of: dt.date = jobs.KPI_AS_OF,
) -> None:
    """Bronze transactions through the silver history into the four marts."""

    def silver() -> int:
        silver_flow(store, txn_bronze, "transactions_silver", TRANSACTIONS, batch_size=100_000, columns=TRANSACTIONS.columns)
        return HistoryTable(store, "transactions_silver").read().count()

    report.step("silver", "transactions_silver", silver)
    if not report.stopped:
        build_marts(store, HistoryTable(store, "transactions_silver").current(), customers, report, as_of, kpi_as_of)


def customer_flow(store: TableStore, customer_bronze: DataFrame, customer_silver: DataFrame, report: RunReport, as_of: dt.datetime) -> None:
    """Merge the customer change feed into the customer history."""

    def merge() -> int:
        batch = CUSTOMERS.batch(customer_bronze)
        current = store.read("customer_silver") if store.exists("customer_silver") else customer_silver
        store.replace("customer_silver", merge_batch(current, batch, CUSTOMERS, as_of, CUSTOMER_COLUMNS))
        return store.read("customer_silver").count()

    report.step("silver", "customer_silver", merge)


class Tasks:
    """Runs tasks in order and notes each table they write.

    A failed quality gate fails its task, and tasks that need it are skipped.
    Any other error ends the run.
    """

    def __init__(self):
        self.status: dict[str, str] = {}
        self.rows: list[tuple] = []

    def run(self, task: str, needs: str | None, tables: dict[str, Callable[[], DataFrame]]) -> None:
        """``tables`` maps each table to a function that writes it and returns it as written."""
        self.status[task] = "succeeded" if needs is None or self.status[needs] == "succeeded" else "skipped"
        for table, write in tables.items():
            count = None
            if self.status[task] != "skipped":
                try:
                    count = write().count()
                except FailedGate as gate:
                    self.status[task], count = "failed", gate.reports.count()
            self.rows.append((task, table, self.status[task], count))


class FailedGate(Exception):
    """A quality check failed; ``reports`` is the table that says so."""

    def __init__(self, reports: DataFrame):
        super().__init__("quality checks failed")
        self.reports = reports


def nightly_run(
    spark: SparkSession,
    root: str,
    landing_root: str,
    tables: dict[str, DataFrame],
    as_of: dt.datetime = dt.datetime(2025, 7, 1),
    trials: int = 30,
    stale_after: dt.timedelta = dt.timedelta(hours=24),
) -> DataFrame:
    """The scheduled run: bronze, silver, marts, upkeep and, past the quality gate, model training.

    Returns ``task, table_name, status, rows`` for each table.  All tables lie
    under ``root`` and are continued by the next run.  A second run is refused
    while one is active; the lock of a killed run ends after ``stale_after``.
    """
    store = TableStore(spark, f"{root}/tables")
    tasks = Tasks()

    def history_of(name: str, source: DataFrame, feed: Feed, columns: list[str]) -> DataFrame:
        silver_flow(store, source, name, feed, batch_size=None, change_time=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), columns=columns)
        return HistoryTable(store, name).read()

    def customers() -> DataFrame:
        before = store.read("customers_silver") if store.exists("customers_silver") else tables["customer_silver"]
        return replaced("customers_silver", merge_batch(before, CUSTOMERS.batch(tables["customer_bronze"]), CUSTOMERS, as_of, CUSTOMER_COLUMNS))

    def replaced(name: str, df: DataFrame) -> DataFrame:
        store.replace(name, df, rebalance=True)
        return store.read(name)

    def txns() -> DataFrame:
        return marts.open_transactions(HistoryTable(store, "transactions_silver").current())

    def gate() -> DataFrame:
        silver = HistoryTable(store, "transactions_silver").current()
        checks = quality.silver_suite("transaction_id", "transaction_date", "amount")
        try:
            jobs.run_quality_gate(store, silver, "transactions_silver", checks, fail_on_error=True)
        except QualityGateError as failed:
            raise FailedGate(store.read(jobs.QUALITY_REPORT_TABLE)) from failed
        return store.read(jobs.QUALITY_REPORT_TABLE)

    def trained() -> DataFrame:
        run = ml_jobs.FraudRun(spark, features=tables["fraud_features"], root=f"{root}/models")
        ml_jobs.train_and_record(run, trials)
        return run.store.read("model_runs")

    def maintained(name: str, table: Callable[[], DataFrame]) -> DataFrame:
        kept = TableStore(spark, f"{root}/maintained")
        config = [target for target in upkeep_jobs.MAINTENANCE_CONFIG if target.name == name]
        upkeep_jobs.maintenance_flow(kept, {name: table()}, config, as_of)
        return kept.read(name)

    with exclusive_lock(spark, f"{root}/locks", stale_after):
        bronze.bronze_flow(spark, landing_root, f"{root}/bronze").await_all()
        good, bad = bronze.read_bronze(spark, f"{root}/bronze")
        tasks.run("ingest_bronze", None, {"events_bronze": lambda: good, "events_quarantine": lambda: bad})
        tasks.run("transform_silver", "ingest_bronze", {
            "events_silver": lambda: history_of("events_silver", good, EVENTS, EVENT_COLUMNS),
            "transactions_silver": lambda: history_of("transactions_silver", tables["txn_bronze"], TRANSACTIONS, TRANSACTIONS.columns),
            "customers_silver": customers,
        })
        tasks.run("build_gold", "transform_silver", {
            "daily_revenue_summary": lambda: replaced("daily_revenue_summary", marts.daily_revenue(txns())),
            "customer_360": lambda: replaced(
                "customer_360", marts.customer_360(store.read("customers_silver"), marts.rfm_scores(marts.rfm_base(txns(), as_of.date())))
            ),
            "product_performance": lambda: replaced("product_performance", marts.product_performance(marts.product_monthly(txns()))),
            "operational_kpis": lambda: replaced("operational_kpis", marts.operational_kpis(txns(), jobs.KPI_AS_OF)),
        })
        tasks.run("data_quality_gate", "build_gold", {jobs.QUALITY_REPORT_TABLE: gate})
        tasks.run("train_model", "data_quality_gate", {"model_runs": trained})
        tasks.run("maintenance", "build_gold", {
            "customers_silver": lambda: maintained("customer_silver", lambda: store.read("customers_silver")),
            "fraud_features": lambda: maintained("fraud_features", lambda: tables["fraud_features"]),
        })
    return spark.createDataFrame(tasks.rows, "task string, table_name string, status string, rows bigint")
