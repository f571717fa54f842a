"""Stored warehouse: staging tables, dimension snapshots, the fact, and load jobs.

Storage layout under one root folder (a shared file system or object store):

    commits/                             which of the folders below are in force
    staging/<feed>/                      one Parquet table per feed
    dimensions/<name>/snapshot=<id>/     every dimension load writes a new snapshot
    fact_sales/load=<id>/order_year=<y>/ every fact load adds a folder
    rejected_lines/load=<id>/            lines a fact load dropped, with reasons
    reports/<job>-<id>/                  step reports of the load jobs

A load writes new folders and then commits them, so readers never see a half-written
table, and a failed load leaves the previous state in place. The catalog's tables follow
each commit, so that the star can also be queried in SQL; the commits, not the catalog,
say what is stored, so every application finds the same keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.cleansing import weight_in_grams_exact
from starmart.operators.checks import Limit, check_column_limits
from starmart.operators.upsert import UpsertConflict, conflicting_keys, max_key
from starmart.plans import dimensions as D
from starmart.plans.commits import CommitLog
from starmart.plans.facts import (
    Dimensions,
    judged_fact_rows,
    key_fact_rows,
    load_counts,
    rejected_lines,
    with_order_year,
)
from starmart.schemas import FACT_STORAGE_SCHEMA, LINE_SOURCE, STAGING_ORDER, STAGING_SCHEMAS
from starmart.sources.feeds import read_staged, scan_source, stage_table


class StepFailed(RuntimeError):
    """A load step failed; the step report was written before this was raised."""

    def __init__(self, message: str, report_path: str):
        super().__init__(message)
        self.report_path = report_path


class CheckFailed(RuntimeError):
    """A gate check found violations, so the step wrote nothing."""


def _run_id() -> str:
    return uuid.uuid4().hex[:12]


@dataclass
class Warehouse:
    """A warehouse rooted at ``root``, with dimension tables in ``database``."""

    spark: SparkSession
    root: str
    database: str
    last_reports: dict[str, str] = field(default_factory=dict)

    @classmethod
    def create(cls, spark: SparkSession, root: str, database: str | None = None) -> "Warehouse":
        db = database or f"starmart_{_run_id()}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        return cls(spark, root.rstrip("/"), db)

    # ------------------------------------------------------------ staging
    def staging_path(self, feed: str) -> str:
        return f"{self.root}/staging/{feed}"

    def staged(self, feed: str) -> DataFrame:
        return read_staged(self.spark, self.staging_path(feed), feed)

    def staged_feeds(self) -> dict[str, DataFrame]:
        return {f: self.staged(f) for f in STAGING_ORDER}

    def _table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def register_staging(self, feed: str) -> None:
        """Makes a staged feed a typed table of the catalog."""
        table = self._table(f"staging_{feed}")
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STAGING_SCHEMAS[feed])
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{self.staging_path(feed)}'")
        self.spark.catalog.refreshTable(table)

    # ------------------------------------------------------------ stored tables
    @property
    def log(self) -> CommitLog:
        return CommitLog(self.spark, self.root)

    def reset(self) -> None:
        """Starts the warehouse anew: no dimensions, no fact. Earlier commits and their files stay."""
        last = self.log.last()
        self.log.commit({name: [] for name in last.tables}, run=f"reset-{_run_id()}", loads=-last.load_no)
        for name in last.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._table(name)}")

    def write_snapshot(self, name: str, df: DataFrame) -> str:
        """Stores rows in a folder of their own, which is not in force before it is committed."""
        folder = f"dimensions/{name}/snapshot={_run_id()}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        return folder

    def read_snapshot(self, folder: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{folder}")

    def dimension(self, name: str) -> DataFrame | None:
        folders = self.log.last().tables.get(name)
        return self.read_snapshot(folders[0]) if folders else None

    def publish_dimension(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as a new snapshot, then switch the table to it. Returns rows."""
        folder = self.write_snapshot(name, df)
        self.log.commit({name: [folder]})
        self.register(name, folder)
        return self.read_snapshot(folder).count()

    def register(self, name: str, folder: str) -> None:
        """Points the catalog's table at the folder."""
        table, path = self._table(name), f"{self.root}/{folder}"
        if self.spark.catalog.tableExists(table):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(table)
        else:
            self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")

    def dimensions(self) -> Dimensions:
        dims = {n: self.dimension(n) for n in
                ("dim_customer", "dim_product", "dim_sales_person", "dim_territory")}
        missing = [n for n, d in dims.items() if d is None]
        if missing:
            raise CheckFailed(f"dimensions not loaded: {missing}")
        return Dimensions(dims["dim_customer"], dims["dim_product"],
                          dims["dim_sales_person"], dims["dim_territory"])

    # ------------------------------------------------------------ fact
    def fact(self) -> DataFrame | None:
        """The stored fact (with ``load_no`` and ``order_year``), or None before the first load."""
        folders = self.log.last().tables.get("fact_sales")
        return self.read_fact(folders) if folders else None

    def read_fact(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(FACT_STORAGE_SCHEMA).option("basePath", f"{self.root}/fact_sales").parquet(
            *(f"{self.root}/{folder}" for folder in folders))

    def write_fact(self, rows: DataFrame, load_no: int) -> str:
        """Stores fact rows in a folder of their own, which is not in force before it is committed.

        They belong to the load ``load_no``, unless they have a column that says otherwise.
        """
        folder = f"fact_sales/load={_run_id()}"
        rows = rows if "load_no" in rows.columns else rows.withColumn("load_no", F.lit(load_no))
        with_order_year(rows).write.partitionBy("order_year").parquet(
            f"{self.root}/{folder}")
        return folder

    def append_fact(self, rows: DataFrame, run: str | None = None, counts: dict[str, int] | None = None) -> None:
        """Adds the rows as one load; ``run`` names it, so that a retry can tell that it has ended."""
        last = self.log.last()
        folder = self.write_fact(rows, last.load_no + 1)
        self.log.commit({"fact_sales": [*last.tables.get("fact_sales", []), folder]}, run, 1, counts)
        self.register_fact([folder])

    def append_loads(self, rows: DataFrame, run: str) -> int:
        """Adds several loads at once: one for each value of the column ``run``, in its order. Returns their number."""
        last, batch = self.log.last(), _run_id()
        load = F.concat(F.lit(f"{batch}-"), F.col(run))
        number = F.dense_rank().over(Window.orderBy(run)) + last.load_no
        loads = rows.select(run).distinct().withColumn("load_no", number).checkpoint()
        with_order_year(rows.join(F.broadcast(loads), run)).withColumn("load", load).drop(run) \
            .write.mode("append").partitionBy("load", "order_year").parquet(f"{self.root}/fact_sales")
        names = [r[0] for r in loads.orderBy("load_no").select(run).collect()]
        folders = {name: f"fact_sales/load={batch}-{name}" for name in names}
        if folders:
            self.log.commit_loads("fact_sales", folders)
            self.register_fact(list(folders.values()))
        return len(names)

    def register_all(self) -> None:
        """Brings the catalog's tables up to the last commit."""
        for name, folders in self.log.last().tables.items():
            if name == "fact_sales":
                self.register_fact(folders)
            elif folders and folders[0].startswith("dimensions/"):
                self.register(name, folders[0])

    def register_fact(self, added: list[str]) -> None:
        """Adds the folders' partitions to the catalog's fact table, which is created on first use."""
        table = self._table("fact_sales")
        if not self.spark.catalog.tableExists(table):
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FACT_STORAGE_SCHEMA)
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (load, order_year) "
                           f"LOCATION '{self.root}/fact_sales'")
            added = self.log.last().tables["fact_sales"]
        written = self.read_fact(added).select("load", "order_year").distinct().collect()
        parts = " ".join(
            f"PARTITION (load = '{load}', order_year = {'null' if year is None else year}) LOCATION "
            f"'{self.root}/fact_sales/load={load}/order_year={'__HIVE_DEFAULT_PARTITION__' if year is None else year}'"
            for load, year in written)
        if parts:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {parts}")

    # ------------------------------------------------------------ reports
    def write_report(self, job: str, report: DataFrame) -> str:
        path = f"{self.root}/reports/{job}-{_run_id()}"
        report.coalesce(1).write.parquet(path)
        self.last_reports[job] = path
        return path

    def read_report(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)


# ==================================================================== staging

STAGE_REPORT_SCHEMA = "feed string, step int, rows_staged bigint, status string"


def stage_sources(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    mode: str = "overwrite",
    scan: Callable[[SparkSession, str, str], DataFrame] = scan_source,
) -> DataFrame:
    """Copy the nine feeds into typed staging tables, in order; the catalog lists them.

    With ``scan=scan_table``, ``source_dir`` is a database whose tables are the feeds.

    The first failure stops the rest; the step report is written and then
    :class:`StepFailed` is raised. Returns the report read back.
    """
    steps: list[tuple[str, int, int | None, str]] = []
    error: Exception | None = None
    for i, feed in enumerate(STAGING_ORDER, start=1):
        try:
            src = scan(spark, source_dir, feed)
            stage_table(src, feed, warehouse.staging_path(feed), mode)
            warehouse.register_staging(feed)
            rows = warehouse.staged(feed).count() if mode == "overwrite" else src.count()
            steps.append((feed, i, rows, "ok"))
        except Exception as exc:  # the report records which feed failed
            steps.append((feed, i, None, "failed"))
            error = exc
            break
    path = warehouse.write_report(
        "stage_sources", spark.createDataFrame(steps, STAGE_REPORT_SCHEMA)
    )
    if error is not None:
        raise StepFailed(f"staging stopped: {error}", path) from error
    return warehouse.read_report(path)


# ==================================================================== gates

def customer_limits() -> list[Limit]:
    """Width limits the customer dimension load must respect."""
    return [
        Limit("full_name", F.col("full_name"), 100),
        Limit("phone_number", F.col("phone_number"), 20),
        Limit("postal_code", F.col("postal_code"), 20),
    ]


def product_limits() -> list[Limit]:
    """Numeric capacity of the product dimension: grams must stay below 10,000,000."""
    grams = F.round(weight_in_grams_exact("weight", "weight_unit_measure_code"), 3)
    return [Limit("weight_in_grams", grams, below=10_000_000)]


def _gate_limits(df: DataFrame, table: str, limits: list[Limit]) -> None:
    violations = check_column_limits(df, table, limits).collect()
    if violations:
        detail = ", ".join(f"{r['column_name']}: {r['violations']}" for r in violations)
        raise CheckFailed(f"{table} has values that do not fit: {detail}")


def _gate_upsert(current: DataFrame | None, source: DataFrame, natural_key: str) -> None:
    if current is not None and conflicting_keys(current, source, natural_key).limit(1).count():
        raise UpsertConflict(f"several source rows match one existing row on {natural_key}")


# ==================================================================== loads

LOAD_REPORT_SCHEMA = (
    "step_name string, position int, status string, rows_written bigint, rows_rejected bigint"
)
WAREHOUSE_STEPS = ("dim_customer", "dim_product", "dim_sales_person", "dim_territory",
                   "fact_sales")


def load_customer_step(wh: Warehouse, feeds: dict[str, DataFrame]) -> int:
    customers, addresses = feeds["individual_customer"], feeds["customer_address"]
    _gate_limits(D.clean_customers(customers, addresses), "individual_customer", customer_limits())
    current = wh.dimension("dim_customer")
    _gate_upsert(current, customers, "customer_id")
    return wh.publish_dimension("dim_customer", D.load_dim_customer(customers, addresses, current))


def load_product_step(wh: Warehouse, feeds: dict[str, DataFrame]) -> int:
    products = feeds["product"]
    _gate_limits(products, "product", product_limits())
    current = wh.dimension("dim_product")
    _gate_upsert(current, products, "product_id")
    dim = D.load_dim_product(
        products, feeds["product_subcategory"], feeds["product_category"], current
    )
    return wh.publish_dimension("dim_product", dim)


def load_sales_person_step(wh: Warehouse, feeds: dict[str, DataFrame]) -> int:
    people = feeds["sales_person"]
    current = wh.dimension("dim_sales_person")
    _gate_upsert(current, D.clean_sales_people(people), "sales_person_id")
    return wh.publish_dimension("dim_sales_person", D.load_dim_sales_person(people, current))


def load_territory_step(wh: Warehouse, feeds: dict[str, DataFrame]) -> int:
    territories = feeds["sales_territory"]
    current = wh.dimension("dim_territory")
    _gate_upsert(current, territories, "territory_id")
    return wh.publish_dimension("dim_territory", D.load_dim_territory(territories, current))


def load_fact_step(
    wh: Warehouse, details: DataFrame, headers: DataFrame, dims: Dimensions | None = None, run: str | None = None,
) -> dict[str, int]:
    """Append the new lines to the fact. Returns the counts of :func:`load_counts`.

    All lines are judged in one pass, which is stored first: rows evaluated after the
    append would see themselves in the fact. The rejected lines are stored with their
    reasons in the same commit. A run that has committed under the name ``run`` is not
    repeated, so that a retry loads no line without an id twice.
    """
    done = wh.log.counts_of(run) if run else None
    if done is not None:
        return done
    source = tuple(c for c in LINE_SOURCE.names if c in details.columns)
    judged = judged_fact_rows(details, headers, dims or wh.dimensions(), wh.fact(), source).checkpoint()
    changes, counts = store_load(wh, judged)
    wh.log.commit(changes, run, 1, counts)
    wh.register_fact(changes["fact_sales"][-1:])
    return counts


def store_load(wh: Warehouse, judged: DataFrame) -> tuple[dict[str, list[str]], dict[str, int]]:
    """Writes a load's fact rows, keyed above those in force, and its rejected lines, for a commit to come."""
    last, stored = wh.log.last(), wh.fact()
    start = max_key(stored, "fact_sales_order_detail_key") if stored is not None else 0
    fact = wh.write_fact(key_fact_rows(judged.where(F.col("reason").isNull()), start), last.load_no + 1)
    added = {"fact_sales": fact, "rejected_lines": store_rejected(wh, judged, last.load_no + 1)}
    return {name: [*last.tables.get(name, []), folder] for name, folder in added.items()}, load_counts(judged)


def store_rejected(wh: Warehouse, judged: DataFrame, load_no: int) -> str:
    """Writes the lines that cannot load, with their reasons, for a commit to come."""
    folder = f"rejected_lines/load={_run_id()}"
    rejected_lines(judged).withColumn("load_no", F.lit(load_no)).write.parquet(f"{wh.root}/{folder}")
    return folder


def load_warehouse(wh: Warehouse, feeds: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load customer, product, salesperson and territory dimensions, then the fact.

    Each step writes only after its checks pass. A failing step is recorded,
    later steps are skipped and earlier writes stay; the report is written and
    :class:`StepFailed` raised. Reads the staging tables unless ``feeds`` is given.
    """
    feeds = feeds or wh.staged_feeds()
    steps = {
        "dim_customer": lambda: (load_customer_step(wh, feeds), None),
        "dim_product": lambda: (load_product_step(wh, feeds), None),
        "dim_sales_person": lambda: (load_sales_person_step(wh, feeds), None),
        "dim_territory": lambda: (load_territory_step(wh, feeds), None),
        "fact_sales": lambda: _fact_step_counts(wh, feeds),
    }
    report: list[tuple] = []
    error: Exception | None = None
    for position, name in enumerate(WAREHOUSE_STEPS, start=1):
        if error is not None:
            report.append((name, position, "skipped", None, None))
            continue
        try:
            written, rejected = steps[name]()
            report.append((name, position, "ok", written, rejected))
        except Exception as exc:  # recorded in the report, raised after it is written
            error = exc
            report.append((name, position, "failed", None, None))
    path = wh.write_report("load_warehouse", wh.spark.createDataFrame(report, LOAD_REPORT_SCHEMA))
    if error is not None:
        raise StepFailed(f"warehouse load stopped: {error}", path) from error
    return wh.read_report(path)


def _fact_step_counts(wh: Warehouse, feeds: dict[str, DataFrame]) -> tuple[int, int]:
    counts = load_fact_step(wh, feeds["order_detail"], feeds["order_header"])
    return counts["rows_written"], counts["rows_rejected"]


REFRESH_REPORT_SCHEMA = "phase string, step_name string, position int, status string, rows bigint"


def refresh_warehouse(spark: SparkSession, source_dir: str, wh: Warehouse) -> DataFrame:
    """Stage the nine feeds (overwrite), then load the warehouse from staging.

    Returns the two step reports as one. Any failed step raises
    :class:`StepFailed` after the combined report is written; a rerun redoes
    every step, and completed dimension upserts are idempotent.
    """
    stage_path = load_path = None
    error: StepFailed | None = None
    try:
        stage_sources(spark, source_dir, wh, mode="overwrite")
    except StepFailed as exc:
        error, stage_path = exc, exc.report_path
    stage = wh.read_report(stage_path) if stage_path else _latest_report(wh, "stage_sources")
    parts = [stage.select(
        F.lit("stage").alias("phase"), F.col("feed").alias("step_name"),
        F.col("step").alias("position"), "status", F.col("rows_staged").alias("rows"),
    )]
    if error is None:
        try:
            load_warehouse(wh)
        except StepFailed as exc:
            error, load_path = exc, exc.report_path
        load = wh.read_report(load_path) if load_path else _latest_report(wh, "load_warehouse")
        parts.append(load.select(
            F.lit("load").alias("phase"), "step_name", "position", "status",
            F.col("rows_written").alias("rows"),
        ))
    combined = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    path = wh.write_report("refresh_warehouse", combined)
    if error is not None:
        raise StepFailed(f"refresh stopped: {error}", path) from error
    return wh.read_report(path)


def _latest_report(wh: Warehouse, job: str) -> DataFrame:
    return wh.read_report(wh.last_reports[job])
