"""Jobs that refresh stored results.

Each job reads the inputs with their declared schemas, builds its views
with :class:`~pricewise.plans.run.PricingRun`, and stores the results in a
store folder (a shared, cluster-wide location):

* ``<store>/dashboard``  product opportunities and marketplace summary
* ``<store>/workspace``  price insights, SKU summary and daily dynamics
* ``<store>/price_point_history``, ``<store>/recommendations``  append-only
  tables, one partition per run stamp

Snapshots are versioned and committed atomically (see
:mod:`pricewise.sources.store`); shared intermediate frames are written to
the version's work folder and read back, which cuts lineage so a lost
executor costs a re-read rather than a recomputation.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.config import DEFAULT_THRESHOLDS, Thresholds, as_date, stamp_after
from pricewise.operators import facts, optimization, quality, workspace
from pricewise.operators.keys import CONNECTION, SKU, TENANT
from pricewise.plans.run import PricingRun, storing
from pricewise.session import configure
from pricewise.sources import store as st
from pricewise.sources.readers import InputTables, load_inputs
from pricewise.sources.schemas import TABLE_SCHEMAS

DASHBOARD, WORKSPACE = "dashboard", "workspace"


def _run_key(as_of, at=None) -> str:
    key = as_date(as_of).isoformat()
    if at is not None:
        key += "_" + _stamp_text(at)
    return key.replace(":", "").replace("-", "")


def _stamp_text(at) -> str:
    if isinstance(at, _dt.datetime):
        at = at.astimezone(_dt.timezone.utc) if at.tzinfo else at
        return at.strftime("%Y-%m-%dT%H:%M:%S")
    return str(at)


def _keeper(root: str):
    return storing(root)


# -- loads ------------------------------------------------------------------

def load_table(spark: SparkSession, source_path: str, name: str, target: str) -> DataFrame:
    """Read one input table with its declared schema and store it typed.

    Every row is kept as read (no filtering or de-duplication); a file whose
    columns cannot be read with the declared types fails the job.
    """
    from pricewise.sources.readers import read_table
    df = read_table(spark, source_path, TABLE_SCHEMAS[name])
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def load_inputs_to(spark: SparkSession, source_dir: str, target_dir: str,
                   names=("order_lines", "ad_reports", "product_costs")) -> InputTables:
    """Load the input tables into ``target_dir`` and return them typed."""
    src = load_inputs(spark, source_dir)
    for name in names:
        load_table(spark, src.path(name), name, f"{target_dir.rstrip('/')}/{name}.parquet")
    return load_inputs(spark, target_dir)


# -- snapshots --------------------------------------------------------------

def refresh_dashboard_snapshot(spark: SparkSession, inputs: InputTables, store: str, as_of,
                               thresholds: Thresholds = DEFAULT_THRESHOLDS,
                               version: str | None = None,
                               run: PricingRun | None = None) -> str:
    """Rebuild the stored pricing dashboard; returns the committed version.

    The product list is stored sorted by SKU key and the summary by tenant
    connection key. With an explicit ``version`` the job is restartable.
    """
    configure(spark)
    version = version or st.new_version()
    if st.is_committed(spark, store, DASHBOARD, version):
        return version
    work = f"{store.rstrip('/')}/{DASHBOARD}/_work/{version}"
    run = run or PricingRun.from_inputs(inputs, as_of, thresholds=thresholds,
                                        materialize=_keeper(work))
    return st.publish_snapshot(spark, store, DASHBOARD, {
        "products": (run.products, SKU), "summary": (run.dashboard, CONNECTION)}, version)


def refresh_workspace_snapshot(spark: SparkSession, inputs: InputTables, store: str, as_of,
                               thresholds: Thresholds = DEFAULT_THRESHOLDS,
                               version: str | None = None,
                               run: PricingRun | None = None) -> str:
    """Rebuild the stored product workspace; returns the committed version."""
    configure(spark)
    version = version or st.new_version()
    if st.is_committed(spark, store, WORKSPACE, version):
        return version
    work = f"{store.rstrip('/')}/{WORKSPACE}/_work/{version}"
    run = run or PricingRun.from_inputs(inputs, as_of, thresholds=thresholds,
                                        materialize=_keeper(work))
    return st.publish_snapshot(spark, store, WORKSPACE, {
        "price_insights": (run.insights.select(*workspace.INSIGHT_COLUMNS), SKU + ["price"]),
        "summary": (run.ws_summary, SKU),
        "daily_dynamics": (run.dynamics, SKU + ["order_date"])}, version)


def refresh_ad_opportunities(spark: SparkSession, ads: DataFrame, store: str,
                             thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Advertising opportunities from the stored product list and live ads.

    Fails with :class:`~pricewise.sources.store.SnapshotMissing` when no
    dashboard snapshot has been committed.
    """
    from pricewise.operators import advertising
    products = st.read_snapshot(spark, store, DASHBOARD, "products")
    totals = advertising.ads_window_totals(ads, thresholds.window_days)
    return advertising.ad_opportunities(advertising.ad_signals(products, totals, thresholds), thresholds)


# -- append-only history tables ---------------------------------------------

def append_price_point_snapshot(spark: SparkSession, run: PricingRun, store: str, at) -> DataFrame:
    """Append the run's price points to the history table, stamped ``at``.

    Re-running with the same stamp replaces that snapshot's rows only.
    """
    snap = optimization.price_point_snapshot(run.points, run.sales, at)
    path = f"{store.rstrip('/')}/price_point_history"
    st.write_run(snap, path, "snapshot", _stamp_text(at), SKU)
    return (spark.read.parquet(path).filter(F.col("snapshot") == _stamp_text(at))
            .select(*optimization.SNAPSHOT_COLUMNS))


def append_recommendations(spark: SparkSession, run: PricingRun, plans: DataFrame,
                           items: DataFrame, store: str, at) -> DataFrame:
    """Append this run's plan recommendations, stamped ``at`` (idempotent)."""
    recs = optimization.plan_recommendations(plans, items, run.current, run.candidates, run.skus,
                                             run.best_wide, run.profit_wide, at)
    path = f"{store.rstrip('/')}/recommendations"
    st.write_run(recs, path, "run", _stamp_text(at), ["plan_item_id"])
    return spark.read.parquet(path).filter(F.col("run") == _stamp_text(at)).drop("run")


# -- nightly ----------------------------------------------------------------

def _step_done(spark, marker: str) -> bool:
    return st.read_table_or_none(spark, marker) is not None


def _mark(spark, marker: str, rows: int) -> None:
    spark.createDataFrame([(rows,)], "rows long").coalesce(1).write.mode("overwrite").parquet(marker)


def nightly_refresh(spark: SparkSession, source_dir: str, store: str, as_of, at=None,
                    thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Load inputs and rebuild every stored result in dependency order.

    Each step records completion under ``<store>/_runs/<run key>``; a
    re-started run skips finished steps, re-writes a partly written
    snapshot version (never a committed one) and replaces, never
    duplicates, its own rows in the append-only tables. Returns one row per
    table written with the rows it holds after the run (for the
    append-only tables, the rows stamped with this run).
    """
    configure(spark)
    at = at or stamp_after(as_of)
    key = _run_key(as_of, at)
    root = store.rstrip("/")
    runs = f"{root}/_runs/{key}"
    typed_dir = f"{root}/inputs/{key}"
    if not _step_done(spark, f"{runs}/load"):
        load_inputs_to(spark, source_dir, typed_dir,
                       ("order_lines", "ad_reports", "product_costs",
                        "optimization_plans", "optimization_plan_items"))
        _mark(spark, f"{runs}/load", 0)
    inputs = load_inputs(spark, typed_dir)
    work = f"{root}/_work/{key}"
    run = PricingRun.from_inputs(inputs, as_of, thresholds=thresholds, materialize=_keeper(work))
    refresh_dashboard_snapshot(spark, inputs, store, as_of, thresholds, version=key, run=run)
    refresh_workspace_snapshot(spark, inputs, store, as_of, thresholds, version=key, run=run)
    if not _step_done(spark, f"{runs}/price_points"):
        append_price_point_snapshot(spark, run, store, at)
        _mark(spark, f"{runs}/price_points", 0)
    if not _step_done(spark, f"{runs}/recommendations"):
        append_recommendations(spark, run, inputs.plans, inputs.plan_items, store, at)
        _mark(spark, f"{runs}/recommendations", 0)
    stamp = _stamp_text(at)
    counts = [
        ("dashboard_products", st.read_snapshot(spark, store, DASHBOARD, "products", key)),
        ("dashboard_summary", st.read_snapshot(spark, store, DASHBOARD, "summary", key)),
        ("workspace_price_insights", st.read_snapshot(spark, store, WORKSPACE, "price_insights", key)),
        ("workspace_summary", st.read_snapshot(spark, store, WORKSPACE, "summary", key)),
        ("workspace_daily_dynamics", st.read_snapshot(spark, store, WORKSPACE, "daily_dynamics", key)),
        ("price_point_history", spark.read.parquet(f"{root}/price_point_history")
         .filter(F.col("snapshot") == stamp)),
        ("recommendations", spark.read.parquet(f"{root}/recommendations")
         .filter(F.col("run") == stamp)),
    ]
    out = None
    for name, df in counts:
        part = df.groupBy().count().select(F.lit(name).alias("output_table"),
                                           F.col("count").cast("bigint").alias("row_count"))
        out = part if out is None else out.unionByName(part)
    return out


# -- history backfill -------------------------------------------------------

BACKFILL_COLUMNS = [
    "as_of", "user_id", "seller_connection_id", "marketplace", "marketplace_id",
    "qualified_skus", "qualified_revenue_60d", "qualified_profit_60d",
    "revenue_opportunity_60d", "profit_opportunity_60d", "avg_pricing_evidence_score",
]


def month_ends(last, count: int) -> list[_dt.date]:
    """The last day of each of ``count`` months ending with ``last``'s month."""
    last = as_date(last)
    out = []
    y, m = last.year, last.month
    for _ in range(count):
        nxt = _dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - _dt.timedelta(days=1))
        y, m = (y - 1, 12) if m == 1 else (y, m - 1)
    return sorted(out)


def dashboard_history_backfill(spark: SparkSession, inputs: InputTables, dates,
                               thresholds: Thresholds = DEFAULT_THRESHOLDS,
                               work_dir: str | None = None) -> DataFrame:
    """The dashboard summary as it would have looked at each past date.

    For date ``d`` only order lines and ad reports dated up to ``d`` count,
    costs are taken whole. The lines are reduced to daily rows once and the
    daily sales-and-ads fact built once; each date then filters those. With
    ``work_dir`` the two shared frames, and each date's shared frames, are
    stored and read back, so every frame is computed once.
    """
    configure(spark)
    # The summary's rows hold no descriptive texts.
    base = facts.day_price_base(inputs.orders, inputs.costs, texts=False)
    fact = facts.daily_sku_fact(inputs.orders, inputs.ads, texts=False)
    if work_dir:
        base = st.materialize(base, f"{work_dir}/base")
        fact = st.materialize(fact, f"{work_dir}/fact")
    out = None
    for d in sorted({as_date(x) for x in dates}):
        day = F.lit(d)
        run = PricingRun(inputs.orders.filter(F.col("order_date") <= day),
                         inputs.ads.filter(F.col("report_date") <= day), inputs.costs, d,
                         thresholds=thresholds,
                         base=base.filter(F.col("order_date") <= day),
                         fact=fact.filter(F.col("report_date") <= day),
                         materialize=storing(f"{work_dir}/{d.isoformat()}") if work_dir else None)
        rows = run.dashboard.withColumn("as_of", day).select(*BACKFILL_COLUMNS)
        out = rows if out is None else out.unionByName(rows)
    return out


# -- incremental workspace refresh ------------------------------------------

INCREMENTAL = "workspace_incremental"


def tenant_fingerprints(inputs: InputTables) -> DataFrame:
    """Per tenant: row counts and order-independent hashes of its input rows.

    Two states of the inputs give equal fingerprints for a tenant exactly
    when (up to 64-bit hash collisions) its multiset of rows is the same.
    """
    parts = []
    for name, df in (("orders", inputs.orders), ("ads", inputs.ads), ("costs", inputs.costs)):
        # A hash skips NULLs, so each column adds whether it is one.
        h = F.xxhash64(*[x for c in df.columns for x in (F.col(c), F.col(c).isNull())])
        parts.append(df.groupBy(*TENANT).agg(
            F.count(F.lit(1)).alias(f"{name}_rows"),
            F.sum(h.cast("decimal(38,0)")).alias(f"{name}_hash")))
    fp = parts[0]
    for p in parts[1:]:
        cond = [fp[k].eqNullSafe(p[k]) for k in TENANT]
        fp = fp.join(p, cond, "full").select(
            *[F.coalesce(fp[k], p[k]).alias(k) for k in TENANT],
            *[c for c in fp.columns if c not in TENANT], *[c for c in p.columns if c not in TENANT])
    return fp


def incremental_workspace_refresh(spark: SparkSession, inputs: InputTables, store: str, as_of,
                                  thresholds: Thresholds = DEFAULT_THRESHOLDS) -> str:
    """Refresh the stored workspace summary only for tenants whose inputs changed.

    Each version stores the summary and the per-tenant fingerprints of the
    inputs it was built from (the point up to which input was processed).
    Tenants with changed, new or vanished fingerprints are recomputed from
    their own rows only; other tenants' rows are copied unchanged. The first
    run builds everything. Returns the committed version.
    """
    configure(spark)
    as_of = as_date(as_of)
    version = st.new_version()
    root = f"{store.rstrip('/')}/{INCREMENTAL}"
    fresh = tenant_fingerprints(inputs)
    try:
        prev = st.latest_version(spark, store, INCREMENTAL)
    except st.SnapshotMissing:
        prev = None
    if prev is None:
        run = PricingRun.from_inputs(inputs, as_of, thresholds=thresholds)
        summary = run.ws_summary
    else:
        old_summary = st.read_snapshot(spark, store, INCREMENTAL, "summary", prev)
        old_fp = st.read_snapshot(spark, store, INCREMENTAL, "fingerprints", prev)
        state = st.read_snapshot(spark, store, INCREMENTAL, "state", prev).first()
        fcols = [c for c in fresh.columns if c not in TENANT]
        cond = [fresh[k].eqNullSafe(old_fp[k]) for k in TENANT]
        both = fresh.join(old_fp, cond, "full")
        tenant = [F.coalesce(fresh[k], old_fp[k]).alias(k) for k in TENANT]
        if state is not None and state["as_of"] == as_of:
            same = F.lit(True)
            for c in fcols:
                same = same & fresh[c].eqNullSafe(old_fp[c])
            changed = both.filter(~same).select(*tenant)
        else:
            # A new reporting date moves every tenant's window.
            changed = both.select(*tenant)
        scoped = inputs

        def only(df):
            c = [df[k].eqNullSafe(changed[k]) for k in TENANT]
            return df.join(changed, c, "left_semi")

        run = PricingRun(only(scoped.orders), only(scoped.ads), only(scoped.costs), as_of,
                         thresholds=thresholds)
        keep_cond = [old_summary[k].eqNullSafe(changed[k]) for k in TENANT]
        kept = old_summary.join(changed, keep_cond, "left_anti")
        summary = kept.unionByName(run.ws_summary.select(*old_summary.columns))
    vroot = f"{root}/v={version}"
    summary.orderBy(*SKU).write.mode("overwrite").parquet(f"{vroot}/summary")
    fresh.write.mode("overwrite").parquet(f"{vroot}/fingerprints")
    spark.createDataFrame([(as_of,)], "as_of date").write.mode("overwrite").parquet(f"{vroot}/state")
    st.commit_version(spark, store, INCREMENTAL, version, ["summary", "fingerprints", "state"])
    return version


# -- experiments and imports ------------------------------------------------

def update_experiment_results(spark: SparkSession, inputs: InputTables, store: str, as_of,
                              at=None) -> DataFrame:
    """Merge measured outcomes into the stored experiments table by id.

    The table lives under ``<store>/experiments`` as committed versions. Each
    run takes the experiments from the input table, new ones included, and
    their earlier measurements from the stored one; stored experiments that
    the input no longer has are kept. Rows whose measured values did not change
    keep their ``updated_at``, so a repeated run changes nothing.
    """
    configure(spark)
    at = at or stamp_after(as_of)
    try:
        stored = st.read_snapshot(spark, store, "experiments", "table")
        measured = stored.select("id", F.col("updated_at").alias("_measured_at"), *optimization.MEASURED_COLUMNS)
        current = (inputs.experiments.join(measured, "id", "left")
                   .withColumn("updated_at", F.greatest("updated_at", "_measured_at")).drop("_measured_at")
                   .unionByName(stored.join(inputs.experiments.select("id"), "id", "left_anti")))
    except st.SnapshotMissing:
        current = inputs.experiments
    tests = optimization.test_dates(current, as_of)
    sales = facts.day_price_base(optimization.rows_on_days(inputs.orders, "order_date", tests), inputs.costs)
    ads = facts.daily_ads(optimization.rows_on_days(inputs.ads, "report_date", tests))
    outcomes = optimization.experiment_outcomes(current, sales, ads, as_of)
    merged = optimization.merge_experiment_results(current, outcomes, at)
    version = st.new_version()
    merged.orderBy("id").write.mode("overwrite").parquet(
        f"{store.rstrip('/')}/experiments/v={version}/table")
    st.commit_version(spark, store, "experiments", version, ["table"])
    return st.read_snapshot(spark, store, "experiments", "table", version)


def merge_order_line_imports(spark: SparkSession, batch: DataFrame, store: str) -> DataFrame:
    """Merge one batch of imported order lines into the current-state table."""
    configure(spark)
    try:
        current = st.read_snapshot(spark, store, "order_lines_current", "table")
    except st.SnapshotMissing:
        current = None
    merged = quality.merge_order_line_imports(current, batch)
    version = st.new_version()
    merged.write.mode("overwrite").parquet(
        f"{store.rstrip('/')}/order_lines_current/v={version}/table")
    st.commit_version(spark, store, "order_lines_current", version, ["table"])
    return st.read_snapshot(spark, store, "order_lines_current", "table", version)


def split_invalid_order_lines(spark: SparkSession, orders: DataFrame, store: str) -> DataFrame:
    """Write unusable order lines to a quarantine table and the rest to the
    clean table; returns the quarantine table as stored."""
    configure(spark)
    valid, invalid = quality.split_invalid_order_lines(orders)
    version = st.new_version()
    root = f"{store.rstrip('/')}/order_lines_split/v={version}"
    # Each part is written as it is read. One write into both folders would first
    # sort every line by its folder; files without a NULL are skipped in the second pass.
    for part, lines in (("clean", valid.withColumn("reason", F.lit(None).cast("string"))), ("quarantine", invalid)):
        lines.write.mode("overwrite").parquet(f"{root}/all/part={part}")
    st.commit_version(spark, store, "order_lines_split", version, ["all"])
    return (spark.read.parquet(f"{root}/all").filter(F.col("part") == "quarantine")
            .drop("part"))


def read_clean_order_lines(spark: SparkSession, store: str) -> DataFrame:
    """The clean side of the newest committed split."""
    v = st.latest_version(spark, store, "order_lines_split")
    return (spark.read.parquet(f"{store.rstrip('/')}/order_lines_split/v={v}/all")
            .filter(F.col("part") == "clean").drop("part", "reason"))


def start_price_experiments(spark: SparkSession, inputs: InputTables, store: str, at) -> DataFrame:
    """Open experiments for untested applied recommendations; returns those started.

    They are added to the versions that :func:`update_experiment_results`
    keeps under ``<store>/experiments``. A repeated run starts none.
    """
    configure(spark)
    current = optimization.with_measured_columns(inputs.experiments)
    try:
        stored = st.read_snapshot(spark, store, "experiments", "table")
        current = stored.unionByName(current.join(stored.select("id"), "id", "left_anti"))
    except st.SnapshotMissing:
        pass
    version = st.new_version()
    path = st.version_path(store, "experiments", version)
    new = st.materialize(optimization.started_experiments(inputs.recommendations, current, at), f"{path}/started")
    current.unionByName(optimization.with_measured_columns(new)).write.parquet(f"{path}/table")
    st.commit_version(spark, store, "experiments", version, ["table", "started"])
    return new


def repair_plan_references(spark: SparkSession, inputs: InputTables, store: str) -> DataFrame:
    """Store plan tables whose references all hold; returns what became of each row.

    Items without a plan, and recommendations and experiments without an item,
    are removed; an experiment's link to a missing recommendation is cleared.
    """
    configure(spark)
    version = st.new_version()

    def keep(df: DataFrame, name: str) -> DataFrame:
        return st.materialize(df, f"{st.version_path(store, 'plan_repairs', version)}/{name}")

    items = keep(optimization.mark_orphans(inputs.plan_items, "plan_id", inputs.plans), "optimization_plan_items")
    owners = items.filter(F.col("action") == "kept")
    recs = keep(optimization.mark_orphans(inputs.recommendations, "plan_item_id", owners), "price_recommendations")
    tests = optimization.mark_orphans(inputs.experiments, "plan_item_id", owners)
    tests = keep(optimization.clear_links(tests, "recommendation_id", recs.filter(F.col("action") == "kept")), "price_experiments")
    marked = {"optimization_plans": inputs.plans.withColumn("action", F.lit("kept")), "optimization_plan_items": items,
              "price_recommendations": recs, "price_experiments": tests}
    st.publish_snapshot(spark, store, "plan_tables", {
        name: (df.filter(F.col("action") != "removed").drop("action"), ["id"]) for name, df in marked.items()}, version)
    out = [df.select(F.lit(name).alias("table_name"), F.col("id").cast("string").alias("row_id"), "action")
           for name, df in marked.items()]
    return reduce(DataFrame.unionByName, out)


def unify_sku_spellings(spark: SparkSession, inputs: InputTables, store: str) -> DataFrame:
    """Write order lines and ad reports with one spelling per SKU to ``store``; returns what was changed to what.

    Costs stay as they are, and a second run over the written tables changes nothing.
    """
    configure(spark)
    root = store.rstrip("/")
    unified = st.materialize(quality.unified_skus(inputs.orders, inputs.ads, inputs.costs), f"{root}/unified_skus")
    for name, df in (("order_lines", inputs.orders), ("ad_reports", inputs.ads)):
        quality.with_unified_skus(df, unified).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return unified
