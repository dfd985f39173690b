"""The build job and its sinks: stage every table, gate on the reconciliation checks, then
publish the whole build at once; export the marts as CSV files and the dashboard bundle.

Layout under the output root::

    _staging/<build_id>/<table>/      tables of a build in progress (never read by consumers)
    builds/<build_id>/<table>/        published builds, each with a _SUCCESS marker
    CURRENT                           name of the published build consumers read

A build is staged table by table. The fact table is written first and every mart reads the
stored fact table, so the tape is parsed once. The gate reads the stored checks. Only when
it opens is the staged folder moved under ``builds/`` (one rename), marked complete, and
``CURRENT`` switched to it (write-then-rename). A failed or interrupted build leaves
``CURRENT`` and the builds it names untouched; a rerun takes a new build id and starts clean.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import controls, fact as fact_ops, loss, marts
from creditlens.plans import storage
from creditlens.policy import DEFAULT_POLICY, LANDING_COLUMNS, REQUIRED_COLUMNS, Policy

MART_NAMES = (
    "data_quality_summary", "executive_summary", "vintage_performance", "segment_performance",
    "credit_economics_summary", "segment_economics", "open_book_summary", "open_book_segments",
    "expected_loss_scenarios", "expected_loss_summary", "reconciliation_checks",
)

# Sort order of each mart in its exports: (column, descending) pairs.
MART_ORDER: dict[str, list[tuple[str, bool]]] = {
    "data_quality_summary": [],
    "executive_summary": [],
    "vintage_performance": [("population_scope", False), ("issue_year", False)],
    "segment_performance": [("segment_type", False), ("default_rate", True), ("segment_value", False)],
    "credit_economics_summary": [],
    "segment_economics": [("segment_type", False), ("default_rate", True), ("segment_value", False)],
    "open_book_summary": [],
    "open_book_segments": [("segment_type", False), ("outstanding_exposure", True), ("segment_value", False)],
    "expected_loss_scenarios": [
        ("scenario_key", False), ("issue_year", False), ("grade", False), ("loan_status", False)
    ],
    "expected_loss_summary": [("pd_multiplier", False), ("scenario_key", False)],
    "reconciliation_checks": [("check_name", False)],
}


class ContractError(ValueError):
    """The input does not satisfy the tape contract; nothing was built."""


def check_tape_schema(tape: DataFrame) -> None:
    """Stop before any work when the landed tape lacks a required or landing column."""
    missing = sorted(set(REQUIRED_COLUMNS + LANDING_COLUMNS[:2]) - set(tape.columns))
    if missing:
        raise ContractError(f"loan tape is missing required columns: {missing}")


def mart_frames(
    fact: DataFrame, benchmark: DataFrame, scenarios: loss.ValidScenarios, read: Callable[[str], DataFrame] | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> dict[str, Callable[[], DataFrame]]:
    """Builders for every mart over a fact table; ``read`` gives already-stored marts."""
    def stored(name: str, build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
        return (lambda: read(name)) if read else build

    el_detail = stored("expected_loss_scenarios",
                       lambda: loss.expected_loss_scenarios(fact, benchmark, scenarios))
    el_summary = stored("expected_loss_summary", lambda: loss.expected_loss_summary(el_detail()))
    open_book = stored("open_book_summary", lambda: marts.open_book_summary(fact))
    economics = stored("credit_economics_summary", lambda: marts.credit_economics_summary(fact))
    return {
        "data_quality_summary": lambda: marts.data_quality_summary(fact, policy),
        "executive_summary": lambda: marts.executive_summary(fact),
        "vintage_performance": lambda: marts.vintage_performance(fact),
        "segment_performance": lambda: marts.segment_performance(fact),
        "credit_economics_summary": lambda: marts.credit_economics_summary(fact),
        "segment_economics": lambda: marts.segment_economics(fact),
        "open_book_summary": lambda: marts.open_book_summary(fact),
        "open_book_segments": lambda: marts.open_book_segments(fact),
        "expected_loss_scenarios": lambda: loss.expected_loss_scenarios(fact, benchmark, scenarios),
        "expected_loss_summary": lambda: loss.expected_loss_summary(el_detail()),
        "reconciliation_checks": lambda: controls.reconciliation_checks(
            fact, open_book(), el_summary(), economics(), policy
        ),
    }


def lazy_tables(tape: DataFrame, scenarios: DataFrame, policy: Policy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    """Every table of a build as lazy frames over the tape (nothing is stored)."""
    fact = fact_ops.build_fact_loan(tape, policy)
    scen = loss.ValidScenarios(scenarios)
    bench = loss.grade_risk_benchmark(fact, policy)
    builders = mart_frames(fact, bench, scen, policy=policy)
    out = {"fact_loan": fact, "dim_scenario": scen.frame, "dim_grade_risk_benchmark": bench}
    out.update({f"mart_{n}": builders[n]() for n in MART_NAMES})
    return out


def table_row_counts(tables: dict[str, DataFrame], names: list[str] | None = None) -> DataFrame:
    """Row count of each named table, as one union of per-table counts."""
    chosen = names or ["fact_loan", *[f"mart_{n}" for n in MART_NAMES]]
    parts = [tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in chosen]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def current_build(spark: SparkSession, out_root: str) -> str | None:
    """Name of the published build, or None before the first publish."""
    value = storage.read_text(spark, f"{out_root}/CURRENT")
    return value.strip() if value else None


def published_tables(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """The tables of the build ``CURRENT`` names."""
    build = current_build(spark, out_root)
    if build is None:
        raise FileNotFoundError(f"no published build under {out_root}")
    base = f"{out_root}/builds/{build}"
    return {name: spark.read.parquet(f"{base}/{name}") for name in storage.list_dir(spark, base)
            if not name.startswith("_")}


def stage_tables(
    spark: SparkSession, tape: DataFrame, scenarios: DataFrame, folder: str, policy: Policy = DEFAULT_POLICY,
) -> dict[str, DataFrame]:
    """Write the fourteen tables of a build below ``folder`` and return them as stored.

    The tape is parsed once, for the fact table; every other table reads the stored ones.
    """
    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    _write(fact_ops.build_fact_loan(tape, policy), f"{folder}/fact_loan")
    fact = read("fact_loan")
    _write(loss.ValidScenarios(scenarios).frame, f"{folder}/dim_scenario")
    _write(loss.grade_risk_benchmark(fact, policy), f"{folder}/dim_grade_risk_benchmark")
    stored_scenarios = loss.ValidScenarios(read("dim_scenario"))
    builders = mart_frames(fact, read("dim_grade_risk_benchmark"), stored_scenarios, lambda n: read(f"mart_{n}"), policy)
    for name in MART_NAMES:
        _write(builders[name](), f"{folder}/mart_{name}")
    return {n: read(n) for n in ("fact_loan", "dim_scenario", "dim_grade_risk_benchmark", *(f"mart_{n}" for n in MART_NAMES))}


def build_warehouse(
    spark: SparkSession, tape: DataFrame, scenarios: DataFrame, out_root: str, policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Stage, gate and publish a whole build; returns (table_name, row_count) of the 14 tables.

    Raises :class:`ContractError` on a bad tape and :class:`controls.GateClosed` naming the
    failed checks when the build gate does not open; the published build is then unchanged.
    """
    check_tape_schema(tape)
    build_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:12]
    staging = f"{out_root}/_staging/{build_id}"
    storage.mkdirs(spark, staging)
    staged = stage_tables(spark, tape, scenarios, staging, policy)
    controls.assert_gate_open(staged["mart_reconciliation_checks"], null_fails=False)

    counts = table_row_counts(staged, list(staged)).collect()
    storage.mkdirs(spark, f"{out_root}/builds")
    final = f"{out_root}/builds/{build_id}"
    if not storage.rename(spark, staging, final):
        raise RuntimeError(f"could not publish build {build_id}")
    manifest = {"build_id": build_id, "tables": {r["table_name"]: int(r["row_count"]) for r in counts}}
    storage.write_text(spark, f"{final}/_SUCCESS", json.dumps(manifest, sort_keys=True))
    storage.replace_pointer(spark, f"{out_root}/CURRENT", build_id)
    return spark.createDataFrame([(r["table_name"], int(r["row_count"])) for r in counts],
                                 "table_name string, row_count bigint")


def _sorted(df: DataFrame, name: str) -> DataFrame:
    order = MART_ORDER.get(name, [])
    if not order:
        return df
    return df.coalesce(1).sortWithinPartitions(*[F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in order])


def export_mart_csv(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each of the eleven marts as one ``<mart>.csv`` with a header, after the build gate.

    Marts are aggregates of bounded size, so each is written as a single sorted file.
    Returns (file_name, row_count).
    """
    controls.assert_gate_open(tables["mart_reconciliation_checks"], null_fails=False)
    stage = f"{out_dir}/_writing-{uuid.uuid4().hex[:8]}"
    written = []
    for name in MART_NAMES:
        df = _sorted(tables[f"mart_{name}"], name)
        target = f"{stage}/{name}"
        (df.coalesce(1).write.mode("errorifexists").option("header", True).option("escape", '"')
         .option("nullValue", "").option("emptyValue", '""').option("dateFormat", "yyyy-MM-dd").csv(target))
        part = [p for p in storage.list_dir(spark, target) if p.startswith("part-")]
        if len(part) != 1:
            raise RuntimeError(f"expected one CSV part for {name}, found {len(part)}")
        written.append((name, f"{target}/{part[0]}", df.count()))
    for name, part_path, _ in written:
        storage.rename(spark, part_path, f"{out_dir}/{name}.csv")
    storage.delete_own(spark, stage)
    return spark.createDataFrame([(f"{n}.csv", int(c)) for n, _, c in written], "file_name string, row_count bigint")


BUNDLE_TABLES: dict[str, str] = {
    "data_quality": "data_quality_summary",
    "executive_summary": "executive_summary",
    "vintage_performance": "vintage_performance",
    "segment_performance": "segment_performance",
    "credit_economics": "credit_economics_summary",
    "segment_economics": "segment_economics",
    "open_book": "open_book_summary",
    "open_book_segments": "open_book_segments",
    "expected_loss_detail": "expected_loss_scenarios",
    "expected_loss_summary": "expected_loss_summary",
    "reconciliation_checks": "reconciliation_checks",
}

BUNDLE_ORDER = dict(MART_ORDER)
BUNDLE_ORDER["data_quality_summary"] = [("metric", False)]
BUNDLE_ORDER["expected_loss_scenarios"] = [("pd_multiplier", False)] + MART_ORDER["expected_loss_scenarios"]


def _json_value(v):
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            raise ValueError("the dashboard bundle cannot hold NaN or infinite values")
        return v
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return [_json_value(x) for x in v]
    return v


def dashboard_bundle(
    spark: SparkSession, tables: dict[str, DataFrame], out_path: str, project: str = "creditlens",
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the aggregate-only dashboard JSON document, blocked unless every check passed.

    The marts are small aggregates, so their rows are gathered on the driver to build one
    deterministic document (sorted keys, sorted rows). Returns (table_key, records).
    """
    checks = tables["mart_reconciliation_checks"]
    controls.assert_gate_open(checks, null_fails=True)
    out_tables = {}
    for key, name in BUNDLE_TABLES.items():
        df = tables[f"mart_{name}"]
        order = BUNDLE_ORDER.get(name, [])
        if order:
            df = df.orderBy(*[F.col(c).desc_nulls_last() if d else F.col(c).asc_nulls_last() for c, d in order])
        out_tables[key] = [{k: _json_value(v) for k, v in r.asDict().items()} for r in df.collect()]
    doc = {
        "schema_version": "1.0.0",
        "project": project,
        "population_contract": {
            "historical_maturity_cutoff": policy.snapshot_date.isoformat(),
            "source_observation_month_proxy": policy.observation_date.isoformat(),
            "historical_exposure": "funded_principal",
            "open_book_ead": "outstanding_principal",
            "scenario_interpretation": "lifetime_benchmark_sensitivity",
        },
        "quality": {"warehouse_reconciled": True, "reconciliation_check_count": len(out_tables["reconciliation_checks"])},
        "tables": out_tables,
    }
    text = json.dumps(doc, sort_keys=True, allow_nan=False, indent=2)
    storage.write_text(spark, out_path, text + "\n")
    return spark.createDataFrame(
        [(k, json.dumps(v, sort_keys=True, allow_nan=False, separators=(",", ":"))) for k, v in sorted(out_tables.items())],
        "table_key string, records string",
    )
