"""Runnable queries over a folder of stored input tables.

Each function takes a ``SparkSession`` and the folder holding the input tables
(``loan_tape``, ``scenarios``, ``tape_files``, ``file_manifest`` and so on) and returns a lazy
``DataFrame``. They wire the operators together the way a scheduled job would: derive the
fact table from the tape, then the mart, expected-loss, control or review query on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import (
    borrower_loss, controls, current_book, fact, lifetime, loss, marts, models, pockets, policies, review, tape_state, vintages,
)
from creditlens.plans import merge, percentiles, report, storage, tables_out, warehouse
from creditlens.plans import vintages as vintage_figures
from creditlens.policy import DEFAULT_POLICY, Policy
from creditlens.sources import deliveries, tables
from creditlens.streaming import collections_stream, tape_stream


def fact_rows(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return fact.build_fact_loan(tables.loan_tape(spark, root), policy)


def measure_rows(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Fact rows without row identity, for aggregate queries (see ``build_fact_measures``)."""
    return fact.build_fact_measures(tables.loan_tape(spark, root), policy)


def _numbered(spark: SparkSession, root: str, raw: tuple[str, ...] | None = None) -> DataFrame:
    """Numbered tape rows carrying only the raw columns a query reads (all required ones by
    default); numbering groups rows by the columns it carries, so fewer is cheaper."""
    tape = tables.loan_tape(spark, root)
    cols = fact.tape_fields(tape) if raw is None else tape.select(*dict.fromkeys(("id", *raw)), "source_file",
                                                                   "source_line")
    return fact.assign_loan_ids(cols)


# Loan-level transforms, each reported with its row key.

def build_fact_loan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The fact table, stored under ``out`` in place of any previous version and read back."""
    return tables_out.replace_table(spark, fact_rows(spark, root), out or storage.new_run_dir(spark, "fact_loan"))


def assign_loan_ids(spark: SparkSession, root: str) -> DataFrame:
    return _numbered(spark, root, ()).select("source_row_number", "loan_id")


def parse_numerics(spark: SparkSession, root: str) -> DataFrame:
    cols = [*fact.NUMERIC_SOURCES.values(), "term_months"]
    raw = (*fact.NUMERIC_SOURCES, "term")
    return fact.parse_numerics(_numbered(spark, root, raw)).select("source_row_number", *cols)


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    cols = [t for t, _ in fact.TEXT_SOURCES.values()]
    return fact.normalize_text(_numbered(spark, root, tuple(fact.TEXT_SOURCES))).select("source_row_number", *cols)


def parse_month_dates(spark: SparkSession, root: str) -> DataFrame:
    return fact.parse_month_dates(_numbered(spark, root, tuple(fact.DATE_SOURCES))).select(
        "source_row_number", *fact.DATE_SOURCES.values()
    )


def classify_status(spark: SparkSession, root: str) -> DataFrame:
    return fact_subset(spark, root, RAW_FOR_STATUS).select("source_row_number", *fact.FLAG_COLUMNS)


def add_maturity(spark: SparkSession, root: str) -> DataFrame:
    return fact_subset(spark, root, RAW_FOR_MATURITY).select(
        "source_row_number", "issue_year", "contractual_maturity_date", "is_contractually_mature"
    )


def add_seasoning(spark: SparkSession, root: str) -> DataFrame:
    return fact_subset(spark, root, RAW_FOR_MATURITY).select("source_row_number", "months_on_book", "remaining_contract_months")


def add_loss_waterfall(spark: SparkSession, root: str) -> DataFrame:
    return fact_subset(spark, root, RAW_FOR_WATERFALL).select("source_row_number", *fact.WATERFALL_COLUMNS)


def add_bands(spark: SparkSession, root: str) -> DataFrame:
    return fact_subset(spark, root, RAW_FOR_BANDS).select("source_row_number", *DEFAULT_POLICY.bands.keys())


def select_population(spark: SparkSession, root: str) -> DataFrame:
    return fact.tag_populations(fact_subset(spark, root, RAW_FOR_POPULATIONS))


# Marts.

def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.data_quality_summary(measure_rows(spark, root))


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.executive_summary(measure_rows(spark, root))


def vintage_performance(spark: SparkSession, root: str) -> DataFrame:
    return marts.vintage_performance(measure_rows(spark, root))


def segment_performance(spark: SparkSession, root: str) -> DataFrame:
    return marts.segment_performance(measure_rows(spark, root))


def credit_economics_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.credit_economics_summary(measure_rows(spark, root))


def segment_economics(spark: SparkSession, root: str) -> DataFrame:
    return marts.segment_economics(measure_rows(spark, root))


def open_book_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.open_book_summary(measure_rows(spark, root))


def open_book_segments(spark: SparkSession, root: str) -> DataFrame:
    return marts.open_book_segments(measure_rows(spark, root))


# Expected loss.

def scenario_table(spark: SparkSession, root: str) -> DataFrame:
    checked = loss.scenario_table(tables.scenarios(spark, root))
    loss.ValidScenarios(tables.scenarios(spark, root))
    return checked


def grade_risk_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return loss.grade_risk_benchmark(measure_rows(spark, root))


# Raw columns each loan-level query depends on (see ``fact.build_fact_subset``).
RAW_FOR_STATUS = ("loan_status", "out_prncp")
RAW_FOR_MATURITY = ("issue_d", "term")
RAW_FOR_SCORING = ("grade", "loan_status", "out_prncp", "issue_d")
RAW_FOR_WATERFALL = ("loan_status", "out_prncp", "recoveries", "collection_recovery_fee", "funded_amnt",
                     "total_rec_prncp", "total_pymnt")
RAW_FOR_BANDS = ("int_rate", "dti", "annual_inc", "funded_amnt")
RAW_FOR_POPULATIONS = ("loan_status", "out_prncp", "issue_d", "term", "funded_amnt", "grade")
RAW_FOR_CASH = ("loan_status", "total_pymnt", "total_rec_prncp", "total_rec_int", "total_rec_late_fee", "recoveries")
RAW_FOR_MODELS = ("loan_status", "out_prncp", "issue_d", "term", "funded_amnt", "grade", "sub_grade", "purpose",
                  "int_rate", "annual_inc", "dti")


def fact_subset(spark: SparkSession, root: str, raw: tuple[str, ...]) -> DataFrame:
    return fact.build_fact_subset(tables.loan_tape(spark, root), raw)


def _el_inputs(spark: SparkSession, root: str, identity: bool = False):
    """Fact rows, benchmark and scenarios for expected loss.

    Loan-level outputs join a benchmark computed from the measures; the aggregate marts pass
    no benchmark and derive it in their own single pass over the fact table.
    """
    measures = measure_rows(spark, root)
    if identity:
        f, bench = fact_subset(spark, root, RAW_FOR_SCORING), loss.grade_risk_benchmark(measures)
    else:
        f, bench = measures, None
    return f, bench, loss.ValidScenarios(tables.scenarios(spark, root))


def score_open_book(spark: SparkSession, root: str) -> DataFrame:
    return loss.score_open_book(*_el_inputs(spark, root, identity=True))


def expected_loss_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return loss.expected_loss_scenarios(*_el_inputs(spark, root))


def expected_loss_summary(spark: SparkSession, root: str) -> DataFrame:
    return loss.expected_loss_summary(loss.expected_loss_scenarios(*_el_inputs(spark, root)))


def checked_expected_loss(spark: SparkSession, root: str) -> DataFrame:
    """Every open-book loan labelled; accepted and rejected rows are also stored apart."""
    labelled = loss.checked_open_book_loss(*_el_inputs(spark, root, identity=True))
    out = storage.new_run_dir(spark, "checked_expected_loss")
    cols = labelled.columns
    accepted, rejected = tables_out.write_split(spark, labelled, "reason", f"{out}/accepted", f"{out}/rejected", cols, cols)
    return accepted.unionByName(rejected)


def expected_loss_contribution(spark: SparkSession, root: str) -> DataFrame:
    return loss.expected_loss_contribution(loss.expected_loss_scenarios(*_el_inputs(spark, root)))


def high_risk_exposure(spark: SparkSession, root: str) -> DataFrame:
    f, bench, scenarios = _el_inputs(spark, root)
    return loss.high_risk_exposure(loss.expected_loss_scenarios(f, bench, scenarios), scenarios.frame)


def stress_sensitivity_curve(spark: SparkSession, root: str) -> DataFrame:
    return loss.stress_sensitivity_curve(measure_rows(spark, root))


def benchmark_pd_backtest(spark: SparkSession, root: str) -> DataFrame:
    f = measure_rows(spark, root)
    return loss.benchmark_pd_backtest(f, loss.grade_risk_benchmark(f))


# Controls.

def reconciliation_checks(spark: SparkSession, root: str) -> DataFrame:
    f, bench, scen = _el_inputs(spark, root)
    summary = loss.expected_loss_summary(loss.expected_loss_scenarios(f, bench, scen))
    tape = tables.loan_tape(spark, root)
    grain = None if fact.generated_ids_may_collide(tape) else tape_state.grain_gap(tape)
    if grain is None:
        grain = controls.grain_gap(fact_subset(spark, root, ()))
    return controls.reconciliation_checks(
        f, marts.open_book_summary(f), summary, marts.credit_economics_summary(f), grain=grain
    )


def failed_checks(spark: SparkSession, root: str) -> DataFrame:
    return controls.failed_checks(reconciliation_checks(spark, root), null_fails=False)


# Review queries.

def segment_extremes(spark: SparkSession, root: str) -> DataFrame:
    return review.segment_extremes(segment_performance(spark, root))


def delinquency_spread(spark: SparkSession, root: str) -> DataFrame:
    return review.delinquency_spread(open_book_segments(spark, root))


def tail_concentration(spark: SparkSession, root: str) -> DataFrame:
    return review.tail_concentration(measure_rows(spark, root))


def top_default_contributors(spark: SparkSession, root: str) -> DataFrame:
    return review.top_default_contributors(segment_performance(spark, root))


def population_funnel(spark: SparkSession, root: str) -> DataFrame:
    f = measure_rows(spark, root)
    return review.population_funnel(marts.data_quality_summary(f), marts.executive_summary(f))


def compare_rates(spark: SparkSession, root: str) -> DataFrame:
    return review.vintage_rate_comparison(vintage_performance(spark, root))



# Loan state across deliveries.

def latest_loan_state(spark: SparkSession, root: str) -> DataFrame:
    return tape_state.latest_loan_state(tables.loan_tape(spark, root))


def status_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    return tape_state.status_transition_matrix(tables.loan_tape(spark, root))


def duplicate_loan_report(spark: SparkSession, root: str) -> DataFrame:
    tape = tables.loan_tape(spark, root)
    return tape_state.duplicate_loan_report(tape, numbered=fact.generated_ids_may_collide(tape))


def quarantine_tape_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows; accepted fact rows and quarantined rows are stored as separate tables."""
    labelled = tape_state.quarantine_reasons(tables.loan_tape(spark, root))
    out = storage.new_run_dir(spark, "quarantine")
    _, rejected = tables_out.write_split(
        spark, labelled, "reason", f"{out}/accepted", f"{out}/quarantined", list(fact.FACT_COLUMNS),
        ["source_row_number", "loan_id", "reason", "raw_value"],
    )
    return rejected


def cash_flow_breaks(spark: SparkSession, root: str) -> DataFrame:
    return tape_state.cash_flow_breaks(fact_subset(spark, root, RAW_FOR_CASH))


def approx_loan_grain_check(spark: SparkSession, root: str) -> DataFrame:
    tape = tables.loan_tape(spark, root)
    if fact.generated_ids_may_collide(tape):
        return tape_state.approx_loan_grain_check(fact_subset(spark, root, ()))
    return tape_state.approx_tape_grain_check(tape)


# Vintage views.

def vintage_retention(spark: SparkSession, root: str) -> DataFrame:
    return vintages.vintage_retention(measure_rows(spark, root))


def vintage_grade_matrix(spark: SparkSession, root: str) -> DataFrame:
    return vintages.vintage_grade_matrix(measure_rows(spark, root))


def largest_deteriorating_vintage(spark: SparkSession, root: str) -> DataFrame:
    return vintages.largest_deteriorating_vintage(vintage_performance(spark, root))


def population_stability_index(spark: SparkSession, root: str) -> DataFrame:
    return vintages.population_stability_index(measure_rows(spark, root))


def mix_adjusted_segment_risk(spark: SparkSession, root: str) -> DataFrame:
    return vintages.mix_adjusted_segment_risk(measure_rows(spark, root))


# The book as last delivered, every loan once.

def concentration_limits(spark: SparkSession, root: str) -> DataFrame:
    loans = current_book.current_loans(tables.loan_tape(spark, root))
    return current_book.concentration_limits(loans, tables.read_table(spark, root, "exposure_limits"))


def recovery_timing(spark: SparkSession, root: str) -> DataFrame:
    loans = current_book.current_loans(tables.loan_tape(spark, root))
    charge_offs, receipts = (tables.read_table(spark, root, name) for name in ("charge_offs", "recovery_receipts"))
    return current_book.recovery_timing(loans, charge_offs, receipts)


def charge_off_curves(spark: SparkSession, root: str) -> DataFrame:
    loans = current_book.current_loans(tables.loan_tape(spark, root))
    return current_book.charge_off_curves(loans, tables.read_table(spark, root, "charge_offs"))


def open_book_roll_forward(spark: SparkSession, root: str) -> DataFrame:
    return current_book.open_book_roll_forward(tables.loan_tape(spark, root))


def _loans_and_charge_offs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return current_book.current_loans(tables.loan_tape(spark, root)), tables.read_table(spark, root, "charge_offs")


def point_in_time_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return lifetime.point_in_time_benchmark(*_loans_and_charge_offs(spark, root))


def lifetime_default_curves(spark: SparkSession, root: str) -> DataFrame:
    return lifetime.lifetime_default_curves(*_loans_and_charge_offs(spark, root))


def open_book_loss_forecast(spark: SparkSession, root: str) -> DataFrame:
    loans, charge_offs = _loans_and_charge_offs(spark, root)
    return lifetime.open_book_loss_forecast(loans, charge_offs, loss.grade_risk_benchmark(loans))


# Comparisons over the whole tape.

def worst_risk_pockets(spark: SparkSession, root: str, min_loans: int = 1000) -> DataFrame:
    return pockets.worst_risk_pockets(spark, measure_rows(spark, root), min_loans)


def policy_comparison(spark: SparkSession, root: str, named: dict[str, Policy] | None = None) -> DataFrame:
    """Headline figures under each policy of ``named``, or under those a review usually asks about."""
    return policies.policy_comparison(spark, tables.loan_tape(spark, root), tables.scenarios(spark, root), named)


# Deliveries and input contract.

def read_loan_tape(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.read_delivered_files(tables.tape_files(spark, root))


def validate_data(spark: SparkSession, root: str) -> DataFrame:
    """The validate-data job: contract check plus profile, also written as one JSON document."""
    result = deliveries.validate_data(tables.tape_files(spark, root), tables.file_manifest(spark, root))
    out = storage.new_run_dir(spark, "validate_data")
    deliveries.write_validation_report(result, f"{out}/validation.json")
    return result


def validate_contract(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.validate_contract(tables.tape_files(spark, root), tables.file_manifest(spark, root))


def profile_source(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.profile_source(tables.tape_files(spark, root))


def verify_checksums(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.verify_checksums(tables.tape_files(spark, root), tables.file_manifest(spark, root))


# Build, publish and report jobs.

def _stored_tables(spark: SparkSession, tape: DataFrame, root: str) -> dict[str, DataFrame]:
    """Every table of a build over ``tape``, each written once and read back as Parquet."""
    folder = storage.new_run_dir(spark, "build_tables")
    return warehouse.stage_tables(spark, tape, tables.scenarios(spark, root), folder)


def build_warehouse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build every table from the deliveries that are fit for publishing, and publish them under ``out``."""
    return warehouse.build_warehouse(
        spark, tables.clean_tape(spark, root), tables.scenarios(spark, root), out or storage.new_run_dir(spark, "warehouse")
    )


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.table_row_counts(_stored_tables(spark, tables.loan_tape(spark, root), root))


def export_mart_csv(spark: SparkSession, root: str) -> DataFrame:
    out = storage.new_run_dir(spark, "mart_csv")
    return warehouse.export_mart_csv(spark, _stored_tables(spark, tables.clean_tape(spark, root), root), out)


def export_dashboard_bundle(spark: SparkSession, root: str) -> DataFrame:
    out = storage.new_run_dir(spark, "dashboard")
    return warehouse.dashboard_bundle(spark, _stored_tables(spark, tables.clean_tape(spark, root), root), f"{out}/dashboard.json")


def executive_credit_review(spark: SparkSession, root: str) -> DataFrame:
    out = storage.new_run_dir(spark, "review")
    return report.executive_credit_review(spark, _stored_tables(spark, tables.loan_tape(spark, root), root), f"{out}/executive_review.md")


def merge_tape_deliveries(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Apply the deliveries that the loan state under ``state`` does not hold yet."""
    return merge.merge_tape_deliveries(spark, tables.loan_tape(spark, root), state or storage.new_run_dir(spark, "loan_state"))


def origination_percentiles(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Borrower and loan percentiles per vintage and grade; only deliveries new to ``state`` are read."""
    return percentiles.origination_percentiles(spark, tables.loan_tape(spark, root), state or storage.new_run_dir(spark, "percentiles"))


def refresh_vintages_by_delivery(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Vintage figures after each delivery; only deliveries new to ``state`` are read."""
    return vintage_figures.refresh_vintages(spark, tables.loan_tape(spark, root), state or storage.new_run_dir(spark, "vintage_figures"))


# Streams over the landed tape. The stored tape table is read as a file stream; every
# row is processed, and the result is the stored state once the stream has caught up. A run
# that is given the ``state`` folder of an earlier one reads only what has landed since.

def _table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = tables.read_table(spark, root, name).schema
    path = tables.table_path(root, name)
    if storage.is_folder(spark, path):
        return tape_stream.landed_rows(spark, path, schema)
    return tape_stream.landed_rows(spark, root, schema, glob=f"{name}.parquet")


def _stored_bytes(spark: SparkSession, root: str, name: str) -> int:
    return sum(size for _, size in storage.list_files(spark, tables.table_path(root, name)))


def stream_tape_ingest(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    run = state or storage.new_run_dir(spark, "tape_stream")
    rows, size = _table_stream(spark, root, "loan_tape"), _stored_bytes(spark, root, "loan_tape")
    tape_stream.run_to_completion(
        lambda: tape_stream.start_loan_state_stream(rows, f"{run}/state", f"{run}/checkpoint", landed_bytes=size)
    )
    return tape_stream.loan_state_table(spark, f"{run}/state", rows.columns)


def stream_open_book_monitor(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    run = state or storage.new_run_dir(spark, "open_book_stream")
    rows, size = _table_stream(spark, root, "loan_tape"), _stored_bytes(spark, root, "loan_tape")
    tape_stream.run_to_completion(
        lambda: tape_stream.start_loan_state_stream(
            rows, f"{run}/state", f"{run}/checkpoint", monitor=True, landed_bytes=size)
    )
    latest = tape_stream.monitor_rows(spark, f"{run}/state")
    return latest.orderBy(F.col(tape_stream.BATCH_COLUMN).desc()).limit(1).drop(tape_stream.BATCH_COLUMN)


def stream_delivery_quality(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    run = state or storage.new_run_dir(spark, "delivery_stream")
    rows = _table_stream(spark, root, "loan_tape")
    tape_stream.run_to_completion(
        lambda: tape_stream.start_delivery_quality_stream(rows, f"{run}/quality", f"{run}/checkpoint")
    )
    return tape_stream.delivery_quality(spark, f"{run}/quality")


def stream_unrecovered_charge_offs(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Charged-off loans on which no money came in, with what they still owe.

    A run takes all that has landed as one batch, so rows may lie in any order within it.
    """
    run = state or storage.new_run_dir(spark, "collections_stream")
    charge_offs, receipts = (_table_stream(spark, root, name) for name in ("charge_offs", "recovery_receipts"))
    tape_stream.run_to_completion(
        lambda: collections_stream.start_alert_stream(charge_offs, receipts, f"{run}/alerts", f"{run}/checkpoint")
    )
    return collections_stream.alerts_with_principal(spark, f"{run}/alerts", tables.loan_tape(spark, root))


# Default models on the fully matured book.

def _model_population(spark: SparkSession, root: str) -> DataFrame:
    storage.checkpoint_root(spark)
    return models.model_population(fact_subset(spark, root, RAW_FOR_MODELS)).checkpoint(eager=True)


def _scores(spark: SparkSession, root: str, challenger: bool = False) -> DataFrame:
    """Fit a model on the stored tables, store it with its scores, and return the scores."""
    population = _model_population(spark, root)
    fitted = models.fit_gradient_boosted(population) if challenger else models.fit_logistic(population)
    out = storage.new_run_dir(spark, "challenger_model" if challenger else "default_model")
    models.store_model(fitted, f"{out}/model")
    if not challenger:
        models.logistic_coefficients(fitted).write.parquet(f"{out}/coefficients")
    fitted.score(population).write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def train_default_model(spark: SparkSession, root: str) -> DataFrame:
    return _scores(spark, root).select("source_row_number", "split", "y", "predicted_pd")


def train_challenger_model(spark: SparkSession, root: str) -> DataFrame:
    return _scores(spark, root, challenger=True).select("source_row_number", "split", "y", "predicted_pd")


def borrower_level_expected_loss(spark: SparkSession, root: str) -> DataFrame:
    """Expected loss from each open loan's own default probability, which is stored, beside that of its grade."""
    population = _model_population(spark, root)
    fitted = models.fit_logistic(population)
    calibration = borrower_loss.fit_calibration(fitted.score(population).where("split = 'validation'"))
    out = storage.new_run_dir(spark, "borrower_loss")
    models.store_model(fitted, f"{out}/model")
    book = fact_subset(spark, root, RAW_FOR_MODELS)
    borrower_loss.score_scorable_loans(book, fitted, calibration).write.parquet(f"{out}/loan_pd")
    benchmark, scenarios = loss.grade_risk_benchmark(measure_rows(spark, root)), loss.ValidScenarios(tables.scenarios(spark, root))
    return borrower_loss.borrower_level_expected_loss(spark.read.parquet(f"{out}/loan_pd"), benchmark, scenarios)


def default_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    return models.model_metrics(_scores(spark, root))


def risk_decile_lift(spark: SparkSession, root: str) -> DataFrame:
    return models.risk_decile_lift(_scores(spark, root))


def review_capacity_thresholds(spark: SparkSession, root: str) -> DataFrame:
    return models.review_capacity_thresholds(_scores(spark, root))


def actual_vs_predicted_by_year(spark: SparkSession, root: str) -> DataFrame:
    return models.actual_vs_predicted_by_year(_scores(spark, root))


def score_drift_psi(spark: SparkSession, root: str) -> DataFrame:
    return models.score_drift_psi(_scores(spark, root))
