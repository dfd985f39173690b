"""The report job: a written executive credit review built from the marts and the review
queries. Only aggregate rows reach the driver; the prose is assembled from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import review
from creditlens.plans import storage


def _pct(x: float | None, digits: int = 2) -> str:
    return "n/a" if x is None else f"{100 * x:.{digits}f}%"


def _money(x: float | None) -> str:
    return "n/a" if x is None else f"${x:,.0f}"


def _num(x: float | None, digits: int = 2) -> str:
    return "n/a" if x is None else f"{x:,.{digits}f}"


def review_sections(tables: dict[str, DataFrame], min_loans: int = 1000) -> list[tuple[str, list[str]]]:
    """(heading, lines) pairs of the executive credit review."""
    fact = tables["fact_loan"]
    summary = tables["mart_executive_summary"].first()
    econ = tables["mart_credit_economics_summary"].first()
    book = tables["mart_open_book_summary"].first()
    quality = tables["mart_data_quality_summary"]
    funnel = review.population_funnel(quality, tables["mart_executive_summary"]).first()
    extremes = review.segment_extremes(tables["mart_segment_performance"], min_loans).orderBy("segment_type").collect()
    spread = review.delinquency_spread(tables["mart_open_book_segments"], min_loans).collect()
    tail = review.tail_concentration(fact).first()
    top = review.top_default_contributors(tables["mart_segment_performance"]).collect()
    el = tables["mart_expected_loss_summary"].orderBy("pd_multiplier").collect()
    checks = tables["mart_reconciliation_checks"].orderBy("check_name").collect()

    sections: list[tuple[str, list[str]]] = []
    sections.append(("Maturity bias", [
        f"Resolved loans: {summary['resolved_loans']:,}; default rate {_pct(summary['resolved_default_rate'])}.",
        f"Fully matured loans: {summary['matured_loans']:,}; default rate {_pct(summary['matured_default_rate'])}.",
        f"Change: {_num(summary['default_rate_change_pp'])} pp "
        f"({_pct(summary['default_rate_relative_change'], 1)} relative).",
    ]))
    sections.append(("Population funnel", [
        f"Raw rows {funnel['raw_rows']:,}; resolved {_pct(funnel['resolved_share_of_raw'])} of raw; "
        f"matured {_pct(funnel['matured_share_of_raw'])} of raw, {_pct(funnel['matured_share_of_resolved'])} of resolved.",
        f"Exposure default rate moves {_num(funnel['exposure_default_rate_change_pp'])} pp with maturity.",
    ]))
    lines = []
    for r in extremes:
        lines.append(
            f"{r['segment_type']}: safest {r['low_segment']} ({_pct(r['low_default_rate'])}, {r['low_loans']:,} loans), "
            f"riskiest {r['high_segment']} ({_pct(r['high_default_rate'])}, {r['high_loans']:,} loans); "
            f"gap {_num(r['gap_pp'])} pp, {_num(r['risk_multiple'])}x."
        )
    sections.append(("Segment risk", lines or [f"No dimension has two segments of at least {min_loans:,} loans."]))
    sections.append(("High-risk tail", [
        f"Grades E-G hold {_pct(tail['tail_exposure_share'])} of matured exposure and "
        f"{_pct(tail['tail_default_share'])} of matured defaults ({tail['tail_loans']:,} loans)."
    ]))
    if top:
        t = top[0]
        sections.append(("Largest default contributor", [
            f"Purpose {t['segment_value']}: {_pct(t['default_contribution'])} of matured defaults on "
            f"{_pct(t['exposure_share'])} of exposure."
        ]))
    sections.append(("Credit economics", [
        f"Net credit loss {_money(econ['net_credit_loss'])} against interest {_money(econ['interest_received'])} "
        f"(loss to interest {_num(econ['loss_to_interest_ratio'])}).",
        f"Observed LGD proxy {_pct(econ['observed_lgd_proxy'])}; recovery rate {_pct(econ['observed_recovery_rate'])}.",
    ]))
    book_lines = [
        f"Open loans {book['loans']:,}; EAD {_money(book['outstanding_exposure'])}; delinquent share "
        f"{_pct(book['delinquent_exposure_rate'])}; weighted rate {_num(book['weighted_average_interest_rate'])}%."
    ]
    if spread:
        s = spread[0]
        book_lines.append(
            f"Delinquent-EAD rate ranges from {_pct(s['low_rate'])} (grade {s['low_grade']}) to "
            f"{_pct(s['high_rate'])} (grade {s['high_grade']}), {_num(s['spread_multiple'])}x."
        )
    sections.append(("Open book", book_lines))
    sections.append(("Expected loss", [
        f"{r['scenario_name']} (x{r['pd_multiplier']:.2f}): {_money(r['expected_loss'])}, "
        f"rate {_pct(r['expected_loss_rate'])}, change {_money(r['expected_loss_change'])}."
        for r in el
    ]))
    sections.append(("Controls", [
        f"{r['check_name']}: {'pass' if r['passed'] else ('fail' if r['passed'] is False else 'not evaluated')} "
        f"(actual {r['actual_value']}, expected {r['expected_value']})."
        for r in checks
    ]))
    return sections


def executive_credit_review(
    spark: SparkSession, tables: dict[str, DataFrame], out_path: str | None = None, min_loans: int = 1000,
) -> DataFrame:
    """The review as rows (position, section, text); also written as Markdown to ``out_path``."""
    sections = review_sections(tables, min_loans)
    rows, md = [], ["# Executive credit review", ""]
    pos = 0
    for heading, lines in sections:
        md += [f"## {heading}", ""]
        for line in lines:
            pos += 1
            rows.append((pos, heading, line))
            md.append(f"- {line}")
        md.append("")
    if out_path:
        storage.write_text(spark, out_path, "\n".join(md))
    return spark.createDataFrame(rows, "position int, section string, text string")
