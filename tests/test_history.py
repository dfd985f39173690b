"""Default history, curves, pockets and policies against plain loops over the same loans."""

import dataclasses
import datetime as dt
import itertools
from collections import Counter, defaultdict

import pytest

from creditlens import jobs
from creditlens.operators import current_book, lifetime, pockets, policies
from creditlens.operators.fact import in_population
from creditlens.sources import tables


@pytest.fixture(scope="module")
def book(spark, sf001):
    loans = current_book.current_loans(tables.loan_tape(spark, sf001)).withColumns(
        {"in_benchmark": in_population("benchmark"), "in_scorable": in_population("scorable")}
    ).cache()
    charge_offs = tables.read_table(spark, sf001, "charge_offs").cache()
    days = {str(r.loan_id): r.charged_off_on for r in charge_offs.collect() if r.charged_off_on}
    return loans, charge_offs, [(r, days.get(r.loan_id)) for r in loans.collect()]


def test_benchmark_knows_only_the_past(spark, book):
    loans, charge_offs, rows = book
    found = {(r.issue_date, r.grade): tuple(r)[2:] for r in lifetime.point_in_time_benchmark(loans, charge_offs).collect()}
    judged = defaultdict(list)
    for r, _ in rows:
        if r.in_benchmark:
            judged[r.issue_date, r.grade].append(r.is_default_strict)
    assert found.keys() == judged.keys()
    mature = [(r.contractual_maturity_date, r.grade, off) for r, off in rows if r.grade and r.contractual_maturity_date]
    for day, grade in sorted(judged)[::7]:
        known = [(g, off is not None and off < day) for m, g, off in mature if m <= day]
        mine, flags = [bad for g, bad in known if g == grade], judged[day, grade]
        pd = (sum(mine) + 100 * sum(b for _, b in known) / len(known)) / (len(mine) + 100) if known else None
        observed = sum(flags) / len(flags)
        assert found[day, grade] == pytest.approx((len(flags), sum(flags), observed, len(mine), sum(mine), pd, None if pd is None else pd - observed))


def _ends(rows):
    """(loan, month of life, outcome) of every loan that a curve counts."""
    months = lambda a, b: (b.year - a.year) * 12 + b.month - a.month
    for r, off in rows:
        if not (r.issue_date and r.grade and r.term_months):
            continue
        end, outcome = (off, "default") if off else (r.last_payment_date, "payoff") if r.is_non_default_strict else (None, "running")
        if end is None and (outcome == "payoff" or not r.is_open_book):
            continue
        if end is None or end >= dt.date(2019, 5, 1):
            outcome = "running"
        month = r.months_on_book if outcome == "running" else months(r.issue_date, end)
        if month >= 0:
            yield r, month, outcome


def _life_table(ends):
    curves = {}
    for key, group in itertools.groupby(sorted(((r.grade, r.term_months), m, o) for r, m, o in ends), key=lambda x: x[0]):
        counts = Counter(x[1:] for x in group)
        last, alive, bad, paid = max(m for m, _ in counts), 1.0, 0.0, 0.0
        for m in range(last + 1):
            risk = sum(n for (month, _), n in counts.items() if month >= m)
            d, p = counts[m, "default"], counts[m, "payoff"]
            bad, paid, alive = bad + alive * d / risk, paid + alive * p / risk, alive * (1 - (d + p) / risk)
            curves[*key, m] = (risk, d, p, alive, bad, paid)
    return curves


def test_curves_equal_a_life_table_and_forecast_follows_from_them(spark, sf001, book):
    loans, charge_offs, rows = book
    ends = list(_ends(rows))
    curves = _life_table(ends)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in lifetime.lifetime_default_curves(loans, charge_offs).collect()}
    assert found.keys() == curves.keys()
    for key, expected in curves.items():
        assert found[key] == pytest.approx(expected, abs=1e-9)
        assert sum(found[key][3:]) == pytest.approx(1)

    due, length = defaultdict(float), defaultdict(lambda: 1)
    for r, age, outcome in ends:
        if outcome != "running" or not r.in_scorable:
            continue
        at = lambda m: curves.get((r.grade, r.term_months, m))
        k = 1
        while k == 1 or at(age + k):
            chance = float(k == 1) if r.is_default_strict else (at(age + k)[4] - at(age + k - 1)[4]) / at(age)[3] if at(age + k) else 0.0
            due[r.grade, k] += r.outstanding_principal * chance
            length[r.grade] = max(length[r.grade], k)
            k += 1
    forecast = jobs.open_book_loss_forecast(spark, sf001).collect()
    month = lambda d: (d.year - 2019) * 12 + d.month - 4
    assert {(r.grade, month(r.forecast_month)): r.expected_default_exposure for r in forecast} == pytest.approx(
        {(g, k): due[g, k] for g, last in length.items() for k in range(1, last + 1)}
    )


def test_curve_worked_by_hand(spark):
    # Made-up loans of one grade issued in January 2018: one defaults after a month, one pays off after two, one is still running.
    blank = dict(grade="A", term_months=36, issue_date=dt.date(2018, 1, 1), months_on_book=15)
    rows = [("1", True, False, None), ("2", False, False, dt.date(2018, 3, 1)), ("3", None, True, None), ("4", None, False, None)]
    loans = spark.createDataFrame(
        [(i, *blank.values(), None if d is None else not d, o, p) for i, d, o, p in rows],
        "loan_id string, grade string, term_months int, issue_date date, months_on_book long, is_non_default_strict boolean, is_open_book boolean, last_payment_date date",
    )
    charge_offs = spark.createDataFrame([(1, dt.date(2018, 2, 9)), (3, dt.date(2019, 5, 2))], "loan_id long, charged_off_on date")
    found = {r.month: tuple(r)[3:] for r in lifetime.lifetime_default_curves(loans, charge_offs).collect()}
    assert len(found) == 16
    assert found[0] == (3, 0, 0, 1, 0, 0)
    assert found[1] == pytest.approx((3, 1, 0, 2 / 3, 1 / 3, 0))
    assert found[2] == pytest.approx((2, 0, 1, 1 / 3, 1 / 3, 1 / 3))
    assert found[15] == pytest.approx((1, 0, 0, 1 / 3, 1 / 3, 1 / 3))


def test_pockets_equal_the_filtered_full_cube(spark, sf001):
    measures = jobs.measure_rows(spark, sf001)
    dims = {d: pockets.POCKET_DIMENSIONS[d] for d in ("grade", "term", "purpose", "dti_band")}
    rows = measures.where(in_population("fully_matured")).select(*dims.values(), "funded_amount", "is_default_strict").collect()
    cube = defaultdict(lambda: [0, 0.0, 0])
    for r in rows:
        values = [None if v is None else str(v) for v in tuple(r)[:4]]
        for free in itertools.product((True, False), repeat=4):
            if all(f or v is not None for f, v in zip(free, values)):
                cell = cube[tuple(None if f else v for f, v in zip(free, values))]
                cell[0], cell[1], cell[2] = cell[0] + 1, cell[1] + r.funded_amount, cell[2] + r.is_default_strict
    rate = {k: v[2] / v[0] for k, v in cube.items()}
    book, expected = rate[None, None, None, None], {}
    for key, (n, exposure, bad) in cube.items():
        parents = [rate[(*key[:k], None, *key[k + 1 :])] for k, v in enumerate(key) if v is not None]
        if parents and n >= 60 and rate[key] > max(parents):
            expected[key] = (n, exposure, bad, rate[key], bad - n * book, 100 * (rate[key] - max(parents)))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in pockets.worst_risk_pockets(spark, measures, 60, dims).collect()}
    assert len(expected) > 20 and found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)


def test_each_policy_gives_the_figures_of_the_marts(spark, sf001):
    from creditlens.operators import loss, marts

    tape, scenarios = tables.loan_tape(spark, sf001), tables.scenarios(spark, sf001)
    found = {r.policy: tuple(r)[1:] for r in jobs.policy_comparison(spark, sf001).collect()}
    assert list(found) == list(policies.REVIEWED_POLICIES)
    for name in ("current", "late_as_default", "loose_cash", "later_observation"):
        policy = policies.REVIEWED_POLICIES[name]
        f = jobs.fact.build_fact_measures(tape, policy)
        quality = {r.metric: r.value for r in marts.data_quality_summary(f, policy).collect()}
        matured, balance = marts.executive_summary(f).first(), marts.open_book_summary(f).first()
        detail = loss.expected_loss_scenarios(f, loss.grade_risk_benchmark(f, policy), scenarios)
        expected = loss.expected_loss_summary(detail).where("scenario_key = 'baseline'").first().expected_loss
        assert found[name] == pytest.approx((
            quality["cash_flow_reconciled_rows"], matured.matured_loans, matured.matured_default_rate, balance.outstanding_exposure,
            balance.exposure_weighted_months_on_book, expected,
        )), name
    with pytest.raises(ValueError, match="same terms"):
        jobs.policy_comparison(spark, sf001, {"a": policies.DEFAULT_POLICY, "b": dataclasses.replace(policies.DEFAULT_POLICY, allowed_terms=(36,))})
