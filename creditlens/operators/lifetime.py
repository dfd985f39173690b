"""What is known about defaults at a given time or age: benchmarks without hindsight, default
curves that also learn from loans still running, and when the open book's losses fall due.

Loans are first counted into cells of a few attributes and dates, so the ordered steps that
follow work on tables whose size doesn't depend on the number of loans, however many one
grade holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.measures import safe_ratio
from creditlens.operators.current_book import calendar_months, charge_off_days
from creditlens.operators.fact import in_population
from creditlens.policy import DEFAULT_POLICY, Policy

CURVE = ["grade", "term_months"]


def point_in_time_benchmark(loans: DataFrame, charge_offs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The default rate that was known per grade when loans were issued, against what became of them.

    On an issue date all loans are known that had matured by then, and as defaults those of
    them that had been charged off before. The rate is smoothed towards that of all grades; it
    is null while no loan is known. A charge-off therefore changes nothing up to its own day.
    """
    dated = loans.where("grade IS NOT NULL").select(
        "loan_id", "grade", "issue_date", F.col("contractual_maturity_date").alias("matures"), in_population("benchmark").alias("judged"),
        F.coalesce("is_default_strict", F.lit(False)).cast("long").alias("default"),
    ).join(charge_off_days(charge_offs), "loan_id", "left")
    news = lambda day, known, defaults: F.struct(day.alias("day"), F.lit(known).alias("known"), F.lit(defaults).alias("bad"))
    seen_default = F.greatest("matures", F.date_add("charged_off_on", 1))
    both = F.array(news(F.col("matures"), 1, 0), F.when(F.col("charged_off_on").isNotNull(), news(seen_default, 0, 1)))
    learned = dated.where("matures IS NOT NULL").select("grade", F.explode(F.array_compact(both)).alias("news")).groupBy("grade", "news.day").agg(
        F.sum("news.known").alias("known"), F.sum("news.bad").alias("bad")
    )
    issued = dated.where("judged").groupBy("grade", F.col("issue_date").alias("day")).agg(F.count(F.lit(1)).alias("loans"), F.sum("default").alias("defaults"))

    # Both sides in order of their day, each issue date taking what was learned up to it. They hold
    # a row for each grade and day at most, so one window may span all grades.
    timeline = learned.unionByName(issued, allowMissingColumns=True)
    until = lambda w: w.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = lambda c, w: F.coalesce(F.sum(c).over(until(w)), F.lit(0))
    grade, every = Window.partitionBy("grade"), Window.partitionBy(F.lit(0))
    rows = timeline.withColumns({
        "known_loans": so_far("known", grade), "known_defaults": so_far("bad", grade), "all_loans": so_far("known", every), "all_defaults": so_far("bad", every),
    }).where("loans IS NOT NULL")
    weight = F.lit(policy.pd_smoothing_observations)
    known_pd = (F.col("known_defaults") + weight * safe_ratio("all_defaults", "all_loans")) / (F.col("known_loans") + weight)
    observed = safe_ratio("defaults", "loans")
    return rows.select(
        F.col("day").alias("issue_date"), "grade", "loans", "defaults", observed.alias("observed_rate"), "known_loans", "known_defaults",
        known_pd.alias("known_pd"), (known_pd - observed).alias("calibration_gap"),
    )


def _outcomes(loans: DataFrame, charge_offs: DataFrame, policy: Policy) -> DataFrame:
    """Loans with how they ended ('default', 'payoff' or 'running') and in which month of their life."""
    rows = loans.where("issue_date IS NOT NULL AND grade IS NOT NULL AND term_months IS NOT NULL").join(charge_off_days(charge_offs), "loan_id", "left")
    is_true = lambda c: F.col(c).eqNullSafe(True)
    defaulted = F.col("charged_off_on").isNotNull()
    paid = ~defaulted & is_true("is_non_default_strict")
    end = F.when(defaulted, F.col("charged_off_on")).when(paid, F.col("last_payment_date"))
    rows = rows.withColumn("end", end).where(F.col("end").isNotNull() | (~defaulted & ~paid & is_true("is_open_book")))
    running = F.col("end").isNull() | (calendar_months(F.lit(policy.observation_date), "end") > 0)
    month = F.when(running, F.col("months_on_book")).otherwise(calendar_months("issue_date", "end")).cast("int")
    outcome = F.when(running, "running").when(defaulted, "default").otherwise("payoff")
    return rows.withColumns({"outcome": outcome, "month": month}).where("month >= 0")


def lifetime_default_curves(loans: DataFrame, charge_offs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Default and payoff by month of life for each grade and term, from ended and running loans alike.

    A running loan counts among those at risk up to its present age and then leaves without an
    outcome, so young loans neither hide defaults to come nor are left out. Default and
    payoff compete: their cumulative rates and the surviving share add up to one.
    """
    return _curves(_outcomes(loans, charge_offs, policy))


def _curves(outcomes: DataFrame) -> DataFrame:
    cells = outcomes.groupBy(*CURVE, "month").agg(
        F.count(F.lit(1)).alias("ending"), F.count_if(F.col("outcome") == "default").alias("defaults"), F.count_if(F.col("outcome") == "payoff").alias("payoffs")
    )
    grid = cells.groupBy(*CURVE).agg(F.max("month").alias("last")).select(*CURVE, F.explode(F.sequence(F.lit(0), "last")).alias("month"))
    rows = grid.join(cells, [*CURVE, "month"], "left").na.fill(0, ["ending", "defaults", "payoffs"])
    life = Window.partitionBy(*CURVE).orderBy("month")
    so_far = life.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("loans_at_risk", F.sum("ending").over(life.rowsBetween(0, Window.unboundedFollowing)))
    rows = rows.withColumn("stay", 1 - (F.col("defaults") + F.col("payoffs")) / F.col("loans_at_risk"))
    # A running product; once nobody stays, nobody is left.
    surviving = F.when(F.min("stay").over(so_far) <= 0, 0.0).otherwise(F.exp(F.sum(F.ln("stay")).over(so_far)))
    rows = rows.withColumn("surviving_share", surviving).withColumn("before", F.lag("surviving_share", 1, 1.0).over(life))
    share = lambda c: F.sum(F.col("before") * F.col(c) / F.col("loans_at_risk")).over(so_far)
    return rows.select(
        *CURVE, "month", "loans_at_risk", "defaults", "payoffs", "surviving_share",
        share("defaults").alias("cumulative_default_rate"), share("payoffs").alias("cumulative_payoff_rate"),
    )


def open_book_loss_forecast(
    loans: DataFrame, charge_offs: DataFrame, benchmark: DataFrame, policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Expected defaults and loss of the scorable open book for each grade and future month.

    A loan of a given age defaults by what its curve says of loans that got this old. One already in
    default falls due in the first month. ``benchmark`` gives each grade's loss given default.
    """
    outcomes = _outcomes(loans, charge_offs, policy)
    curves = _curves(outcomes)
    book = outcomes.where((F.col("outcome") == "running") & in_population("scorable")).groupBy(
        *CURVE, F.col("month").alias("age"), F.coalesce("is_default_strict", F.lit(False)).alias("defaulted")
    ).agg(F.sum("outstanding_principal").alias("exposure"))
    now = curves.select(*CURVE, F.col("month").alias("age"), F.col("surviving_share").alias("alive"), F.col("cumulative_default_rate").alias("so_far"))
    ends = curves.groupBy(*CURVE).agg(F.max("month").alias("last"))
    book = book.join(now, [*CURVE, "age"]).join(ends, CURVE)
    ahead = book.select("*", F.explode(F.sequence(F.lit(1), F.greatest(F.col("last") - F.col("age"), F.lit(1)))).alias("k"))
    rate = curves.select(*CURVE, F.col("month").alias("at"), (F.col("cumulative_default_rate") - F.lag("cumulative_default_rate", 1, 0.0).over(
        Window.partitionBy(*CURVE).orderBy("month"))).alias("rate"))
    ahead = ahead.withColumn("at", F.col("age") + F.col("k")).join(rate, [*CURVE, "at"], "left")
    chance: Column = F.when(F.col("defaulted"), (F.col("k") == 1).cast("double")).otherwise(F.coalesce(F.col("rate") / F.col("alive"), F.lit(0.0)))
    due = ahead.groupBy("grade", "k").agg(F.sum(F.col("exposure") * chance).alias("expected_default_exposure"))
    loss = due.join(benchmark.select("grade", "benchmark_lgd"), "grade", "left").withColumn("expected_loss", F.col("expected_default_exposure") * F.col("benchmark_lgd"))
    to_date = Window.partitionBy("grade").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    return loss.select(
        "grade", F.add_months(F.lit(policy.observation_date), F.col("k")).alias("forecast_month"), "expected_default_exposure", "expected_loss",
        F.sum("expected_loss").over(to_date).alias("cumulative_expected_loss"),
    )
