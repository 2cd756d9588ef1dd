"""Customer investment-potential scoring: fuzzy memberships, Mamdani inference,
rule-table scores, campaign profit and top-customer selection.

The fuzzy system is evaluated in closed form as Column expressions: the
output grid is small and fixed, so aggregation at each grid point and the
centroid of the area under the polyline through the grid samples are plain
arithmetic on each row. No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Input ranges (inputs are clamped to them) and triangles (a, b, c) for low, medium, high.
INPUT_SETS = {
    "age": ((0.0, 99.0), [(0, 0, 30), (20, 45, 60), (50, 100, 100)]),
    "income": ((350.0, 19999.0), [(350, 350, 7000), (5000, 9000, 14000), (12000, 20000, 20000)]),
    "bal": ((40.0, 89999.0), [(40, 40, 7000), (5000, 15000, 20000), (17000, 90000, 90000)]),
    "trans": ((0.0, 9999.0), [(0, 0, 2000), (1500, 3000, 5000), (4000, 10000, 10000)]),
}
INPUT_COLUMNS = {"age": "age", "income": "income", "bal": "avbal", "trans": "avtrans"}
LEVELS = ["low", "med", "high"]

# Output grids and triangles for low, medium, high.
SCORE_GRID = [round(0.1 * i, 1) for i in range(10)]          # 0, 0.1, ..., 0.9
SCORE_SETS = [(0, 0, 0.4), (0.3, 0.5, 0.7), (0.6, 1, 1)]
ACCOUNT_GRID = [0.0, 1.0, 2.0, 3.0]
ACCOUNT_SETS = [(0, 0, 2), (1, 2, 3), (2, 4, 4)]

# Rule tables of the crisp scores.
MALE_SCORE = 0.7
MARRIED_SCORE, OTHER_STATUS_SCORE = 0.2, 0.4
OCCUPATION_SCORES = {("IT", "construct", "finance"): 0.6, ("medicine",): 0.7,
                     ("education", "government", "manuf"): 0.4, ("retired",): 0.1}
OCCUPATION_DEFAULT = 0.8
EDUCATION_SCORES = {"postgrad": 0.5, "professional": 0.7, "secondary": -0.3}
EDUCATION_DEFAULT = -0.2

TOP_K = 400
A_SHARE = 0.6


def triangle(x: Column, a: float, b: float, c: float) -> Column:
    """Triangular membership; a zero-width side gives 1 at its edge."""
    rising = F.lit(1.0) if a == b else (x - F.lit(a)) / F.lit(float(b - a))
    falling = F.lit(1.0) if b == c else (F.lit(c) - x) / F.lit(float(c - b))
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when((x < a) | (x > c), F.lit(0.0))
            .when(x <= b, rising).otherwise(falling).cast("double"))


def triangle_value(x: float, a: float, b: float, c: float) -> float:
    if x < a or x > c:
        return 0.0
    if x <= b:
        return 1.0 if a == b else (x - a) / (b - a)
    return 1.0 if b == c else (c - x) / (c - b)


def distinct_customers(df: DataFrame) -> DataFrame:
    """One row per id (repeated rows are identical copies)."""
    return df.dropDuplicates(["id"])


def fuzzy_memberships(customers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    clamped = []
    for var, ((lo, hi), _) in INPUT_SETS.items():
        x = F.col(INPUT_COLUMNS[var]).cast("double")
        clamped.append(F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi))).alias(f"_x_{var}"))
    inputs = customers.select("id", *keep, *clamped)
    cols = []
    for var, (_, sets) in INPUT_SETS.items():
        for level, (a, b, c) in zip(LEVELS, sets):
            cols.append(triangle(F.col(f"_x_{var}"), a, b, c).alias(f"{var}_{level}"))
    return inputs.select("id", *keep, *cols)


def _min(a: Column, b: Column) -> Column:
    # Memberships of one variable are null together; callers null the result for null inputs.
    return F.least(a, b)


def _max(*cs: Column) -> Column:
    return F.greatest(*cs)


def aggregated_samples(strengths: list[Column], grid: list[float], sets: list[tuple],
                       prefix: str) -> list[Column]:
    """Aggregated output membership at each grid point: max over levels of min(strength, mu(g))."""
    out = []
    for i, g in enumerate(grid):
        clipped = [_min(st, F.lit(triangle_value(g, *abc))) for st, abc in zip(strengths, sets)]
        out.append(_max(*clipped).alias(f"{prefix}_y{i}"))
    return out


def centroid(prefix: str, grid: list[float]) -> Column:
    """Centroid of the area under the polyline through the samples ``{prefix}_y{i}``.

    For a segment of width h between (x1, y1) and (x2, y2) the area is
    h (y1 + y2) / 2 and the moment h (x1 (2 y1 + y2) + x2 (y1 + 2 y2)) / 6.
    Null when the area is 0.
    """
    ys = [F.col(f"{prefix}_y{i}") for i in range(len(grid))]
    area, moment = F.lit(0.0), F.lit(0.0)
    for (x1, y1), (x2, y2) in zip(zip(grid, ys), zip(grid[1:], ys[1:])):
        h = x2 - x1
        area = area + F.lit(h / 2.0) * (y1 + y2)
        moment = moment + F.lit(h / 6.0) * (F.lit(x1) * (2 * y1 + y2) + F.lit(x2) * (y1 + 2 * y2))
    return F.when(area > 0, moment / area)


def _all_present(*cols: str) -> Column:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else (cond & F.col(c).isNotNull())
    return cond


def fuzzy_scores(customers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Age, income and account scores by Mamdani inference and centroid defuzzification.

    The plan has three projections (rule strengths, grid samples, centroids);
    each stays small enough for whole-stage code generation.
    """
    keep = keep or []
    m = fuzzy_memberships(customers, keep)
    c = F.col
    b, t = {lv: c(f"bal_{lv}") for lv in LEVELS}, {lv: c(f"trans_{lv}") for lv in LEVELS}
    acc_high = _max(_min(b["high"], t["high"]), _min(b["high"], t["med"]), _min(b["med"], t["high"]))
    acc_med = _max(_min(b["high"], t["low"]), _min(b["med"], t["med"]), _min(b["low"], t["high"]))
    acc_low = _max(_min(b["low"], t["med"]), _min(b["med"], t["low"]), _min(b["low"], t["low"]))
    both = _all_present("bal_low", "trans_low")
    strengths = m.select("id", *keep, "age_high", "age_low", "age_med", "income_low", "income_med", "income_high",
                         F.when(both, acc_low).alias("acc_low"), F.when(both, acc_med).alias("acc_med"),
                         F.when(both, acc_high).alias("acc_high"))
    # Age maps low -> medium, medium -> high, high -> low; income keeps its level.
    samples = strengths.select(
        "id", *keep, "age_low", "income_low", "acc_low",
        *aggregated_samples([c("age_high"), c("age_low"), c("age_med")], SCORE_GRID, SCORE_SETS, "age"),
        *aggregated_samples([c("income_low"), c("income_med"), c("income_high")], SCORE_GRID, SCORE_SETS,
                            "income"),
        *aggregated_samples([c("acc_low"), c("acc_med"), c("acc_high")], ACCOUNT_GRID, ACCOUNT_SETS, "acc"))
    return samples.select(
        "id", *keep,
        F.when(_all_present("age_low"), centroid("age", SCORE_GRID)).alias("age_score"),
        F.when(_all_present("income_low"), centroid("income", SCORE_GRID)).alias("income_score"),
        F.when(_all_present("acc_low"), centroid("acc", ACCOUNT_GRID)).alias("account_score"))


def crisp_scores(customers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    c = F.col
    gender = (F.when(c("sex") == "M", F.lit(MALE_SCORE))
              .when(c("mstatus") == "married", F.lit(MARRIED_SCORE)).otherwise(F.lit(OTHER_STATUS_SCORE)))
    occ = None
    for names, score in OCCUPATION_SCORES.items():
        cond = c("occupation").isin(list(names))
        occ = F.when(cond, F.lit(score)) if occ is None else occ.when(cond, F.lit(score))
    occ = occ.otherwise(F.lit(OCCUPATION_DEFAULT))
    edu = None
    for name, score in EDUCATION_SCORES.items():
        cond = c("education") == name
        edu = F.when(cond, F.lit(score)) if edu is None else edu.when(cond, F.lit(score))
    edu = edu.otherwise(F.lit(EDUCATION_DEFAULT))
    return customers.select("id", *(keep or []), gender.alias("gender_score"), occ.alias("occupation_score"),
                            edu.alias("education_score"))


SCORE_PARTS = ["age_score", "income_score", "account_score", "gender_score", "occupation_score",
               "education_score"]


def score_customers(customers: DataFrame) -> DataFrame:
    d = distinct_customers(customers)
    crisp = crisp_scores(d, ["age", "income", "avbal", "avtrans", "known_score"])
    j = fuzzy_scores(crisp, ["gender_score", "occupation_score", "education_score", "known_score"])
    total = None
    for p in SCORE_PARTS:
        total = F.col(p) if total is None else total + F.col(p)
    return j.select("id", *SCORE_PARTS, total.alias("total"), "known_score",
                    F.abs(total - F.col("known_score")).alias("abs_error"))


def profit(decision: Column, score: Column) -> Column:
    return (F.when(decision.isNull() | score.isNull(), F.lit(None).cast("double"))
            .when(decision == "None", F.lit(0.0))
            .when(decision == "A", F.lit(A_SHARE) * score).otherwise(score))


def profits(customers: DataFrame) -> DataFrame:
    d = distinct_customers(customers)
    scored = score_customers(d).select("id", "total")
    j = d.select("id", "decision", "predicted_decision", "known_score").join(scored, ["id"])
    return j.select("id", "total",
                    profit(F.col("predicted_decision"), F.col("total")).alias("predicted_profit"),
                    profit(F.col("decision"), F.col("known_score")).alias("actual_profit"))


def _top_sum(df: DataFrame, col: str, k: int) -> DataFrame:
    top = df.where(F.col(col).isNotNull()).orderBy(F.desc(col), "id").limit(k)
    return top.agg(F.sum(col).alias(col))


def campaign_profit(customers: DataFrame, k: int = TOP_K) -> DataFrame:
    """Sum of the k best predicted profits and of the k best actual profits, each ranked alone."""
    p = profits(customers)
    pred = _top_sum(p, "predicted_profit", k).select(F.col("predicted_profit").alias("predicted_total"))
    act = _top_sum(p, "actual_profit", k).select(F.col("actual_profit").alias("actual_total"))
    # Both sides are single-row aggregates.
    return pred.join(act, how="cross")


def top_customers(customers: DataFrame, k: int = TOP_K) -> DataFrame:
    p = profits(customers).where(F.col("predicted_profit").isNotNull())
    top = p.orderBy(F.desc("predicted_profit"), "id").limit(k)
    # The window runs over the k rows left after the top-k, never the whole table.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("predicted_profit"), "id")))
    return ranked.select(F.col("rank").cast("int"), "id", "total", "predicted_profit")


def confusion_matrix(df: DataFrame, actual: str = "decision", predicted: str = "predicted_decision",
                     count_name: str = "customers") -> DataFrame:
    d = df.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    return d.groupBy(actual, predicted).agg(F.count(F.lit(1)).alias(count_name))


def accuracy(df: DataFrame, actual: str = "decision", predicted: str = "predicted_decision") -> DataFrame:
    d = df.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    return d.agg(F.count(F.lit(1)).alias("customers"),
                 (F.lit(100.0) * F.avg((F.col(actual) == F.col(predicted)).cast("double")))
                 .alias("accuracy_pct"))


def rank_campaign(predictions: DataFrame, customers: DataFrame, k: int = TOP_K) -> DataFrame:
    """Expected profit of every customer in ``predictions`` (id, decision, predicted), the best ``k`` ranked."""
    totals = score_customers(customers).select("id", "total")
    plan = predictions.join(totals, ["id"]).select(
        "id", "decision", "predicted", "total", profit(F.col("predicted"), F.col("total")).alias("profit"))
    order = [F.desc("profit"), F.col("id")]
    best = plan.where(F.col("profit").isNotNull()).select("id", "profit").orderBy(*order).limit(k)
    # The window runs over the k rows left after the top-k, never the whole table.
    ranks = best.select("id", F.row_number().over(Window.orderBy(*order)).alias("campaign_rank"))
    return plan.join(ranks, ["id"], "left")


def campaign_outcome(plan: DataFrame, customers: DataFrame, k: int = TOP_K) -> DataFrame:
    """Total profit of the chosen customers, and of the ``k`` best by actual decision and known score."""
    known = plan.select("id", "decision").join(distinct_customers(customers).select("id", "known_score"), ["id"])
    best = _top_sum(known.select("id", profit(F.col("decision"), F.col("known_score")).alias("best_total")),
                    "best_total", k)
    chosen = plan.where(F.col("campaign_rank").isNotNull()).agg(F.sum("profit").alias("chosen_total"))
    # Both sides are single-row aggregates.
    return chosen.join(best, how="cross")
