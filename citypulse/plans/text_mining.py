"""Accident-report text mining: normalisation, tokens, stems, n-grams, TF-IDF,
labels, rule-based extraction and document statistics.

Everything is a DataFrame job over the report table. Tokens are a long
``(case_id, position, token)`` table, and stems are column expressions on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.text import ascii_fold, normalize_text

# Stop words removed before stemming and n-grams.
STOP_WORDS = ["a", "an", "and", "are", "as", "at", "be", "been", "by", "for", "from", "had", "has",
              "he", "her", "his", "in", "into", "is", "it", "its", "of", "on", "or", "she", "that",
              "the", "their", "they", "this", "to", "was", "were", "when", "which", "while", "who",
              "with"]

# Suffix rules as (suffix, replacement), tried longest suffix first; a rule
# applies only when at least STEM_MIN_REMAINDER characters of the word remain.
STEM_RULES = [("ies", "y"), ("ations", ""), ("ation", ""), ("ments", ""), ("ment", ""),
              ("ings", ""), ("ing", ""), ("edly", ""), ("ed", ""), ("es", ""), ("ly", ""), ("s", "")]
STEM_MIN_REMAINDER = 3

# Cause taxonomy: specific cause -> general cause.
CAUSE_TAXONOMY = [("Fall from height", "Fall"), ("Struck by object", "Struck"),
                  ("Crushed by load", "Struck"), ("Caught in machinery", "Caught"),
                  ("Trench collapse", "Caught"), ("Electrocution", "Energy"),
                  ("Fire and explosion", "Energy"), ("Heat exposure", "Exposure"),
                  ("Vehicle collision", "Transport"), ("Other", "Other")]

LABEL_MARKER = "FatCause:"

# Job words that name victims, plural and singular.
PLURAL_JOB_WORDS = ["employees", "workers", "mechanics", "electricians", "firefighters", "drivers",
                    "operators"]
SINGULAR_JOB_WORDS = ["employee", "worker", "mechanic", "electrician", "firefighter", "driver",
                      "engineer", "operator", "technician", "owner"]

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December"]
DATE_PATTERN = "(?i)(?:" + "|".join(MONTHS) + r")\s+\d{2}\s+\d{4}(?!\d)"

NGRAM_MAX = 3
MIN_DF_SHARE = 0.04
MAX_DF_SHARE = 0.8
MAX_TERMS = 200_000


# ---------------------------------------------------------------- normalisation and tokens

def normalize_reports(reports: DataFrame) -> DataFrame:
    return reports.select("case_id", normalize_text("title").alias("title_norm"),
                          normalize_text("summary").alias("summary_norm"))


def tokenize(reports: DataFrame, text_col: str = "summary") -> DataFrame:
    """(case_id, position, token): runs of a-z, 0-9 and apostrophe holding a letter."""
    folded = F.lower(ascii_fold(text_col))
    toks = F.filter(F.regexp_extract_all(folded, F.lit("[a-z0-9']+"), 0),
                    lambda t: t.rlike("[a-z]"))
    return reports.where(F.col(text_col).isNotNull()).select(
        "case_id", F.posexplode(toks).alias("position", "token")).select(
        "case_id", F.col("position").cast("int"), "token")


def content_tokens(tokens: DataFrame) -> DataFrame:
    return tokens.where(~F.col("token").isin(STOP_WORDS))


def stem(token: Column) -> Column:
    """Suffix-rule stem of a token: drop a trailing 's, then the longest applicable rule."""
    t = F.when(token.endswith("'s"), F.substring(token, F.lit(1), F.length(token) - 2)).otherwise(token)
    expr = None
    for suffix, repl in sorted(STEM_RULES, key=lambda r: -len(r[0])):
        n = len(suffix)
        cond = t.endswith(suffix) & (F.length(t) - n >= STEM_MIN_REMAINDER)
        value = F.concat(F.substring(t, F.lit(1), F.length(t) - n), F.lit(repl))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(t)


def stem_vocabulary(content: DataFrame) -> DataFrame:
    """Distinct tokens with their stem; computed once per distinct token."""
    vocab = content.select("token").distinct()
    return vocab.select("token", stem(F.col("token")).alias("stem"))


def stemmed_tokens(content: DataFrame) -> DataFrame:
    return content.withColumn("stem", stem(F.col("token")))


def stem_surface_forms(content: DataFrame) -> DataFrame:
    st = stemmed_tokens(content)
    return st.groupBy("stem").agg(
        F.min_by("token", F.struct("case_id", "position")).alias("surface"),
        F.count(F.lit(1)).alias("occurrences"))


def case_terms(content: DataFrame, n_max: int = NGRAM_MAX) -> DataFrame:
    """(case_id, term, n): every run of 1..n_max consecutive stems, one row per occurrence.

    Consecutive stems come from ``lead`` over each case's positions, so a
    document's tokens are never gathered into one array.
    """
    st = stemmed_tokens(content)
    w = Window.partitionBy("case_id").orderBy("position")
    nexts = [F.lead("stem", k).over(w).alias(f"_next_{k}") for k in range(1, n_max)]
    st = st.select("case_id", "stem", *nexts)
    grams = [F.struct(F.lit(1).alias("n"), F.col("stem").alias("term"))]
    for n in range(2, n_max + 1):
        parts = [F.col("stem"), *[F.col(f"_next_{k}") for k in range(1, n)]]
        term = F.when(F.col(f"_next_{n - 1}").isNotNull(), F.concat_ws(" ", *parts))
        grams.append(F.struct(F.lit(n).alias("n"), term.alias("term")))
    return st.select("case_id", F.inline(F.array(*grams))).where(F.col("term").isNotNull())


def ngram_vocabulary(content: DataFrame, n_reports: int,
                     min_share: float = MIN_DF_SHARE, max_share: float = MAX_DF_SHARE,
                     cap: int = MAX_TERMS) -> DataFrame:
    """Terms kept by document frequency: min_share*N <= df <= max_share*N, at most ``cap``."""
    terms = case_terms(content).select("case_id", "term", "n").distinct()
    df = terms.groupBy("term", "n").agg(F.count(F.lit(1)).alias("df"))
    n = F.lit(n_reports)
    kept = df.where((F.col("df") >= n * F.lit(min_share)) & (F.col("df") <= n * F.lit(max_share)))
    # Top-k keeps ``cap`` rows per partition before merging, never a global sort.
    top = kept.orderBy(F.desc("df"), F.asc("term")).limit(cap)
    return top.select("term", F.col("n").cast("int"), "df")


def report_tfidf(content: DataFrame, vocabulary: DataFrame, n_reports: int) -> DataFrame:
    """Smoothed TF-IDF per (case, vocabulary term), unit L2 length per case."""
    tf = case_terms(content).groupBy("case_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    n = F.lit(float(n_reports))
    idf = vocabulary.select("term", (F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + 1.0)
                            .alias("idf"))
    raw = tf.join(F.broadcast(idf), ["term"], "inner").select(
        "case_id", "term", (F.col("tf") * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("case_id")))
    return raw.select("case_id", "term", (F.col("raw") / norm).alias("weight"))


# ---------------------------------------------------------------- labels

def extract_labels(reports: DataFrame) -> DataFrame:
    pos = F.instr(F.col("summary2"), LABEL_MARKER)
    after = F.trim(F.expr(f"substring(summary2, instr(summary2, '{LABEL_MARKER}') + {len(LABEL_MARKER)})"))
    cause = F.when(pos > 0, F.when(after == "Others", F.lit("Other")).otherwise(F.nullif(after, F.lit(""))))
    return reports.select("case_id", cause.alias("cause"))


def taxonomy(spark) -> DataFrame:
    return spark.createDataFrame(CAUSE_TAXONOMY, "cause string, general_cause string")


def cause_counts(labels: DataFrame, tax: DataFrame) -> DataFrame:
    lab = labels.where(F.col("cause").isNotNull())
    g = lab.groupBy("cause").agg(F.count(F.lit(1)).alias("reports"))
    return g.join(F.broadcast(tax), ["cause"], "inner").select("cause", "general_cause", "reports")


# ---------------------------------------------------------------- extraction

def _contains_any(c: str, words: list[str]) -> Column:
    low = F.lower(F.col(c))
    out = None
    for w in words:
        cond = low.contains(w)
        out = cond if out is None else (out | cond)
    return F.coalesce(out, F.lit(False))


def count_victims(reports: DataFrame) -> DataFrame:
    numbered = F.size(F.array_distinct(F.regexp_extract_all(
        F.coalesce(F.col("summary"), F.lit("")), F.lit(r"#\d"), 0)))
    victims = (F.when(numbered > 0, numbered)
               .when(_contains_any("title", PLURAL_JOB_WORDS), 2)
               .when(_contains_any("title", SINGULAR_JOB_WORDS), 1)
               .when(_contains_any("summary", PLURAL_JOB_WORDS), 2)
               .when(_contains_any("summary", SINGULAR_JOB_WORDS), 1)
               .otherwise(0))
    return reports.select("case_id", victims.cast("int").alias("victims"))


def extract_dates(reports: DataFrame) -> DataFrame:
    dates = F.regexp_extract_all(F.coalesce(F.col("summary"), F.lit("")), F.lit(DATE_PATTERN), 0)
    return reports.select("case_id", dates.alias("dates"))


def accident_extractions(reports: DataFrame) -> DataFrame:
    v, d, lab = count_victims(reports), extract_dates(reports), extract_labels(reports)
    j = v.join(d, ["case_id"]).join(lab, ["case_id"])
    return j.select("case_id", "victims", F.get(F.col("dates"), 0).alias("first_date"),
                    F.size("dates").cast("int").alias("dates_found"), "cause")


def extraction_coverage(reports: DataFrame) -> DataFrame:
    ex = accident_extractions(reports)
    g = ex.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("victims") > 0).alias("victims"),
               F.count_if(F.col("dates_found") > 0).alias("dates"),
               F.count_if(F.col("cause").isNotNull()).alias("cause"))
    rows = g.selectExpr("n", "stack(3, 'victims', victims, 'dates', dates, 'cause', cause) as (extractor, filled)")
    return rows.select("extractor", F.col("filled").cast("long"),
                       (F.col("n") - F.col("filled")).cast("long").alias("missed"))


def document_count(reports: DataFrame) -> int:
    """Number of reports N (one scalar brought to the driver)."""
    return reports.select("case_id").distinct().count()

