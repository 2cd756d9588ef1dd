import numpy as np
from pyspark.sql import functions as F

from citypulse.functions.text import ascii_fold, normalize_text
from citypulse.plans import text_mining as tm

REPORT_SCHEMA = "case_id long, title string, summary string, keywords string, other string, summary2 string"


def _reports(spark, rows):
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def test_fold_and_normalize(spark):
    df = spark.createDataFrame([("Employée  Café—ﬁle, #1!",), (None,)], "t string")
    got = df.select(ascii_fold("t").alias("f"), normalize_text("t").alias("n")).collect()
    assert got[0].f == "Employee  Cafefile, #1!" and got[0].n == "employee cafefile 1"
    assert got[1].n is None
    twice = df.select(normalize_text(normalize_text("t")).alias("n")).collect()
    assert twice[0].n == got[0].n


def test_victims_and_dates(spark):
    reports = _reports(spark, [
        (1, "Worker dies", "Employee #1 and #2 and #1 were hit on March 04 2013.", "k", None, None),
        (2, "Two killed", "Employees #1 and #12 fell on March 4 2013 and March 04, 2013.", "k", None, None),
        (3, "Two Workers Hurt", "No number.", "k", None, None),
        (4, "Nothing", "The crane fell on JANUARY 15 2020 and january 16 2020.", "k", None, None),
        (5, "Nothing", None, "k", None, None)])
    victims = {r.case_id: r.victims for r in tm.count_victims(reports).collect()}
    assert victims == {1: 2, 2: 1, 3: 2, 4: 0, 5: 0}
    dates = {r.case_id: r.dates for r in tm.extract_dates(reports).collect()}
    assert dates[1] == ["March 04 2013"] and dates[2] == [] and dates[5] == []
    assert dates[4] == ["JANUARY 15 2020", "january 16 2020"]


def test_labels_and_taxonomy(spark):
    reports = _reports(spark, [(1, "t", "s", "k", None, "Closed. FatCause: Others "),
                               (2, "t", "s", "k", None, "FatCause:"),
                               (3, "t", "s", "k", None, "Open inspection"),
                               (4, "t", "s", "k", None, "x FatCause:Electrocution FatCause:Fire")])
    labels = {r.case_id: r.cause for r in tm.extract_labels(reports).collect()}
    assert labels == {1: "Other", 2: None, 3: None, 4: "Electrocution FatCause:Fire"}


def test_stems(spark):
    words = ["ladders", "studies", "installations", "falling", "fixed", "eyes", "worker's", "fly",
             "flies", "is", "payments", "markedly"]
    df = spark.createDataFrame([(w,) for w in words], "token string")
    got = {r.token: r.s for r in df.select("token", tm.stem(F.col("token")).alias("s")).collect()}
    assert got == {"ladders": "ladder", "studies": "study", "installations": "install",
                   "falling": "fall", "fixed": "fix", "eyes": "eye", "worker's": "worker", "fly": "fly",
                   "flies": "fli", "is": "is", "payments": "pay", "markedly": "mark"}


def test_tokens_ngrams_and_unit_tfidf(spark):
    reports = _reports(spark, [(i, "t", s, "k", None, None) for i, s in enumerate([
        "The worker fell from the ladder.", "A worker fell from a roof.", "The ladder broke.",
        "Worker's ladder fell.", None])])
    toks = tm.tokenize(reports)
    assert [r.token for r in toks.where("case_id = 0").orderBy("position").collect()] == [
        "the", "worker", "fell", "from", "the", "ladder"]
    content = tm.content_tokens(toks)
    assert [r.position for r in content.where("case_id = 0").orderBy("position").collect()] == [1, 2, 5]
    vocab = tm.ngram_vocabulary(content, 5, min_share=0.0, max_share=1.0)
    terms = {r.term: (r.n, r.df) for r in vocab.collect()}
    assert terms["worker fell"] == (2, 2) and terms["fell ladder"] == (2, 1)
    assert terms["worker fell ladder"] == (3, 1)
    w = tm.report_tfidf(content, vocab, 5).groupBy("case_id").agg(F.sum(F.col("weight") ** 2).alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in w.collect())
