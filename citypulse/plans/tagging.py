"""Part-of-speech tags by lexicon and suffix rules, and tag-pattern phrase extraction.

Tags follow the Penn Treebank names. A word is tagged from a small closed-
class lexicon first, then by number, capitalisation and suffix rules; the
rest are common nouns. Phrases are found by one regular expression over the
document's ``word/TAG`` sequence, so a pattern like ``<DT><NN.?>+`` becomes a
regex over tags and no parser runs in Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.text import ascii_fold

# Closed-class words and frequent verbs of incident reports, by tag.
LEXICON = {
    "DT": ["a", "an", "the", "this", "that", "these", "those", "each", "every", "several", "another",
           "some", "any", "no", "all", "both"],
    "IN": ["in", "on", "at", "by", "from", "with", "into", "onto", "over", "under", "of", "for",
           "about", "during", "after", "before", "near", "through", "while", "against", "between",
           "inside", "outside", "below", "above", "across", "behind", "beneath", "off", "as", "than"],
    "TO": ["to"],
    "WRB": ["when", "where", "how", "why"],
    "CC": ["and", "or", "but", "nor"],
    "PRP": ["he", "she", "it", "they", "him", "her", "them", "i", "we", "you"],
    "PRP$": ["his", "its", "their", "our", "my", "your"],
    "MD": ["can", "could", "may", "might", "must", "shall", "should", "will", "would"],
    "VBZ": ["is", "has", "does", "dies", "falls"],
    "VBP": ["are", "have", "do"],
    "VBD": ["was", "were", "had", "did", "fell", "struck", "killed", "died", "caught", "crushed",
            "collapsed", "electrocuted", "burned", "hit", "ran", "lost", "contacted", "slipped"],
    "VBN": ["been", "employed", "hospitalized", "injured"],
    "VB": ["be", "install", "clean", "operate", "repair", "inspect", "remove", "move", "work"],
    "RP": ["up", "down", "out", "away", "back"],
    "CD": ["one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten"],
    "JJ": ["energized", "overhead", "heavy", "unknown", "electrical", "several", "next", "other"],
}

# Suffix fallbacks for words outside the lexicon, tried in order.
SUFFIX_TAGS = [("ing", "VBG"), ("ed", "VBD"), ("ly", "RB"), ("ous", "JJ"), ("ful", "JJ"),
               ("ive", "JJ"), ("able", "JJ"), ("al", "JJ"), ("s", "NNS")]

WORD_PATTERN = r"[A-Za-z0-9']+"


def lexicon_table(spark) -> DataFrame:
    rows = [(w, tag) for tag, words in LEXICON.items() for w in words]
    # A word listed under two tags keeps its first listing.
    seen, unique = set(), []
    for w, t in rows:
        if w not in seen:
            seen.add(w)
            unique.append((w, t))
    return spark.createDataFrame(unique, "word_lc string, lex_tag string")


def word_tokens(reports: DataFrame, field: str) -> DataFrame:
    """(case_id, field, position, token) keeping case; ASCII-folded."""
    words = F.regexp_extract_all(ascii_fold(field), F.lit(WORD_PATTERN), 0)
    return reports.where(F.col(field).isNotNull()).select(
        "case_id", F.lit(field).alias("field"), F.posexplode(words).alias("position", "token"))


def rule_tag(token: Column, position: Column) -> Column:
    low = F.lower(token)
    tag = F.when(token.rlike(r"^[0-9]+$"), F.lit("CD"))
    tag = tag.when(token.rlike(r"^[A-Z]") & (position > 0) & ~token.rlike(r"^[A-Z]+$"), F.lit("NNP"))
    for suffix, t in SUFFIX_TAGS:
        tag = tag.when(low.endswith(suffix) & (F.length(low) > len(suffix) + 2), F.lit(t))
    return tag.otherwise(F.lit("NN"))


def tag_tokens(reports: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tags for title and summary tokens: lexicon first, then rules."""
    toks = word_tokens(reports, "title").unionByName(word_tokens(reports, "summary"))
    j = toks.withColumn("word_lc", F.lower("token")).join(F.broadcast(lexicon), ["word_lc"], "left")
    tag = F.coalesce(F.col("lex_tag"), rule_tag(F.col("token"), F.col("position")))
    return j.select("case_id", "field", F.col("position").cast("int"), "token", tag.alias("tag"))


def tagged_text(tagged: DataFrame) -> DataFrame:
    """One ``word/TAG word/TAG ...`` string per (case_id, field), in token order.

    A document's tokens are gathered per document only, which is bounded by
    the document's length.
    """
    g = tagged.groupBy("case_id", "field").agg(
        F.array_sort(F.collect_list(F.struct("position", "token", "tag"))).alias("t"))
    return g.select("case_id", "field", F.array_join(
        F.transform("t", lambda x: F.concat(x["token"], F.lit("/"), x["tag"])), " ").alias("tagged"))


def tag_regex(pattern: str) -> str:
    """Turn a chunk pattern such as ``<DT>?<NN.?>+`` into a regex over ``word/TAG`` text."""
    out = []
    for tag, quant in re.findall(r"<([^>]+)>([?*+]?)", pattern):
        t = tag.replace(".*", r"\S*").replace("$", r"\$")
        out.append(f"(?: [^ /]+/{t}(?= |$)){quant}")
    return "".join(out)


def phrases(tagged_col: Column, pattern: str) -> Column:
    """Non-overlapping matches of a tag pattern, as plain words, in order."""
    rx = tag_regex(pattern)
    padded = F.concat(F.lit(" "), tagged_col)
    found = F.regexp_extract_all(padded, F.lit(rx), 0)
    return F.transform(found, lambda m: F.trim(F.regexp_replace(m, r"/\S+", "")))


def first_rule(tagged_col: Column, patterns: list[str]) -> Column:
    """All phrases of the first pattern that matches anything."""
    out = None
    for p in patterns:
        ph = phrases(tagged_col, p)
        out = F.when(F.size(ph) > 0, ph) if out is None else out.when(F.size(ph) > 0, ph)
    return out.otherwise(F.array().cast("array<string>"))


CAUSE_PATTERNS = ["<TO><VB.?>?<NN.*>+", "<IN.?><VB.?>?<NN.?>+", "<WRB><NN.*>*<VBZ>?"]
OCCUPATION_SUFFIX = r"(er|or|ian)$"
# Words with such an ending that name no victim's job.
NOT_JOBS = ["after", "another", "boiler", "conductor", "conveyor", "contractor", "cover", "december", "either",
            "elevator", "employer", "for", "generator", "however", "ladder", "mixer", "motor", "never", "november",
            "number", "october", "or", "other", "over", "power", "september", "tower", "tractor", "trailer",
            "under", "water", "whether"]
ACTIVITY_PATTERNS = ["<VBG><IN>?<DT>?<JJ>?<NN.?>+", "<VB.?><RP>?<IN>?<DT>?<JJ>?<NN.?>+"]


def _by_field(tagged: DataFrame, field: str) -> DataFrame:
    t = tagged_text(tagged).where(F.col("field") == field)
    return t.select("case_id", F.col("tagged").alias(field))


def extract_causes(reports: DataFrame, tagged: DataFrame) -> DataFrame:
    titles = _by_field(tagged, "title")
    out = reports.select("case_id").join(titles, ["case_id"], "left")
    causes = first_rule(F.coalesce(F.col("title"), F.lit("")), CAUSE_PATTERNS)
    return out.select("case_id", causes.alias("causes"),
                      F.get(causes, 0).alias("cause_phrase"))


def _occupation_like(x: Column) -> Column:
    last = F.element_at(F.split(F.lower(x), " "), -1)
    return last.rlike(OCCUPATION_SUFFIX) & ~last.isin(NOT_JOBS)


def extract_occupations(reports: DataFrame, tagged: DataFrame) -> DataFrame:
    """First capitalised title word that names a job, else the first such summary noun phrase.

    A job ends in er, or or ian. Titles capitalise every word, the first included, so
    things and small words with these endings are left out, as is the employer.
    """
    summaries = _by_field(tagged, "summary")
    j = reports.select("case_id", F.col("title").alias("title_text")).join(summaries, ["case_id"], "left")
    capitalised = F.regexp_extract_all(F.coalesce("title_text", F.lit("")), F.lit(r"\b[A-Z][a-z]+\b"), 0)
    from_title = F.get(F.filter(capitalised, _occupation_like), 0)
    from_summary = F.get(F.filter(phrases(F.coalesce("summary", F.lit("")), "<DT><NN.?>+"), _occupation_like), 0)
    source = F.when(from_title.isNotNull(), "title").when(from_summary.isNotNull(), "summary")
    return j.select("case_id", F.coalesce(from_title, from_summary).alias("occupation"),
                    source.alias("source"))


def extract_activities(reports: DataFrame, tagged: DataFrame) -> DataFrame:
    summaries = _by_field(tagged, "summary")
    j = reports.select("case_id").join(summaries, ["case_id"], "left")
    text = F.coalesce(F.col("summary"), F.lit(""))
    first = None
    for p in ACTIVITY_PATTERNS:
        cand = F.get(phrases(text, p), 0)
        first = cand if first is None else F.coalesce(first, cand)
    return j.select("case_id", first.alias("activity"))
