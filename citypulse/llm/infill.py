"""Fill-in-the-middle documents: a text is cut in three, and the middle is moved to the end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
#: A word with the white space before it, or white space alone. Possessive, so that a match takes
#: time in proportion to the text and no stack.
UNIT = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"


def cut_infill(documents: DataFrame, seed: int = 42, changed_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Turn ``documents`` (doc_id, text) into fill-in-the-middle examples.

    A text of n tokens (words with the white space before them) is cut at two of its n + 1
    boundaries, chosen by the SHA-256 of ``<seed>:<doc_id>``, as is the form: ``plain``
    (unchanged), ``spm`` (suffix, prefix, middle) or ``psm`` (prefix, suffix, middle), each part
    behind its marker. Empty texts and those that hold a marker stay plain.

    Returns doc_id, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` (null if plain) and
    ``output``. A null text is empty and a null doc_id counts as empty text; repeated rows
    give repeated results, and other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = (F.col("n") == 0) | F.col("text").rlike(MARKERS) | (draws[2] % 100 >= changed_percent)
    counted = documents.select("doc_id", text.alias("text"), digest.alias("digest")).withColumn(
        "n", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    ends = [draw % (F.col("n") + 1) for draw in draws[:2]]
    drawn = counted.select(
        "doc_id", "text", "n", F.least(*ends).alias("a"), F.greatest(*ends).alias("b"),
        F.when(plain, "plain").when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    pattern = F.format_string(rf"(?s)\A(%s{{%d}}+)(%s{{%d}}+)(.*+)\z", F.lit(UNIT), "a", F.lit(UNIT), F.col("b") - F.col("a"))
    order = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    parts = split_infill(F.col("output"), F.col("form"))
    return drawn.withColumn("output", output).select(
        "doc_id", "n", "form", F.length(parts["prefix"]).cast("long").alias("prefix_chars"),
        F.length(parts["middle"]).cast("long").alias("middle_chars"), "output")


def split_infill(output: Column, form: Column) -> dict[str, Column]:
    """Prefix, middle and suffix of an example; all null if it is plain."""
    parts = F.when(form != "plain", F.split(output, MARKERS))
    turned = form == "spm"
    return {"prefix": F.when(turned, parts[2]).otherwise(parts[1]), "middle": parts[3],
            "suffix": F.when(turned, parts[1]).otherwise(parts[2])}


def restore_infill(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = split_infill(output, form)
    return F.when(form == "plain", output).otherwise(F.concat(parts["prefix"], parts["middle"], parts["suffix"]))
