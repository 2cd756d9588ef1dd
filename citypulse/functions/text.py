"""Text column expressions: ASCII folding, punctuation removal, HTML text.

ASCII folding follows Unicode NFKD, then drops what is not ASCII. The fold tables are
derived once from Python's ``unicodedata`` for all of Unicode.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from citypulse.functions.columns import col_of


@functools.lru_cache(maxsize=1)
def _folds() -> dict[str, str]:
    """The ASCII fold of every other character that has one."""
    folds = {}
    for code in (*range(0x80, 0xD800), *range(0xE000, 0x110000)):
        folded = "".join(c for c in unicodedata.normalize("NFKD", chr(code)) if ord(c) < 128)
        if folded:
            folds[chr(code)] = folded
    return folds


def ascii_fold(c: str | Column) -> Column:
    """NFKD-decompose and keep only the ASCII characters.

    Characters with a fold of one letter are translated in one pass. The few that
    expand, such as ligatures, are looked up one by one, in texts that have any. Texts that
    are ASCII already, which most are, pass one short test.
    """
    x = col_of(c)
    single = {k: v for k, v in _folds().items() if len(v) == 1}
    longer = {k: v for k, v in _folds().items() if len(v) > 1}
    table = F.str_to_map(F.lit("\u0001".join(f"{k}\u0002{v}" for k, v in longer.items())),
                         F.lit("\u0001"), F.lit("\u0002"))
    expanded = F.array_join(F.transform(F.split(x, ""), lambda ch: F.coalesce(F.try_element_at(table, ch), ch)), "")
    x = F.when(x.rlike("[" + "".join(longer) + "]"), expanded).otherwise(x)
    folded = F.regexp_replace(F.translate(x, "".join(single), "".join(single.values())), r"[^\x00-\x7F]", "")
    return F.when(col_of(c).rlike(r"[^\x00-\x7F]"), folded).otherwise(col_of(c))


def squeeze_spaces(c: str | Column) -> Column:
    """Collapse runs of white space to one space and trim."""
    return F.trim(F.regexp_replace(col_of(c), r"\s+", " "))


def normalize_text(c: str | Column) -> Column:
    """ASCII fold, drop every char that is not a letter, digit or white space,
    lower-case, collapse white space."""
    x = F.regexp_replace(ascii_fold(c), r"[^A-Za-z0-9\s]", "")
    return squeeze_spaces(F.lower(x))


# HTML entities decoded in element text, as literal pairs.
HTML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                 ("&nbsp;", " "), ("&amp;", "&")]


def strip_html_noise(c: str | Column) -> Column:
    """Remove script and style elements with their content, and HTML comments."""
    x = F.regexp_replace(col_of(c), r"(?is)<script\b.*?</script\s*>", "")
    x = F.regexp_replace(x, r"(?is)<style\b.*?</style\s*>", "")
    return F.regexp_replace(x, r"(?s)<!--.*?-->", "")


def html_text(c: str | Column, empty_as_null: bool = True) -> Column:
    """Inner tags removed, common entities decoded, white space collapsed and trimmed."""
    x = F.regexp_replace(col_of(c), r"(?s)<[^>]*>", "")
    for ent, rep in HTML_ENTITIES:
        x = F.replace(x, F.lit(ent), F.lit(rep))
    x = squeeze_spaces(x)
    return F.nullif(x, F.lit("")) if empty_as_null else x
