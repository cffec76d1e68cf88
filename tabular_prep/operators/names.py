"""Matching names that are spelled differently in two tables.

Names are compared by their words, without regard to case, white space,
punctuation or accents. A name without an equal on the other side is matched
through its short forms: one word cut off ("SCH" for "SCHOOLS") or two to four
words replaced by their initials ("SD" for "SCHOOL DISTRICT"). Short forms are
written out and joined by equality, so no two names are ever compared that do
not match, however many share a word.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LETTERS = 2
MAX_INITIALS = 4


@cache
def _accented() -> tuple[str, str]:
    """Every letter that Unicode composes of a letter and marks, and those letters."""
    pairs = []
    for code in range(sys.maxunicode + 1):
        parts = unicodedata.normalize("NFD", chr(code)) if unicodedata.decomposition(chr(code)) else ""
        if len(parts) > 1 and all(unicodedata.combining(c) for c in parts[1:]):
            pairs.append((chr(code), parts[0]))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def name_words(name: Column) -> Column:
    """The upper-case words of a name, without accents and punctuation."""
    plain = F.translate(F.regexp_replace(name, r"\p{M}+", ""), *_accented())
    return F.filter(F.split(F.upper(plain), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def short_forms(words: Column) -> Column:
    """Every name that one abbreviation makes of ``words``, words joined by spaces."""

    def with_short(i: Column, n: Column | int, short: Column) -> Column:
        rest = F.slice(words, i + n + 1, F.size(words))
        return F.array_join(F.concat(F.slice(words, F.lit(1), i), F.array(short), rest), " ")

    none = F.array().cast("array<string>")

    def cut_off(w: Column, i: Column) -> Column:
        lengths = F.sequence(F.lit(MIN_LETTERS), F.length(w) - 1)
        letters = w.rlike(r"^\p{L}+$") & (F.length(w) > MIN_LETTERS)
        return F.when(letters, F.transform(lengths, lambda n: with_short(i, 1, F.substring(w, F.lit(1), n)))).otherwise(none)

    def initials(i: Column) -> Column:
        most = F.least(F.lit(MAX_INITIALS), F.size(words) - i)
        return F.when(
            most >= 2,
            F.transform(
                F.sequence(F.lit(2), most),
                lambda n: with_short(i, n, F.array_join(F.transform(F.slice(words, i + 1, n), lambda w: F.left(w, F.lit(1))), "")),
            ),
        ).otherwise(none)

    return F.concat(F.flatten(F.transform(words, cut_off)), F.flatten(F.transform(words, lambda w, i: initials(i))))


def match_names(left: DataFrame, right: DataFrame, scope: str, name: str, out: str) -> DataFrame:
    """Each distinct (``scope``, ``name``) of ``left`` with the ``name`` of ``right``
    that means the same within the scope, or NULL, in ``out``.

    An equal name goes before an abbreviated one, then the first in text order.
    Either side may hold the short form. Spellings with the same words share
    their match. NULL names and names without letters or digits match nothing.
    The distinct names of both sides are stored first, as they are read often.
    """

    def keyed(df: DataFrame) -> DataFrame:
        words = name_words(F.col(name))
        return df.select(scope, name).distinct().select(scope, name, words.alias("words"), F.array_join(words, " ").alias("key"))

    def forms(keys: DataFrame) -> DataFrame:
        return keys.select(scope, "key", F.explode(short_forms(F.col("words"))).alias("form")).distinct()

    names, others = keyed(left).checkpoint(), keyed(right).checkpoint()
    mine = names.where("key <> ''").select(scope, "key", "words").distinct()
    theirs = others.where("key <> ''").groupBy(scope, "key", "words").agg(F.min(name).alias(out))
    open_mine = mine.join(theirs, [scope, "key"], "left_anti")
    open_theirs = theirs.join(mine, [scope, "key"], "left_anti")

    equal = mine.join(theirs.drop("words"), [scope, "key"]).select(scope, "key", out)
    shorter = forms(open_mine).join(open_theirs.select(scope, F.col("key").alias("form"), out), [scope, "form"]).select(scope, "key", out)
    longer = (
        forms(open_theirs).withColumnRenamed("key", "their_key")
        .join(open_mine.select(scope, "key", F.col("key").alias("form")), [scope, "form"])
        .join(open_theirs.select(scope, F.col("key").alias("their_key"), out), [scope, "their_key"])
        .select(scope, "key", out)
    )
    matched = equal.unionByName(shorter.unionByName(longer).groupBy(scope, "key").agg(F.min(out).alias(out)))
    return names.join(matched, [scope, "key"], "left").select(scope, name, out)
