"""Line-first cleaning of documents, in Spark expressions only.

Every line is judged by itself: it fails without sentence punctuation, as a row
of links, as known boilerplate, or if symbols crowd out its words. Failing lines
are removed, and a document that loses too much of its text is rejected. Two
rules on the whole text, its length and the share of repeated phrases, reject
documents that consist of passable lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A document that loses more than this share of its characters is rejected.
MAX_LOST_PERCENT = 50
_SPACE = r"[\x20\x09-\x0D]"
_SYMBOLS = r"[^#*$%&|<>]+"
#: Marks that end or part sentences, in several scripts.
_PUNCTUATION = r"[.!?:;,…。！？、，।؟]"
#: Marks that part the entries of a menu.
_SEPARATORS = r"[^|»›•·>]+"
#: Phrases of page furniture, in lower case.
_BOILERPLATE = (
    r"enable javascript|javascript is disabled|uses? cookies|accept (all )?cookies|privacy policy|terms of (use|service)"
    r"|all rights reserved|lorem ipsum|sign up for our newsletter|share on (facebook|twitter)"
)


def _good_line(line: Column) -> Column:
    """Whether a line with words passes the line rules."""
    words = F.size(F.split(F.btrim(line, F.lit(" \t\x0b\x0c\r")), _SPACE + "+"))
    separators = F.length(F.regexp_replace(line, _SEPARATORS, ""))
    symbols = F.length(F.regexp_replace(line, _SYMBOLS, ""))
    furniture = (words <= 30) & F.lower(line).rlike(_BOILERPLATE)
    return line.rlike(_PUNCTUATION) & (separators * 4 <= words) & (symbols * 4 <= words) & ~furniture


def _held(df: DataFrame, **columns: Column) -> DataFrame:
    """Compute columns once, whatever later expressions read them: a one-row generator keeps them apart."""
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.inline(F.array(values)))


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a 3-word window that occurs twice or more."""
    words = F.col("_words")
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )
    df = _held(df, _windows=F.sort_array(windows))
    sorted_windows = F.col("_windows")
    again = F.filter(
        sorted_windows,
        lambda x, i: (x["h"] == F.get(sorted_windows, i - 1)["h"]) | (x["h"] == F.get(sorted_windows, i + 1)["h"]),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda x: x["i"])),
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda total, i: F.struct(i.alias("last"), (total["n"] + F.least(F.lit(3), i - total["last"])).alias("n")),
        lambda total: total["n"],
    )
    return df.withColumn("n_repeat_words", covered).drop("_windows")


def measure(docs: DataFrame) -> DataFrame:
    """Judge every document of ``docs`` (needs ``text``; null counts as empty).

    Returns ``row`` (the input row, all its columns untouched) with ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``clean_text`` (the lines that pass, in order) and ``kept``.
    """
    df = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("_text"))
    text = F.col("_text")
    df = _held(
        df,
        _words=F.filter(F.split(text, _SPACE + "+"), lambda word: word != ""),
        _lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    )
    df = _repeated_words(df)
    df = _held(df, _good=F.filter("_lines", _good_line))
    chars = lambda lines: F.aggregate(lines, F.lit(0), lambda total, line: total + F.length(line))
    df = df.select(
        "row",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, _SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.array_join("_good", "\n").alias("clean_text"),
        chars(F.col("_lines")).alias("_all"),
        chars(F.col("_good")).alias("_left"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    lost = (F.col("_all") - F.col("_left")) * 100 > F.col("_all") * MAX_LOST_PERCENT
    return df.withColumn("base_failed", failed).withColumn("kept", ~failed & ~lost).drop("_all", "_left")


def clean(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their failing lines removed and all other columns as they are."""
    kept = measure(docs).where("kept")
    return kept.select(*[F.col("clean_text").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
