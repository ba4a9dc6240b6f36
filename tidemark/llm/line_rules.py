"""Line-first cleaning: drop bad lines, then reject documents that lose too much."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import free_name

#: White space that parts words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Phrases of notices that sites put on every page; they count only in short lines.
BOILERPLATE = (r"\b(all rights reserved|accept (all )?cookies|cookie policy|privacy policy|terms of (use|service)|"
               r"enable javascript|sign in|log in|subscribe to our|skip to (main )?content|back to top)\b")
MENU_MARKS = "|<>»›·•→"
BOILERPLATE_WORDS = 20


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def line_is_good(line: Column) -> Column:
    """The three line rules; a line passes if none of them holds.

    * punctuation: marks such as ``%``, ``*`` or ``!!`` are as many as half the words
    * navigation: menu marks stand between words, one for each four words or more
    * boilerplate: a line of at most 20 words with a site notice
    """
    words = (_count(line, " \t") + 1).cast("double")
    shouts = (F.length(line) - F.length(F.replace(line, F.lit("!!"), F.lit("")))) / 2
    punctuation = _count(line, "#*$%&") + shouts >= 0.5 * words
    navigation = (_count(line, MENU_MARKS) >= 0.25 * words) & (words >= 2)
    boilerplate = (words <= BOILERPLATE_WORDS) & F.lower(line).rlike(BOILERPLATE)
    return ~(punctuation | navigation | boilerplate)


def _with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """A column that is computed once a row, however often later lambdas use it."""
    return df.withColumn(name, F.explode(F.array(value)))


def text_measures(docs: DataFrame, text: str = "text", size: int = 5) -> DataFrame:
    """Adds the struct ``measures``: n_words, word_chars, n_symbols, n_dup_lines
    and n_repeat_words (words inside a run of ``size`` words that the text has
    twice or more).  A NULL text counts as empty."""
    whole, words, runs, ordered = (free_name(docs, x) for x in ("whole", "words", "runs", "ordered"))
    df = docs.withColumn(whole, F.coalesce(F.col(text), F.lit("")))
    df = _with_value(df, words, F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), ""))
    count = F.size(words)
    run = F.when(count >= size, F.transform(
        F.sequence(F.lit(0), count - size), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size)))))
    df = _with_value(df, runs, run)
    # Few texts repeat a run; only those are sorted.
    repeats = F.size(F.array_distinct(runs)) < F.size(runs)
    df = _with_value(df, ordered, F.when(repeats, F.array_sort(
        F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    again = F.filter(ordered, lambda x, k: (F.get(ordered, k - 1).h == x.h) | F.coalesce(F.get(ordered, k + 1).h == x.h, F.lit(False)))
    places = F.array_sort(F.transform(again, lambda x: x.i))
    covered = F.aggregate(
        places, F.struct(F.lit(-size).alias("last"), F.lit(0).alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s.n + F.least(F.lit(size), i - s.last)).alias("n")), lambda s: s.n)
    lines = F.filter(F.split(whole, "\n"), lambda x: F.length(F.translate(x, WHITE, "")) > 0)
    measures = F.struct(
        count.cast("long").alias("n_words"),
        F.length(F.translate(whole, WHITE, "")).cast("long").alias("word_chars"),
        _count(F.col(whole), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    return df.withColumn(free_name(docs, "measures"), measures).drop(whole, words, runs, ordered)


def clean_lines(docs: DataFrame, text: str = "text", max_loss: float = 0.5) -> DataFrame:
    """Drop the lines that fail a rule and judge what is left of each document.

    Adds ``clean_text`` (good lines, joined by line feeds), ``lost_share``
    (share of non-white characters that went, 0 for a text without any) and
    ``keep`` (``lost_share`` at most ``max_loss``), with underscores before the
    names where ``docs`` has such columns.  A NULL text stays NULL and is kept;
    every row stays in the table.
    """
    clean, lost, keep = (free_name(docs, x) for x in ("clean_text", "lost_share", "keep"))
    left = F.array_join(F.filter(F.split(text, "\n"), line_is_good), "\n")
    solid = lambda c: F.length(F.translate(c, WHITE, "")).cast("double")
    df = _with_value(docs, clean, left)
    share = F.when(solid(F.col(text)) > 0, 1 - solid(F.col(clean)) / solid(F.col(text))).otherwise(0.0)
    return df.withColumn(lost, share).withColumn(keep, F.col(lost) <= max_loss)
