"""Quality rules for documents: a table of thresholds compiled into one Spark projection.

Every measure is a built-in SQL expression over the whole text, so the filter
runs inside the scan's stage without a shuffle or a user function.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent function words of English, German, French and Spanish, as they stand inside sentences.
STOP_WORDS = (
    "a an and are as at be by for from has have in is it not of on or that the this to was were with "
    "auf das den der des die ein eine im ist mit nicht sich und von zu "
    "au aux dans des du elle en est et la le les ne par pas pour que qui sur un une "
    "al como con de del el en es la las lo los no para por que se su un una y"
).split()
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
# Letters that none of these languages uses; a text with more than one in a hundred characters is in another one.
OTHER_LETTERS = r"[\p{L}&&[^a-zA-ZÀ-ÖØ-öø-ÿŒœŸẞªº]]"


class Rule(NamedTuple):
    """Documents of at least ``from_words`` words pass if ``low <= measure <= high``."""

    measure: str
    low: float
    high: float
    from_words: int = 0


# Failing any of the first two rules fails the base check as well.
BASE_RULES = (
    Rule("n_words", 10, float("inf")),
    Rule("repeated_word_share", 0.0, 0.2),
)
RULES = (
    Rule("mean_word_length", 2.5, 12.0, from_words=20),
    Rule("symbols_per_word", 0.0, 0.25, from_words=20),
    Rule("stop_word_share", 0.03, 1.0, from_words=40),
    Rule("repeated_line_share", 0.0, 0.5, from_words=20),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    none = F.array().cast("array<string>")
    return F.when(trimmed == "", none).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of ``WINDOW`` words which the text holds more than once."""

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, lambda s: _let(F.sort_array(repeats(s)), widths))

    def repeats(s: Column) -> Column:
        again = F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]))
        return F.transform(again, lambda x: x["i"])

    def widths(starts: Column) -> Column:
        own = F.transform(starts, lambda p, k: F.least(F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(WINDOW)]))

    def count(r: Column) -> Column:
        return F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(F.lit(0).cast("long"))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, _let(hashed, lambda h: _let(runs(h), count))).otherwise(F.lit(0).cast("long"))


def measures(text: Column) -> Column:
    """A struct of the counts that rules are stated on; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    return _let(_words(text), counts)


def _has_stop_words(text: Column, lang: Column | None) -> Column:
    """True if the text is in a language of the stop words: by its code, or by its letters if that is not known."""
    others = F.length(text) - F.length(F.regexp_replace(text, OTHER_LETTERS, ""))
    by_letters = others * 100 <= F.length(text)
    if lang is None:
        return by_letters
    code = F.lower(F.substring(F.btrim(lang), 1, 2))
    return F.when(F.coalesce(code, F.lit("")) == "", by_letters).otherwise(code.isin(*STOP_WORD_LANGUAGES))


def _verdict(rules: tuple[Rule, ...], m: Column, has_stop_words: Column) -> Column:
    """True if every rule of the table passes; the one on stop words holds for texts that can have them."""
    words = F.greatest(m["n_words"], F.lit(1))
    value = {
        "n_words": m["n_words"],
        "mean_word_length": m["word_chars"] / words,
        "symbols_per_word": m["n_symbols"] / words,
        "stop_word_share": m["n_stop_words"] / words,
        "repeated_word_share": m["n_repeat_words"] / words,
        "repeated_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
    }
    passes = [
        (m["n_words"] < r.from_words) | value[r.measure].between(F.lit(r.low), F.lit(r.high))
        | (~has_stop_words if r.measure == "stop_word_share" else F.lit(False))
        for r in rules
    ]
    return reduce(lambda a, b: a & b, passes)


def judge_quality(
    documents: DataFrame,
    text_col: str = "text",
    base_rules: tuple[Rule, ...] = BASE_RULES,
    rules: tuple[Rule, ...] = RULES,
    lang_col: str | None = None,
) -> DataFrame:
    """Columns ``document`` (the input row), the measures, ``base_failed`` and ``kept``.

    ``kept`` is true for documents that pass both tables.  Null and empty
    texts have no words and fail the base table.  ``lang_col`` has language
    codes; without one, a text's letters tell whether the stop words are those
    of its language, which cannot tell Finnish from German.  Repeated rows are judged
    alike; the input's own columns stay inside ``document``, whatever their
    names.
    """
    measured = documents.select(F.struct("*").alias("document"), measures(F.col(text_col)).alias("m"))
    m, document = F.col("m"), F.col("document")
    known = _has_stop_words(F.coalesce(document[text_col], F.lit("")), document[lang_col] if lang_col else None)
    return measured.select(
        "document",
        "m.*",
        (~_verdict(base_rules, m, known)).alias("base_failed"),
        _verdict((*base_rules, *rules), m, known).alias("kept"),
    )
