"""Per-document text statistics as DataFrame expressions. Counts are computed within each row, avoiding a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.llm.frames import WORD_PATTERN, bind_once

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts, all of which are 0 for null or empty text.

    - ``n_words``: number of words.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_lines``: lines containing at least one word.
    - ``n_dup_lines``: how many of those lines duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated word trigram, including its first occurrence.
    """
    text = F.coalesce(text, F.lit(""))
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return bind_once(
        all_words,
        lambda words: bind_once(
            lines_with_words, lambda lines: build_counts(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. In text order, each repeated n-gram then contributes only the words
    that do not overlap the previous one.
    """

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start, _WINDOW_WORDS), " ").alias("words"),
            start.alias("at"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.words == F.get(sorted_ngrams, i - 1).words) | (
                ngram.words == F.get(sorted_ngrams, i + 1).words
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.transform(
        F.sequence(F.lit(1), F.size(words) - _WINDOW_WORDS + 1), build_ngram
    )
    count = bind_once(
        bind_once(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return F.when(F.size(words) > _WINDOW_WORDS, count).otherwise(0)
