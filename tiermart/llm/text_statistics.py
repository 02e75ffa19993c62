"""Word, line, character and repetition statistics for text, as Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

WORD = r"[^\x20\x09-\x0D]+"
# Minimum length of a repeated passage, in words. Window hashes are built by doubling the width.
REPEAT_WINDOW = 8

# Character classes to count, keyed by output column.
_CHARACTERS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_exclamations": "[!?]",
}


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once however often `func` references it."""
    return transform(array(value), lambda x: func(x))[0]


def _double_window_hashes(hashes: Column, width: int) -> Column:
    """Combine the hashes of all `width`-word windows into hashes of windows twice as wide."""
    count = greatest(size(hashes) - width, lit(0))
    halves = F.slice(hashes, 1, count), F.slice(hashes, width + 1, count)
    return zip_with(*halves, lambda left, right: xxhash64(left, right))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows beginning at `starts`, which must be sorted."""
    width = lit(REPEAT_WINDOW)
    lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, width)
    )
    return aggregate(lengths, lit(0), lambda acc, x: acc + x)


def _repeated_starts(ordered: Column) -> Column:
    def is_repeated(window: Column, i: Column) -> Column:
        prev_hash, next_hash = (get(ordered, i + offset)["hash"] for offset in (-1, 1))
        return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

    return sort_array(
        transform(F.filter(ordered, is_repeated), lambda window: window["start"])
    )


def _count_repeated_words(hashes: Column, width: int = 1) -> Column:
    if width < REPEAT_WINDOW:
        return _evaluate_once(
            _double_window_hashes(hashes, width),
            lambda doubled: _count_repeated_words(doubled, 2 * width),
        )
    windows = transform(
        hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
    )
    n_covered = _evaluate_once(
        _evaluate_once(sort_array(windows), _repeated_starts), _count_covered_words
    )
    return when(_count_duplicates(hashes) > 0, n_covered).otherwise(0)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def text_statistics(text: Column) -> Column:
    """Return a generator column for `select` that yields one row of counts per non-null text.

    `n_words` and `word_chars` count words and their characters, and `n_doubled_words` counts words
    equal to the previous word. `n_lines` counts non-blank lines, and `n_dup_lines` counts those that
    duplicate an earlier line. `n_repeat_words` counts the words in any eight-word window that occurs
    more than once. The remaining columns are character class counts.

    Using a generator ensures the counts are computed once, even if filters and projections reuse them.
    """

    def build_stats(words: Column, lines: Column) -> Column:
        hashes = transform(words, lambda word: xxhash64(word))
        stats = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_doubled_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_lines": size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _evaluate_once(hashes, _count_repeated_words),
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in _CHARACTERS.items()
            },
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    words = regexp_extract_all(text, lit(WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return inline(zip_with(array(words), array(lines), build_stats))
