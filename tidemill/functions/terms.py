"""A table-generating function for per-document term frequencies."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.columns import ColumnLike, make_struct
from tidemill.functions.text import words


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if higher-order functions reference it repeatedly."""
    return F.transform(F.array(value), func)[0]


def explode_top_terms(
    text: ColumnLike, stop_words: Collection[str], top_n: int, outer: bool = False
) -> Column:
    """Explode a text's most frequent words into rows of ``term_no`` (1-based), ``term`` and ``occurrences``.

    Ties are broken lexicographically. With ``outer``, a text without terms yields one row of nulls. Words
    are counted within each row by run-length encoding the sorted array, which avoids a shuffle.
    """

    def count_terms(sorted_words: Column) -> Column:
        run_ends = F.transform(
            sorted_words,
            lambda word, index: F.when(
                ~word.eqNullSafe(F.get(sorted_words, index + 1)), index + 1
            ),
        )

        def encode_runs(end_offsets: Column) -> Column:
            def encode_run(end: Column, index: Column) -> Column:
                return make_struct(
                    shortfall=F.coalesce(F.get(end_offsets, index - 1), F.lit(0)) - end,
                    term=sorted_words[end - 1],
                )

            return F.transform(end_offsets, encode_run)

        return _bind(F.array_compact(run_ends), encode_runs)

    term_counts = F.filter(
        _bind(F.sort_array(words(text)), count_terms),
        lambda entry: ~entry["term"].isin(*stop_words),
    )
    top_terms = F.transform(
        F.slice(F.sort_array(term_counts), 1, top_n),
        lambda entry, index: make_struct(
            term_no=index + 1,
            term=entry["term"],
            occurrences=-entry["shortfall"].cast("long"),
        ),
    )
    return F.inline_outer(top_terms) if outer else F.inline(top_terms)
