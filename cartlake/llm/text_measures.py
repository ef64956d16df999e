"""Text metrics used by the quality rules, computed as a single per-row expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.llm.columns import bind, record, array_sum

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
# Window size in words for repetition detection. Must be a power of two: hashes are built by doubling.
PASSAGE_WORDS = 8

# Common insults in English, French, German and Spanish.
INSULTS = """asshole bastard bitch clown cretin disgusting dumb dumbass filth fool garbage idiot
imbecile jerk loser moron pathetic scum scumbag stupid trash vermin worthless
abruti connard crétin débile dégoûtant imbécile minable ordure pathétique salaud stupide
abschaum arschloch blöd dumm dummkopf ekelhaft erbärmlich trottel versager wertlos widerlich
asqueroso basura cabrón escoria estúpido gilipollas idiota imbécil inútil patético tonto""".split()


def compute_text_metrics(text: Column, flagged_words: Sequence[str] = ()) -> Column:
    """Return a struct of counts for a non-null text. Words are split on ASCII whitespace.

    ``n_words``, ``word_chars``   words, and their total length in code points
    ``n_symbols``                 characters matching ``SYMBOL``
    ``n_lines``, ``n_dup_lines``  non-blank lines, and those that duplicate an earlier line
    ``n_repeat_words``            words in any 8-word window that occurs more than once
    ``n_stutters``                words identical to the previous word
    ``n_letters``, ``n_capitals`` Unicode letters, and uppercase letters
    ``n_insults``                 lowercased letter runs matching ``INSULTS`` or their plurals
    ``n_flagged``                 lowercased letter runs matching ``flagged_words``
    """
    insults = [term + suffix for term in INSULTS for suffix in ("", "s")]

    def build_metrics(
        full_text: Column, words: Column, lines: Column, letter_stats: Column
    ) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(full_text, F.lit(SYMBOL)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_letters": letter_stats["count"],
            "n_capitals": F.regexp_count(full_text, F.lit(r"\p{Lu}")),
            "n_insults": F.size(_filter_listed_words(letter_stats["listed"], insults)),
            "n_flagged": F.size(
                _filter_listed_words(letter_stats["listed"], flagged_words)
            ),
        }
        return record(**{name: count.cast("bigint") for name, count in counts.items()})

    def summarize_letter_runs(runs: Column) -> Column:
        matched_words = _filter_listed_words(
            lowercase_words(runs), [*insults, *flagged_words]
        )
        return record(count=F.length(F.concat_ws("", runs)), listed=matched_words)

    def analyze_text(full_text: Column) -> Column:
        parts = record(
            words=F.regexp_extract_all(full_text, F.lit(WORD), 0),
            lines=F.filter(F.split(full_text, "\n"), lambda line: line.rlike(WORD)),
            letters=bind(extract_letter_runs(full_text), summarize_letter_runs),
        )
        return bind(
            parts,
            lambda p: build_metrics(full_text, p["words"], p["lines"], p["letters"]),
        )

    return bind(text, analyze_text)


def extract_letter_runs(text: Column) -> Column:
    """Extract runs of consecutive Unicode letters for matching against word lists."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)


def lowercase_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.lower(word))


def _filter_listed_words(words: Column, terms: Sequence[str]) -> Column:
    """Keep the words found in ``terms``, using one hash lookup per word regardless of list size."""
    return F.filter(words, lambda word: word.isin(*terms))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. A cheap hash check skips the exact comparison for most texts."""
    n_windows = F.size(words) - (PASSAGE_WORDS - 1)
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(_window_hashes(words))) == n_windows, 0)
        .otherwise(bind(_repeated_window_starts(words), _count_covered_words))
    )


def _window_hashes(values: Column, width: int = 1) -> Column:
    """Hash each ``PASSAGE_WORDS`` window by recursively pairing the values of ``width``-word windows."""
    n_pairs = F.size(values) - width
    left_halves = F.slice(values, 1, n_pairs)
    right_halves = F.slice(values, width + 1, n_pairs)
    pair_hashes = F.zip_with(
        left_halves, right_halves, lambda left, right: F.xxhash64(left, right)
    )
    if 2 * width == PASSAGE_WORDS:
        return pair_hashes
    return bind(pair_hashes, lambda hashes: _window_hashes(hashes, 2 * width))


def _repeated_window_starts(words: Column) -> Column:
    """Return the ascending start positions of repeated windows. Sorting makes duplicates adjacent."""

    def build_window(start: Column) -> Column:
        passage = F.concat_ws(
            " ", *(words[start + offset] for offset in range(PASSAGE_WORDS))
        )
        return record(passage=passage, start=start)

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["passage"].isin(
                *(F.get(sorted_windows, i + offset)["passage"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    starts = F.sequence(F.lit(0), F.size(words) - PASSAGE_WORDS)
    return bind(F.sort_array(F.transform(starts, build_window)), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    def count_non_overlapping(start: Column, i: Column) -> Column:
        return F.least(F.get(starts, i + 1) - start, F.lit(PASSAGE_WORDS))

    return array_sum(F.transform(starts, count_non_overlapping))
