"""Quality filters based on duplicate word n-grams and duplicate lines within a document."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.arrays import (
    HASH_MULTIPLIER,
    Spans,
    Utf8Buffer,
    coverage_mask,
    mix_hash,
    factorize_values,
    counts_to_offsets,
)
from depotflow.llm.corpus import annotate

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. Coverage is a fraction of the characters in words.

    The defaults allow a heading or paragraph to appear twice. Short n-grams have higher thresholds
    because they also repeat by chance.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_line_coverage: float = 0.3
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.6, 3: 0.45, 4: 0.4, 5: 0.35, 7: 0.33, 10: 0.3}
    )


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Add repetition metrics and filter results, computed over each row's full ``text``.

    ``n_words``, ``word_chars``  counts of words (split on ASCII whitespace) and their code points
    ``n_symbols``                count of ``#*$%&|<>`` characters
    ``n_dup_lines``              non-blank lines that duplicate an earlier line
    ``n_repeat_words``           words covered by trigrams that occur at least twice
    ``line_coverage``            fraction of ``word_chars`` in duplicate lines
    ``coverage_<n>``             fraction of ``word_chars`` in n-grams seen earlier in the text
    ``base_failed``              too few words, or too many words in repeated trigrams
    ``failed_rules``, ``kept``   names of the failed rules, and whether all rules passed

    A null text has no words, so its metrics are 0 and it is not kept. A value exactly at its
    threshold passes. Rows are evaluated independently, so duplicate rows are preserved. Existing
    columns with these names are replaced.
    """
    rules = rules or RepetitionRules()
    ngram_sizes = sorted(rules.max_ngram_coverage)
    thresholds = {"line_coverage": rules.max_line_coverage}
    thresholds |= {f"coverage_{n}": rules.max_ngram_coverage[n] for n in ngram_sizes}
    count_fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    schema = ", ".join([count_fields, *(f"{name} double" for name in thresholds)])
    with_metrics = annotate(
        docs, lambda texts: _compute_metrics(texts, ngram_sizes), schema
    )

    n_words = F.col("n_words")
    violations = {
        "few_words": n_words < rules.min_words,
        "repeated_words": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * n_words,
        **{name: F.col(name) > threshold for name, threshold in thresholds.items()},
    }
    failed = F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in violations.items()])
    )
    return with_metrics.withColumns(
        {
            "base_failed": violations["few_words"] | violations["repeated_words"],
            "failed_rules": failed,
            "kept": F.size(failed) == 0,
        }
    )


def _compute_metrics(chunk: pa.Array, ngram_sizes: Sequence[int]) -> list[np.ndarray]:
    texts = Utf8Buffer(chunk)
    words = texts.words()
    n_words = len(words.rows)
    char_offsets = counts_to_offsets(texts.data & 0xC0 != 0x80)
    word_lengths = char_offsets[words.ends] - char_offsets[words.starts]

    def sum_per_text(values: np.ndarray, spans: Spans = words) -> np.ndarray:
        return np.diff(counts_to_offsets(values)[spans.offsets])

    lines = texts.runs(texts.data != ord("\n"))
    line_word_offsets = np.append(np.searchsorted(words.starts, lines.starts), n_words)
    line_lengths = np.diff(counts_to_offsets(word_lengths)[line_word_offsets])
    is_dup_line = ~factorize_values(lines.hashes() + mix_hash(lines.rows))[1] & (
        line_lengths > 0
    )

    repeated_chars = [sum_per_text(line_lengths * is_dup_line, lines)]
    for n, starts, is_first in _find_repeated_ngrams(
        words, max([_WINDOW_WORDS, *ngram_sizes])
    ):
        if n == _WINDOW_WORDS:
            n_repeat_words = sum_per_text(coverage_mask(starts, n, n_words))
        if n in ngram_sizes:
            repeated_chars.append(
                sum_per_text(
                    word_lengths * coverage_mask(starts[~is_first], n, n_words)
                )
            )

    symbol_offsets = np.flatnonzero(
        np.isin(np.arange(256), list(_SYMBOLS)).take(texts.data)
    )
    word_chars = sum_per_text(word_lengths)
    return [
        np.diff(words.offsets),
        word_chars,
        np.diff(np.searchsorted(symbol_offsets, texts.offsets)),
        sum_per_text(is_dup_line, lines),
        n_repeat_words,
        *(chars / np.maximum(word_chars, 1) for chars in repeated_chars),
    ]


def _find_repeated_ngrams(
    words: Spans, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n, the start indices of n-grams repeated in a text, and a first-occurrence mask.

    The rolling hashes are extended one word at a time, and only where the shorter n-gram repeats.
    """
    word_hashes = words.hashes()
    remaining = words.remaining()
    starts = np.arange(len(word_hashes))
    ngram_hashes = mix_hash(words.rows)
    for n in range(1, max_n + 1):
        ngram_hashes = ngram_hashes * HASH_MULTIPLIER + word_hashes[starts + n - 1]
        codes, is_first = factorize_values(ngram_hashes)
        is_repeated = np.bincount(codes)[codes] > 1
        yield n, starts[is_repeated], is_first[is_repeated]
        can_extend = is_repeated & (remaining[starts] > n)
        starts = starts[can_extend]
        ngram_hashes = ngram_hashes[can_extend]
