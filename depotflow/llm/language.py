"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split into the longest phrases found in a language's reference text, using a
suffix automaton with one transition per byte. Encoding a phrase costs log2(reference length) bits,
and the language with the lowest total cost is predicted.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.arrays import (
    Utf8Buffer,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
)
from depotflow.llm.corpus import annotate, sanitized_text

UNDETERMINED = "und"
# Parsing is vectorised over segments of this length, so one long text is as fast as many short
# ones. A segment boundary also ends a phrase, which affects all languages equally.
SEGMENT_BYTES = 256

_LETTER = r"\p{L}"
_SPACE = 0x20
# This byte never occurs in UTF-8.
_PADDING = 0xFF
# Each automaton takes about 25 bytes per byte of reference text, and all of them are broadcast.
_MAX_REFERENCE_BYTES = 1 << 20
_MAX_TOTAL_REFERENCE_BYTES = 32 << 20


@dataclass(frozen=True)
class LanguageModel:
    """One (language, reference length, transition table) tuple per language."""

    automata: list[tuple[str, int, np.ndarray]]


def fit_languages(
    labelled_docs: DataFrame,
    sample_documents: int = 400,
    reference_bytes: int = 1 << 17,
) -> LanguageModel:
    """Build one suffix automaton per ``lang`` value from the ``text`` column.

    Each language is trained on up to ``reference_bytes`` of segments from a deterministic sample
    of at most ``sample_documents`` distinct texts. Rows with a null ``lang`` or no letters are
    ignored, and duplicates count once. Raises if the automata are too large to broadcast.
    """
    texts = labelled_docs.select(
        "lang", sanitized_text().alias("text"), F.xxhash64("text").alias("draw")
    )
    texts = texts.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    hash_rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    hashes = texts.select("lang", "draw").distinct().withColumn("turn", hash_rank)
    hashes = (
        hashes.where(F.col("turn") <= sample_documents)
        .groupBy("lang")
        .agg(F.max("draw"))
    )
    max_languages = _MAX_TOTAL_REFERENCE_BYTES // reference_bytes
    cutoff_rows = hashes.take(max_languages + 1)
    if len(cutoff_rows) > max_languages or reference_bytes > _MAX_REFERENCE_BYTES:
        raise ValueError(
            "The automata would be too large to broadcast; lower reference_bytes"
        )
    if not cutoff_rows:
        return LanguageModel([])

    def build_automaton(sample: pa.Table) -> pa.Table:
        reference = _build_reference(sample["text"].combine_chunks(), reference_bytes)
        table = _pack_transitions(_build_suffix_automaton(reference)).tobytes()
        return pa.table(
            {"lang": sample["lang"][:1], "size": [len(reference)], "table": [table]}
        )

    hash_cutoff = F.create_map(*[F.lit(value) for row in cutoff_rows for value in row])[
        F.col("lang")
    ]
    sample = texts.where(F.col("draw") <= hash_cutoff).distinct()
    automata = sample.groupBy("lang").applyInArrow(
        build_automaton, "lang string, size long, table binary"
    )
    rows = sorted(automata.collect())
    return LanguageModel(
        [(lang, size, np.frombuffer(table, np.uint32)) for lang, size, table in rows]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to every row, based only on ``text``.

    ``score`` is the predicted language's normalised weight, where each extra phrase halves a
    language's weight. Ties are broken by language sort order. Null texts and texts with no letters
    get 'und', score 0 and null bits, as do all texts if the model is empty. Rows are classified
    independently, so duplicates are preserved. Existing columns with these names are overwritten.
    """
    automata = docs.sparkSession.sparkContext.broadcast(model.automata)
    schema = "lang_pred string, score double, bits_per_byte double"
    return annotate(
        docs, lambda texts: _identify_chunk(texts, automata.value), schema, 1 << 21
    )


def _identify_chunk(
    texts: pa.Array, automata: list[tuple[str, int, np.ndarray]]
) -> tuple:
    if not automata:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [None] * len(texts)
    languages, reference_sizes, tables = zip(*automata)
    segments, rows, lengths = _segment_texts(texts)
    symbols_by_position = np.ascontiguousarray(segments.T)
    n_phrases = np.array(
        [
            np.bincount(rows, _count_phrases(symbols_by_position, table), len(texts))
            for table in tables
        ]
    )
    phrase_bits = np.log2(np.array(reference_sizes) + 1)
    bits = (n_phrases - (-lengths % SEGMENT_BYTES)) * phrase_bits[:, None]
    min_bits = bits.min(axis=0)
    score = 1 / np.exp2((min_bits - bits) / phrase_bits.mean()).sum(axis=0)
    has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)
    return (
        np.where(
            has_letter, np.array(languages, object)[bits.argmin(axis=0)], UNDETERMINED
        ),
        score * has_letter,
        pa.array(min_bits / np.maximum(lengths, 1), mask=~has_letter),
    )


def _segment_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase the texts, put one space after each word, and split them into padded segments.

    Also returns the source row index of each segment and the normalised length of each text.
    """
    lowercased = Utf8Buffer(pc.utf8_lower(texts))
    data = lowercased.data
    words = lowercased.runs((data >= 0x80) | ((data >= ord("a")) & (data <= ord("z"))))
    word_lengths = words.ends - words.starts
    positions = counts_to_offsets(word_lengths + 1)
    text_lengths = np.diff(positions[words.offsets])
    n_segments = -(-text_lengths // SEGMENT_BYTES)
    positions = (
        positions[:-1]
        + (SEGMENT_BYTES * counts_to_offsets(n_segments) - positions[words.offsets])[
            words.rows
        ]
    )
    symbols = np.full(SEGMENT_BYTES * n_segments.sum(), _PADDING, np.uint8)
    symbols[ranges(positions, word_lengths)] = data[ranges(words.starts, word_lengths)]
    symbols[positions + word_lengths] = _SPACE
    return (
        symbols.reshape(-1, SEGMENT_BYTES),
        counts_to_group_ids(n_segments),
        text_lengths,
    )


def _build_reference(texts: pa.Array, max_bytes: int) -> bytes:
    segments = {
        segment.tobytes().rstrip(bytes([_PADDING]))
        for segment in _segment_texts(texts)[0]
    }
    return b"".join(sorted(segments, key=xxhash.xxh3_64_intdigest))[:max_bytes]


def _build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return each state's transitions; paths from state 0 are exactly the substrings of ``text``."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        max_lengths.append(max_lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    return transitions


def _pack_transitions(states: list[dict[int, int]]) -> np.ndarray:
    """Pack transitions by row displacement: ``table[state + symbol]`` is ``target << 8 | symbol``.

    Each state is identified by its row offset. State 0 has no transitions; the start state is 1.
    """
    offsets, offset, occupied_mask = [], 0, 0
    for transitions in states:
        symbol_mask = sum(1 << symbol for symbol in transitions)
        offset = offset + 1
        occupied_mask = occupied_mask >> 1
        while occupied_mask & symbol_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        occupied_mask |= symbol_mask
        offsets.append(offset)
    table = np.zeros(offset + 256, np.uint32)
    for offset, transitions in zip(offsets, states):
        for symbol, target in transitions.items():
            table[offset + symbol] = offsets[target] << 8 | symbol
    return table


def _count_phrases(symbols_by_position: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Count the greedy longest matches in each segment (column); an unknown byte counts as one."""
    start_entries = table[1:257]
    restart_states = np.where(
        start_entries & 0xFF == np.arange(256), start_entries >> 8, 0
    )
    states = np.zeros(symbols_by_position.shape[1], np.uint32)
    n_phrases = np.zeros(symbols_by_position.shape[1], np.int32)
    for symbols in symbols_by_position:
        entries = table.take(states + symbols)
        is_mismatch = entries.astype(np.uint8) != symbols
        n_phrases += is_mismatch
        states = np.where(is_mismatch, restart_states.take(symbols), entries >> 8)
    return n_phrases
