"""Detect and mask credentials in text.

Three regexes match well-known formats. Any other long string shortly after a sensitive keyword is a
candidate and is scored by novelty: the bytes it adds when Zstandard compresses it after the
surrounding code, using a dictionary of identifiers. Names, paths and placeholders consist of
substrings the compressor has already seen and add few bytes; a random key is incompressible.

A keyword also applies to a value on the next line and to all adjacent candidates. A multipart
value, such as a signed token or a line-wrapped key, is reported in full if any part is novel.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.corpus import annotate, temp_column_name, sanitized_text

PATTERN_KINDS = ("assign", "access", "hex")
NOVEL_KIND = "novel"

_SECRETS_SCHEMA = (
    "secrets array<struct<kind: string, start: int, end: int, novelty: double>>"
)
_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_KEY = re.compile(r"[0-9a-f]{24,}")

_SENSITIVE_KEYWORD = re.compile(
    r"(?i:passw|passphrase|pwd|secret|token|key|credential|auth|bearer|signature|session|cookie)",
    re.ASCII,
)
# The lookbehind stops a match from starting at the letter of an escaped line break.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-](?<!\\[rn])[A-Za-z0-9+/_-]{15,}={0,2}")
_NON_WORD = r"(?:\\[rn]|\W)"
_SEPARATORS = re.compile(rf"{_NON_WORD}*+")
_DOTS = re.compile(r"\.(?:[A-Za-z0-9_-]*\.)*")
# A literal or escaped line break, plus any quotes and comment markers from the enclosing code.
_LINE_WRAP = r"""(?:[ \t\r"'+]*+(?:\\?\r?\n|\\[rn]))++(?:[ \t"'#>*]|\+ |// )*+"""
_LINE_END = r"""(?=[ \t]*(?:["'`]+[ \t,;)\]}+]*)?(?:[\r\n\\<]|\Z))"""
_NEXT_LINE = re.compile(rf"{_LINE_WRAP}([A-Za-z0-9+/_-]++=*){_LINE_END}")
_KEY_BLOCK_START = re.compile(
    r"-----BEGIN [A-Z0-9 ]*KEY(?: BLOCK)?-----"
    rf"(?:{_NON_WORD}*+(?:Proc-Type|DEK-Info|Version|Comment|Charset|Hash): [^\n\\]*)*"
    rf"{_NON_WORD}*+"
)
_KEY_BLOCK_END = re.compile(
    rf"((?:(?:{_LINE_WRAP}| +)[A-Za-z0-9+/=]++){{0,2}}){_NON_WORD}*?-----END"
)
_INDENT = re.compile(r"[ \t]*")
# Line endings indicating that the value follows on the next line.
_LINE_CONTINUATION = re.compile(r"""(?:[-:=|>(\[{,\\]|[ |>]\+|[ :=(]["'`]|["']{3})\Z""")
# Keys mix letters with digits or mix case; ordinary long words do not.
_MIXED_CHAR_CLASSES = re.compile(r"[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]")
_PREFILTER_PATTERN = "|".join(
    pattern.pattern for pattern in (_SENSITIVE_KEYWORD, _ACCESS_KEY, _HEX_KEY)
)

# Common words in identifiers and placeholders near credentials.
_IDENTIFIER_WORDS = """
    access account address admin algorithm application authentication authorization base64 bearer
    builder cache callback certificate change client config configuration connection context cookie
    create credentials current database decode default development digest dummy encode encryption
    endpoint environment example expiration factory file generate handler header here identifier
    insert instance internal length local manager message name object options parameter password
    path placeholder private production property provider public read refresh replace request
    response sample secret server service session settings sha256 signature signing storage store
    string test timeout token user validate value variable version with your
""".split()
_SEQUENCES = "01234567890 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Zstandard stores short input uncompressed unless part of it compresses well.
_FILLER = " " * 64


@dataclass(frozen=True)
class NoveltyRule:
    """Thresholds for selecting candidates and classifying them as novel.

    A candidate starts within ``reach`` characters after a sensitive keyword, or is adjacent to
    another candidate. That window crosses a line break after a continuation marker such as ":" or
    before a more deeply indented line. The whitespace at the break counts as one character.

    A candidate is compressed after ``context`` characters from each side. It is novel if it adds at
    least ``min_bytes_per_char``, and at least ``min_novelty`` times the bytes it adds when reversed.
    """

    reach: int = 40
    context: int = 400
    min_novelty: float = 0.85
    min_bytes_per_char: float = 0.75


def learn_identifiers(docs: DataFrame, max_words: int = 2000) -> list[str]:
    """Return the most frequent words across all ``text`` lines that contain a sensitive keyword.

    Lines are deduplicated first. Only alphabetic words that occur on multiple lines, in strings
    without digits, are included, so a leaked key cannot enter the dictionary and compress well.
    """
    has_keyword = F.col("text").rlike(_SENSITIVE_KEYWORD.pattern)
    lines = docs.where(has_keyword).select(
        F.explode(F.split(sanitized_text(), "\n")).alias("text")
    )
    tokens = F.split("text", "[^A-Za-z0-9+/_-]+")
    identifiers = F.array_join(
        F.filter(tokens, lambda token: ~token.rlike("[0-9+]")), " "
    )
    parts = F.regexp_extract_all(
        identifiers, F.lit("[A-Z]{4,20}|[A-Za-z][a-z]{3,19}"), 0
    )
    lines = lines.where(has_keyword).distinct()
    words = lines.select(F.explode(F.array_distinct(parts)).alias("word"))
    counts = (
        words.groupBy(F.lower("word").alias("word")).count().where(F.col("count") > 1)
    )
    return [row.word for row in counts.orderBy(F.desc("count"), "word").take(max_words)]


def find_secrets(
    docs: DataFrame,
    identifiers: list[str] | None = None,
    rule: NoveltyRule = NoveltyRule(),
) -> DataFrame:
    """Add a ``secrets`` column with ``kind, start, end, novelty`` for each finding in ``text``.

    Offsets are zero-based code points into the full text, with exclusive ends. Findings are sorted
    by start, then by kind: 'assign' (from a name like "password" to the end of a value of six or
    more characters), 'access' (a cloud access key), 'hex' (24 or more hex digits), 'novel'. Only
    'novel' findings have a novelty score, and they are omitted if regex matches already cover them.
    ``identifiers`` defaults to those learned from ``docs``.

    Null or empty text has no findings. Rows are scanned independently, so duplicates are preserved.
    An existing ``secrets`` column is replaced.
    """
    return _scan(
        docs, identifiers, rule, _SECRETS_SCHEMA, lambda text, findings: [findings]
    )


def mask_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    identifiers: list[str] | None = None,
    rule: NoveltyRule = NoveltyRule(),
) -> DataFrame:
    """Detect secrets as in ``find_secrets`` and replace them with ``mask`` in ``text``.

    Overlapping findings share one mask. Detection and masking run in a single step, since a second
    step would double the Python workers on every executor.
    """

    def build_row(text: str, findings: list[tuple]) -> list:
        return [findings, _mask_findings(text, findings, mask) if findings else None]

    masked_col = temp_column_name(docs, "masked")
    scanned = _scan(
        docs, identifiers, rule, f"{_SECRETS_SCHEMA}, {masked_col} string", build_row
    )
    return scanned.withColumn("text", F.coalesce(masked_col, "text")).drop(masked_col)


def _scan(
    docs: DataFrame,
    identifiers: list[str] | None,
    rule: NoveltyRule,
    output_schema: str,
    build_row: Callable[[str, list[tuple]], list],
) -> DataFrame:
    """Add the ``output_schema`` columns, computed by ``build_row`` from each text's findings."""
    dictionary = _build_compression_dictionary(
        learn_identifiers(docs) if identifiers is None else identifiers
    )

    def scan_batch(texts: pa.Array) -> list[tuple]:
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(19, zstd_dict, write_content_size=False)
        rows = [build_row("", [])] * len(texts)
        for idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[idx].as_py()
            rows[idx] = build_row(text, _detect_secrets(text, compressor, rule))
        return list(zip(*rows))

    return annotate(docs, scan_batch, output_schema, 1 << 23)


def _build_compression_dictionary(identifiers: list[str]) -> bytes:
    """Build a Zstandard dictionary from the case and delimiter variants of each word.

    The most frequent words go last, where matches are cheapest to encode.
    """
    words = dict.fromkeys([*reversed(identifiers), *_IDENTIFIER_WORDS])
    variants = (f"_{word}_{word.upper()}_{word.capitalize()}-{word}-" for word in words)
    return ("".join(variants) + _SEQUENCES).encode()


def _detect_secrets(
    text: str, compressor: zstandard.ZstdCompressor, rule: NoveltyRule
) -> list[tuple]:
    assignments = [
        m for m in _ASSIGNMENT.finditer(text) if len(m[2]) >= _MIN_ASSIGNED_CHARS
    ]
    matches_by_kind = zip(
        PATTERN_KINDS,
        [assignments, _ACCESS_KEY.finditer(text), _HEX_KEY.finditer(text)],
    )
    findings = [
        (kind, *match.span(), None)
        for kind, matches in matches_by_kind
        for match in matches
    ]
    covered = bytearray(len(text))
    for _, start, end, _ in findings:
        covered[start:end] = b"\x01" * (end - start)
    for spans in _find_candidates(text, rule.reach):
        run_span = spans[0][0], spans[-1][1]
        for start, end in spans:
            if all(covered[start:end]):
                continue
            scores = []
            for part in filter(
                _MIXED_CHAR_CLASSES.search, _CANDIDATE.findall(text, start, end)
            ):
                added_bytes, novelty = _score_novelty(
                    part, text, *run_span, compressor, rule.context
                )
                if (
                    novelty >= rule.min_novelty
                    and added_bytes >= rule.min_bytes_per_char * len(part)
                ):
                    scores.append(novelty)
            if scores:
                findings.append((NOVEL_KIND, start, end, max(scores)))
    return sorted(findings, key=lambda finding: finding[1])


def _find_candidates(text: str, lookback: int) -> Iterator[list[tuple[int, int]]]:
    """Yield the spans of each run of adjacent values after a sensitive keyword or key header."""
    body_starts = [match.end() for match in _KEY_BLOCK_START.finditer(text)]
    run, pos = [], 0
    while match := _CANDIDATE.search(text, pos):
        start, pos = match.span()
        if run and not _SEPARATORS.fullmatch(text, run[-1][1], start):
            yield run
            run = []
        in_key_block = bisect_left(body_starts, start) < bisect_left(body_starts, pos)
        if (
            run
            or in_key_block
            or _SENSITIVE_KEYWORD.search(_get_preceding_context(text, start, lookback))
        ):
            pos = _find_value_end(text, pos, in_key_block)
            run.append((start, pos))
    if run:
        yield run


def _get_preceding_context(text: str, end: int, lookback: int) -> str:
    """Return up to ``lookback`` characters before ``end``, within the same logical line."""
    prefix = ""
    while True:
        indent = _match_indent(text, end)
        prefix = text[max(indent.end(), end - lookback) : end] + prefix
        if len(prefix) >= lookback:
            return prefix[len(prefix) - lookback :]
        end = indent.start()
        while end and text[end - 1].isspace():
            end -= 1
        indent_increased = end and len(indent[0]) > len(_match_indent(text, end)[0])
        if not (
            indent_increased or _LINE_CONTINUATION.search(text, max(end - 3, 0), end)
        ):
            return prefix
        prefix = " " + prefix


def _match_indent(text: str, end: int) -> re.Match:
    return _INDENT.match(text, text.rfind("\n", 0, end) + 1, end)


def _find_value_end(text: str, end: int, in_key_block: bool) -> int:
    """Return a value's end offset, including dotted parts, wrapped lines and a short last line."""
    while True:
        next_line = _NEXT_LINE.match(text, end)
        next_part = _CANDIDATE.search(text, end)
        if next_part and (_SEPARATORS if in_key_block else _DOTS).fullmatch(
            text, end, next_part.start()
        ):
            end = next_part.end()
        elif in_key_block and (block_end := _KEY_BLOCK_END.match(text, end)):
            return block_end.end(1)
        elif next_line and (
            _MIXED_CHAR_CLASSES.search(next_line[1]) or next_line[1].endswith("=")
        ):
            end = next_line.end()
            if not _CANDIDATE.match(next_line[1]):
                return end
        else:
            return end


def _score_novelty(
    candidate: str,
    text: str,
    start: int,
    end: int,
    compressor: zstandard.ZstdCompressor,
    context_chars: int,
) -> tuple[int, float]:
    """Return the compressed bytes a candidate adds to its context, and its novelty score.

    The score is the ratio of those bytes to the bytes added by the reversed candidate. Reversing
    keeps the characters but destroys the words, so the ratio is independent of the key's alphabet.
    The context excludes the candidate's run (``start`` to ``end``) and its other occurrences.
    """
    margin = context_chars + len(candidate)
    before = text[max(start - margin, 0) : start].replace(candidate, "")[
        -context_chars:
    ]
    context = (
        _FILLER
        + text[end : end + margin].replace(candidate, "")[:context_chars]
        + before
    )
    base_size, forward_size, reversed_size = (
        len(compressor.compress((context + suffix).encode()))
        for suffix in ("", candidate, candidate[::-1])
    )
    return forward_size - base_size, (forward_size - base_size) / max(
        reversed_size - base_size, 1
    )


def _mask_findings(text: str, findings: list[tuple], mask: str) -> str:
    parts, pos = [], 0
    for _, start, end, _ in findings:
        if start >= pos:
            parts += [text[pos:start], mask]
        pos = max(pos, end)
    return "".join([*parts, text[pos:]])
