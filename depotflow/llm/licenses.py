"""Detect the license that applies to each file in a source tree, using only Spark SQL.

License files and license notices in other files are matched to templates by the cosine similarity
of their sparse TF-IDF vectors. A file's header is its best-matching notice, at any position. A file
without a recognised header inherits from the nearest enclosing directory that has a license file.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.corpus import materialize, materialize_temporarily, text_key
from depotflow.llm.license_templates import PROPRIETARY, TEMPLATES
from depotflow.operators.skew import salted_join

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)^(un)?(licen[cs]e|copying)(-[\w.-]+|\.lesser)?(\.(txt|md|rst))?$"
)
# Keywords only locate candidate notices; the text between and around them is scored as well.
_LEGAL_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights|permission|distribut|warrant|public domain|free software"
_WORD_PATTERN = r"[\p{L}\p{N}]+"
# A segment is a line, or the part of a line that belongs to one sentence.
_SEGMENT_BOUNDARY_PATTERN = r"(?<=\n|[.!?][ \t])"
_SENTENCE_END_PATTERN = r"[.!?]\s*\z|\A[^\p{L}\p{N}]*\z"


def builtin_templates(spark: SparkSession) -> DataFrame:
    """Return ``license, text`` templates for common licenses and their short notices."""
    pairs = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    rows = F.array(*[F.struct(F.lit(name), F.lit(text)) for name, text in pairs])
    return spark.range(1, numPartitions=1).select(
        F.inline(rows).alias("license", "text")
    )


def read_templates(spark: SparkSession, template_dir: str) -> DataFrame:
    """Read ``license, text`` templates from ``<license>.txt`` files, such as the SPDX texts."""
    name = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    return (
        spark.read.text(template_dir, wholetext=True)
        .select(name, "value")
        .toDF("license", "text")
    )


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.5
) -> DataFrame:
    """Detect the license for each ``doc_id, path, text`` row.

    Returns ``doc_id, path, license, cosine, origin, declared_in``. ``origin`` is 'license_file',
    'header' or 'inherited', and ``declared_in`` is the path of the file that declares the license.
    The last four columns are null if no license applies. A license file that is empty or matches no
    template is 'NOASSERTION' and still overrides those in parent directories.

    Competing templates, or license files in the same directory, are ranked by highest cosine
    similarity and then by name. Notices within a file are ranked the same way, except that "All
    rights reserved" has the lowest priority because it also precedes many open-source licenses.

    A null text has no header, and a null path has no directory. Duplicate rows are preserved. Other
    columns are ignored.
    """
    templates = (
        builtin_templates(files.sparkSession) if templates is None else templates
    )
    parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    is_license = F.coalesce(
        F.try_element_at(parts, F.lit(-1)).rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    files = files.select(
        "doc_id",
        "path",
        _directory(parts, F.greatest(F.array_size(parts) - 1, F.lit(0))).alias(
            "directory"
        ),
        is_license.alias("is_license"),
        F.when(
            is_license | F.col("text").rlike(_LEGAL_KEYWORD_PATTERN), F.col("text")
        ).alias("text"),
    )
    content_key = F.concat_ws(":", "is_license", text_key())
    with materialize_temporarily(
        files.withColumn("content", content_key), "files"
    ) as files:
        matches = _find_best_notices(files, templates, min_cosine)
        declared = salted_join(files.drop("text"), matches, "content", "left").drop(
            "content"
        )
        fallback_license = F.when(F.col("is_license"), UNRECOGNISED)
        declared = materialize(
            declared.withColumn("license", F.coalesce("license", fallback_license)),
            "declared",
        )

    origin = (
        F.when(F.col("is_license"), "license_file").otherwise("header").alias("origin")
    )
    explicit = F.struct("license", "cosine", origin, F.col("path").alias("declared_in"))
    effective = F.when(F.col("license").isNotNull(), explicit).otherwise(
        F.col("inherited")
    )
    joined = salted_join(
        declared, _resolve_inherited_licenses(declared), "directory", "left"
    )
    return joined.withColumn("applies", effective).select("doc_id", "path", "applies.*")


def _directory(parts: Column, depth: Column) -> Column:
    return F.array_join(F.slice(parts, 1, depth), "/")


def _find_best_notices(
    files: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best match per content key as ``content, license, cosine``.

    A license file is scored as a single notice; other files can contain several.
    """
    license_texts, other_texts = (
        files.where(condition).select("content", "text").dropna().distinct()
        for condition in ("is_license", "NOT is_license")
    )
    notices = license_texts.union(
        _extract_candidate_notices(other_texts, _max_keyword_gap(templates))
    ).withColumn("notice", text_key())
    with materialize_temporarily(notices, "notices") as notices:
        matches = _match_templates(notices, templates, min_cosine)
        sort_key = F.struct(
            F.col("license") == PROPRIETARY, -F.col("cosine"), "license", "cosine"
        )
        matched = salted_join(notices.drop("text"), matches, "notice")
        best = matched.groupBy("content").agg(F.min(sort_key).alias("best"))
        return materialize(
            best.select("content", "best.license", "best.cosine"), "best"
        )


def _max_keyword_gap(templates: DataFrame) -> int:
    """Return the maximum gap between legal keywords in a notice, in non-whitespace characters.

    This is twice the largest gap in any template, to allow for names and comment markers.
    """
    gaps = templates.select(
        F.explode(F.split("text", _LEGAL_KEYWORD_PATTERN)).alias("text")
    )
    return 2 * (gaps.agg(F.max(_non_whitespace_length(F.col("text")))).first()[0] or 0)


def _non_whitespace_length(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"\s+", ""))


def _places(array: str, predicate: Callable[[Column, Column], Column]) -> Column:
    return F.array_compact(
        F.transform(array, lambda item, i: F.when(predicate(item, i), i))
    )


def _concat_segments(start: Column, end: Column) -> Column:
    return F.array_join(F.slice("pieces", start + 1, end - start), "")


def _extract_candidate_notices(texts: DataFrame, max_gap: int) -> DataFrame:
    """Return ``content, text`` for each contiguous span that could be a license notice.

    ``marks`` holds the indices of segments with legal keywords. Those within ``max_gap`` of each
    other form a run. A run may contain several notices or unrelated sentences, so each of its
    sliding windows (see ``_windows``) is scored separately.
    """

    def is_run_start(segment_index: Column, i: Column) -> Column:
        gap_text = _concat_segments(F.get("marks", i - 1) + 1, segment_index)
        return (i == 0) | (_non_whitespace_length(gap_text) > max_gap)

    def build_run_spans(first: Column, i: Column) -> Column:
        windows = _windows(first, F.coalesce(F.get("runs", i + 1), F.size("marks")) - 1)
        return F.flatten(F.transform(windows, lambda window: _spans(window, max_gap)))

    sentence_ends = F.transform(
        "pieces",
        lambda segment, i: segment.rlike(_SENTENCE_END_PATTERN)
        | (i == F.size("pieces") - 1),
    )
    steps = {
        "marks": _places(
            "pieces", lambda segment, _: segment.rlike(_LEGAL_KEYWORD_PATTERN)
        ),
        "begins_sentence": F.array_prepend(sentence_ends, True),
        "runs": _places("marks", is_run_start),
        "spans": F.flatten(F.transform("runs", build_run_spans)),
    }
    df = texts.select(
        "content", F.split("text", _SEGMENT_BOUNDARY_PATTERN).alias("pieces")
    )
    for name, step in steps.items():
        # The explode stops Spark from re-evaluating this step for each element of the next one.
        df = df.withColumn(name, F.explode(F.array(step)))
    spans = df.select("content", "pieces", F.inline("spans"))
    return spans.select(
        "content", _concat_segments(F.col("start"), F.col("end")).alias("text")
    )


def _windows(first: Column, last: Column) -> Column:
    """Return sliding windows of 1, 2, 4, ... keyword segments, up to the entire run."""

    def build_windows(power: Column) -> Column:
        size = F.pow(2, power).cast("int")
        stride = F.ceil(size / 4).cast("int")
        return F.transform(
            F.sequence(first, F.greatest(last - size + stride, first), stride),
            lambda start: F.array(start, F.least(start + size - 1, last)),
        )

    powers = F.sequence(F.lit(0), F.ceil(F.log2(last - first + 1)))
    return F.flatten(F.transform(powers, build_windows))


def _spans(window: Column, max_gap: int) -> Column:
    """Return a window's ``start, end`` spans: exact, with adjacent segments, and full sentences."""
    start = F.get("marks", window[0])
    end = F.get("marks", window[1]) + 1
    before = F.greatest(start - 1, F.lit(0))
    after = F.least(end + 1, F.size("pieces"))
    min_start = F.greatest(start - max_gap, F.lit(0))
    n_before, n_after = (
        F.greatest(F.array_position(boundaries, True).cast("int") - 1, F.lit(0))
        for boundaries in (
            F.reverse(F.slice("begins_sentence", min_start + 1, start - min_start + 1)),
            F.slice("begins_sentence", end + 1, max_gap),
        )
    )
    spans = [(a, b) for a in (start, before) for b in (end, after)] + [
        (start - n_before, end + n_after)
    ]
    return F.array_distinct(
        F.array([F.struct(a.alias("start"), b.alias("end")) for a, b in spans])
    )


def _count_terms(texts: DataFrame) -> DataFrame:
    """Return ``notice, term, frequency``: log-scaled unigram and bigram TF per distinct text."""
    distinct = texts.select("notice", "text").dropna().distinct()
    tokenized = distinct.select(
        "notice",
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.array_compact(
        F.zip_with("words", next_words, lambda a, b: F.concat(a, F.lit(" "), b))
    )
    terms = tokenized.select(
        "notice", F.explode(F.concat("words", bigrams)).alias("term")
    )
    return terms.groupBy("notice", "term").agg(
        (1 + F.log(F.count("*"))).alias("frequency")
    )


def _match_templates(
    notices: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each notice's best match at or above ``min_cosine`` as ``notice, license, cosine``.

    IDF is computed over the templates plus the notice being scored, so the similarity does not
    depend on the content or number of other files.
    """
    templates = templates.select("license", "text", text_key().alias("notice")).dropna()
    template_tf = materialize(
        _count_terms(templates).withColumnRenamed("notice", "template"), "wordings"
    )
    n_texts = template_tf.select("template").distinct().count() + 1
    doc_freq = materialize(
        template_tf.groupBy("term").agg(F.count("*").alias("n_templates")), "usage"
    )

    def tfidf(in_notice: bool) -> Column:
        n_with_term = F.coalesce("n_templates", F.lit(0)) + int(in_notice)
        return F.col("frequency") * (1 + F.log((n_texts + 1) / (n_with_term + 1)))

    template_vectors = template_tf.join(doc_freq, "term").select(
        "template", "term", tfidf(True).alias("shared"), tfidf(False).alias("unshared")
    )
    squared_norms = template_vectors.groupBy("template").agg(
        F.sum(F.col("unshared") ** 2).alias("square")
    )
    license_names = templates.select(
        "license", F.col("notice").alias("template")
    ).distinct()
    notice_tf = salted_join(
        materialize(_count_terms(notices), "terms"), doc_freq, "term", "left"
    )
    vectors = materialize(
        notice_tf.select("notice", "term", tfidf(True).alias("weight")), "weights"
    )
    norms = vectors.groupBy("notice").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )

    # Terms shared with the notice have a lower IDF, so adjust the template's norm to match.
    template_norm = F.sqrt(F.col("square") - F.col("discount"))
    similarities = (
        salted_join(vectors, materialize(template_vectors, "templates"), "term")
        .groupBy("notice", "template")
        .agg(
            F.sum(F.col("weight") * F.col("shared")).alias("product"),
            F.sum(F.col("unshared") ** 2 - F.col("shared") ** 2).alias("discount"),
        )
        .join(norms, "notice")
        .join(F.broadcast(license_names.join(squared_norms, "template")), "template")
        .withColumn(
            "cosine", F.round(F.col("product") / F.col("norm") / template_norm, 6)
        )
    )
    best = F.min(F.struct(-F.col("cosine"), "license", "cosine")).alias("best")
    matches = (
        similarities.where(F.col("cosine") >= min_cosine).groupBy("notice").agg(best)
    )
    return materialize(
        matches.select("notice", "best.license", "best.cosine"), "matches"
    )


def _resolve_inherited_licenses(declared: DataFrame) -> DataFrame:
    """Return ``directory, inherited`` from the nearest license file in or above each directory."""
    sort_key = F.struct(-F.coalesce("cosine", F.lit(0)), "license", "path", "cosine")
    licensed_dirs = (
        declared.where("is_license")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.min(sort_key).alias("file"))
    )
    parts = F.array_remove(F.split("directory", "/"), "")
    ancestors = (
        declared.select("directory")
        .dropna()
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(parts))))
        .withColumn("ancestor", _directory(parts, F.col("depth")))
    )
    nearest_file = F.max_by("file", "depth")
    inherited = F.struct(
        nearest_file["license"].alias("license"),
        nearest_file["cosine"].alias("cosine"),
        F.lit("inherited").alias("origin"),
        nearest_file["path"].alias("declared_in"),
    )
    licensed_ancestors = salted_join(
        materialize(ancestors, "ancestors"), licensed_dirs, "ancestor"
    )
    return licensed_ancestors.groupBy("directory").agg(inherited.alias("inherited"))
