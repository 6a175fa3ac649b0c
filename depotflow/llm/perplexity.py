"""Perplexity-based quality filter with per-language thresholds, trained on trusted text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.corpus import row_key, materialize
from depotflow.llm.kneser_ney import fit_kneser_ney, score_perplexity
from depotflow.operators.skew import salted_join

_MAX_BROADCAST_IDS = 1_000_000
_BINS_PER_BIT = 256
# Short texts have noisy scores, so n bytes of text get _NOISE_BITS / sqrt(n) extra bits per byte.
_NOISE_BITS = 8.0


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 5,
    quantile: float = 0.5,
    tolerance: float = 1.5,
) -> DataFrame:
    """Classify ``doc_id, text, lang`` rows with a model fitted on all documents in ``trusted_ids``.

    Returns ``doc_id, lang, row_key, trusted, n_bytes, perplexity, max_perplexity, kept``, one row
    per input row. ``max_perplexity`` is ``tolerance`` times the language's perplexity ``quantile``,
    with an extra margin for short texts. The quantile is computed over the language's distinct
    texts, so duplicates do not affect it. Training texts are excluded unless there are no others.

    A text exactly at its threshold is kept. A null or empty text has no perplexity and is not kept.
    A null ``lang`` is treated as a separate language, and a null id is never trusted. Without
    trusted text, all texts are equally likely and are kept. Other columns are ignored.
    """
    flagged = _with_trusted_flag(docs.select("doc_id", "lang", "text"), trusted_ids)
    model = fit_kneser_ney(flagged.where("trusted"), order)
    scores = materialize(
        score_perplexity(flagged.withColumn("row_key", row_key()), model),
        "perplexities",
    )
    scores = scores.withColumn("language", F.to_json(F.struct("lang")))
    joined = salted_join(
        scores, materialize(_quantiles(scores, quantile), "limits"), "language", "left"
    )
    noise_margin = F.try_divide(F.lit(_NOISE_BITS), F.sqrt("n_bytes"))
    threshold = tolerance * F.pow(2.0, F.col("usual_bits") + noise_margin)
    return joined.select(
        "doc_id",
        "lang",
        "row_key",
        "trusted",
        "n_bytes",
        "perplexity",
        threshold.alias("max_perplexity"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("kept"),
    )


def _with_trusted_flag(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    ids = materialize(trusted_ids.select("doc_id").distinct(), "trusted-ids")
    flags = ids.withColumn("trusted", F.lit(True))
    if ids.count() <= _MAX_BROADCAST_IDS:
        flagged = docs.join(F.broadcast(flags), "doc_id", "left")
    else:
        flagged = salted_join(docs, flags, "doc_id", "left")
    return flagged.fillna({"trusted": False})


def _quantiles(scores: DataFrame, quantile: float) -> DataFrame:
    """Return each language's bits-per-byte quantile as ``language, usual_bits``.

    Uses a histogram to avoid skew from languages with many documents.
    """
    distinct_scores = (
        scores.where(F.col("perplexity").isNotNull())
        .groupBy("language", "n_bytes", "perplexity")
        .agg(F.max("trusted").alias("seen"))
    )
    bin_no = F.ceil(F.log2("perplexity") * _BINS_PER_BIT).alias("bin_no")
    window = Window.partitionBy("language", "seen")
    reaches_quantile = F.sum("count").over(
        window.orderBy("bin_no")
    ) >= quantile * F.sum("count").over(window)
    bins = (
        distinct_scores.groupBy("language", "seen", bin_no)
        .count()
        .withColumn("reached", reaches_quantile)
    )
    bits = F.min(F.struct("seen", "bin_no"))["bin_no"] / _BINS_PER_BIT
    return bins.where("reached").groupBy("language").agg(bits.alias("usual_bits"))
