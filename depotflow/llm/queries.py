"""Queries that run each corpus operator on the full ``documents`` table with default parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.corpus import row_key, materialize
from depotflow.llm.decontamination import find_leaks
from depotflow.llm.jaccard import jaccard_groups
from depotflow.llm.language import fit_languages, identify_languages
from depotflow.llm.packing import chunk_documents, pack_pieces
from depotflow.llm.perplexity import classify_quality
from depotflow.llm.repetition import apply_repetition_rules
from depotflow.llm.secrets import NOVEL_KIND, PATTERN_KINDS, find_secrets
from depotflow.llm.substring_dedup import remove_repeated_substrings
from depotflow.llm.tokens import vocabulary_path
from depotflow.operators.skew import salted_join
from depotflow.sources.inputs import table_path

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.schema(CORPUS_TABLES[name]).parquet(table_path(data_dir, name))


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label rows of documents marked as high quality and not marked as toxic."""
    return read_corpus(spark, data_dir, "labels").where(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus(spark, data_dir).withColumn("held_out", held_out)
    predictions = identify_languages(docs, fit_languages(docs.where("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    results = apply_repetition_rules(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return results.select(*leading_cols, *results.drop("text", *leading_cols).columns)


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and filter result, using a model fitted on trusted text."""
    results = classify_quality(
        read_corpus(spark, data_dir), trusted_ids(spark, data_dir)
    )
    return results.drop("row_key")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of pattern matches, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *map(count_findings, PATTERN_KINDS),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_findings(NOVEL_KIND),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and the number of documents it is linked to."""
    return jaccard_groups(read_corpus(spark, data_dir)).drop("row_key")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item ids and maximum overlap."""
    docs = read_corpus(spark, data_dir)
    leaks = find_leaks(docs, read_corpus(spark, data_dir, "benchmark"))
    leaks = leaks.groupBy("row_key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    doc_keys = docs.select("doc_id", row_key().alias("row_key"))
    return salted_join(doc_keys, materialize(leaks, "leaks"), "row_key", "left").select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of content duplicated from earlier documents; hash the rest."""
    return remove_repeated_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    docs = read_corpus(spark, data_dir)
    chunks = chunk_documents(docs, vocabulary_path(VOCABULARY), END_OF_DOCUMENT)
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), docs.count()
    )
