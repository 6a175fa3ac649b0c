"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. The input directory provides the ``labels``
table, which identifies trusted documents, and the ``benchmark`` table used for decontamination.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.corpus import row_key, materialize, drop_rejected_rows
from depotflow.llm.decontamination import find_leaks
from depotflow.llm.jaccard import jaccard_groups
from depotflow.llm.packing import chunk_documents, pack_pieces
from depotflow.llm.perplexity import classify_quality
from depotflow.llm.queries import END_OF_DOCUMENT, VOCABULARY, read_corpus, trusted_ids
from depotflow.llm.secrets import mask_secrets
from depotflow.llm.tokens import vocabulary_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the perplexity classifier, including null and empty texts."""
    rejected_df = classify_quality(docs, trusted_ids(spark, sf_dir)).where("NOT kept")
    return drop_rejected_rows(docs.select(DOCUMENT_COLUMNS), rejected_df)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each group of near duplicates, keeping the row with the lowest id.

    Ties between rows with the same id and text are broken by the remaining columns. Null ids rank
    last.
    """
    groups_df = jaccard_groups(docs, count_links=False)
    canonical_keys_df = (
        groups_df.where("doc_id <=> component_id").select("row_key").distinct()
    )
    deduped_df = docs.groupBy(row_key().alias("row_key")).agg(
        F.min(F.struct(DOCUMENT_COLUMNS)).alias("row")
    )
    return deduped_df.join(canonical_keys_df, "row_key", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks_df = find_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))
    return drop_rejected_rows(docs.select(DOCUMENT_COLUMNS), leaks_df)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for the affected documents. No rows are dropped."""
    masked_df = mask_secrets(docs.select(DOCUMENT_COLUMNS))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk a position in a 1,024-token sequence."""
    chunks_df = chunk_documents(docs, vocabulary_path(VOCABULARY), END_OF_DOCUMENT)
    return pack_pieces(chunks_df.withColumn("ids_crc32", F.crc32("ids")), docs.count())


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", mask_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
