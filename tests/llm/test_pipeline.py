"""Tests for the five-stage pipeline that turns documents into token sequences."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from depotflow.llm.queries import CORPUS_TABLES, VOCABULARY, read_corpus
from depotflow.llm.tokens import vocabulary_path
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_documents,
    generate_text,
)


def write_corpus(output_dir, **tables) -> str:
    for name, ddl in CORPUS_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def test_each_stage_removes_only_its_target_cases(spark, tmp_path):
    clean_docs = {n: generate_text(n, 300) for n in range(100, 140)}
    benchmark_text = generate_text(500, 30)
    # The password is fake test data.
    dirty_docs = {
        200: "CLICK!! HERE!! " * 90,
        201: clean_docs[120],
        202: apply_random_edits(clean_docs[121], 0, 2),
        203: f"{generate_text(203, 200)} {benchmark_text} {generate_text(303, 100)}",
        204: f"{generate_text(204, 300)} password=kalomiren",
    }
    rows = [
        *(clean_docs | dirty_docs).items(),
        (100, clean_docs[100]),
        *edge_case_documents(),
    ]
    rows = [
        (doc_id, text, "aa", None, text and len(text) or None) for doc_id, text in rows
    ]
    corpus_dir = write_corpus(
        tmp_path,
        labels=[(n, 1, 0) for n in range(100, 115)],
        benchmark=[(1, benchmark_text)],
    )

    df, ids_by_stage = (
        documents(spark, rows, "lang string, source string, n_chars long"),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        assert not ids_by_stage or df.schema == read_corpus(spark, corpus_dir).schema
        stage(spark, df, corpus_dir).write.parquet(str(tmp_path / name))
        df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(
            sorted(
                row.doc_id for row in df.where("doc_id BETWEEN 100 AND 999").collect()
            )
        )
    assert ids_by_stage[0] == [100, *clean_docs, 201, 202, 203, 204]
    assert ids_by_stage[1:4] == [
        [*clean_docs, 203, 204],
        [*clean_docs, 204],
        [*clean_docs, 204],
    ]
    assert set(ids_by_stage[4]) == {*clean_docs, 204}
    token_bytes = b"".join(
        row.ids for row in df.where("doc_id = 204").orderBy("piece").collect()
    )
    text = Tokenizer.from_file(vocabulary_path(VOCABULARY)).decode(
        np.frombuffer(token_bytes, "<u4")[:-1].tolist()
    )
    assert text == f"{generate_text(204, 300)} [SECRET]"


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
