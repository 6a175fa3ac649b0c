"""Exact byte-level substring deduplication: remove passages that occur in an earlier document.

``prefix_doubling`` finds the spans to remove. Ranking every suffix would shuffle about twenty times
the corpus size per pass, so suffixes that are guaranteed to be unique are filtered out first. Each
window of the threshold length has an anchor (a minimizer): the minimum hash of its substrings of
about half that length. Adjacent windows usually share an anchor, so there are few anchors to sort,
and a window can only occur in another text if its anchor does.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.arrays import (
    Utf8Buffer,
    window_min_hashes,
    factorize_values,
    ranges,
    run_start_mask,
    text_slices,
)
from depotflow.llm.bundles import map_and_shuffle
from depotflow.llm.corpus import (
    deduplicate_texts,
    materialize,
    materialize_temporarily,
    text_key,
)
from depotflow.llm.prefix_doubling import find_repeated_spans
from depotflow.operators.skew import salted_join

_WORD_BYTES = 8
# Longer anchors match by chance less often, but shorter ones are shared by more windows.
_ANCHOR_FRACTION = 9 / 16
_HOT_ANCHOR_THRESHOLD = 64
_ANCHOR_CLASSES = 1 << 18
_ANCHOR_CHUNK_BYTES = 1 << 16
# Content-defined chunking with a size cap: split at one in N anchors so duplicates split alike.
_ANCHORS_PER_REGION = 128
_MAX_REGION_BYTES = 1 << 16
_RUNS_SCHEMA = "text_no long, span long, leader long, is_cut boolean"
_REGIONS_SCHEMA = "leader long, text_no long, start int, end int"


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Deduplicate substrings in ``doc_id, text`` rows, returning ``doc_id, n_bytes, removed, kept``.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs
    in the original text of a document with a smaller id. For each input row, ``removed`` lists the
    ``start, end`` of the maximal removed spans. ``kept`` holds the remaining bytes, which may be
    split mid-character.

    Null text is treated as empty. Rows with the same id, such as duplicate rows, are not compared
    with each other. Rows with a null id are not compared with any row. Other columns are ignored.
    """
    if min_bytes < 2 * _WORD_BYTES:
        raise ValueError(
            f"Strings of fewer than {2 * _WORD_BYTES} bytes repeat by chance"
        )
    is_eligible = F.col("doc_id").isNotNull() & (F.octet_length("text") >= min_bytes)
    with materialize_temporarily(
        deduplicate_texts(docs.where(is_eligible)), "texts"
    ) as texts:
        text_keys = materialize(texts.drop("text"), "text-keys")
        regions = _find_candidate_regions(texts, min_bytes)
    spans = find_repeated_spans(
        regions.orderBy("leader", "text_no", "start"), min_bytes
    )
    spans = spans.groupBy("text_no").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    affected_texts = text_keys.join(spans, "text_no", "left").where(
        "n_rows > 1 OR spans IS NOT NULL"
    )
    affected_texts = materialize(
        affected_texts.select("text_key", F.col("doc_id").alias("first_id"), "spans"),
        "spans",
    )

    text_bytes = F.coalesce("text", F.lit("")).cast("binary").alias("bytes")
    keyed_docs = docs.select("doc_id", text_bytes, text_key().alias("text_key"))
    n_bytes = F.length("bytes").cast("long")
    full_span = F.array(
        F.struct(F.lit(0).cast("long").alias("start"), n_bytes.alias("end"))
    )
    spans = F.when(F.col("doc_id") > F.col("first_id"), full_span).otherwise(
        F.sort_array("spans")
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "removed array<struct<start: long, end: long>>, kept binary"
    )
    return salted_join(keyed_docs, affected_texts, "text_key", "left").select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        F.inline(F.array(remove_spans_udf("bytes", spans))),
    )


def _find_candidate_regions(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the regions whose windows share an anchor with another text.

    Regions containing the same passage usually share a ``leader``: the first text containing it.
    """
    emit_anchors = partial(_emit_salted_anchors, min_bytes=min_bytes)
    # Anchor collisions only add false positives, which prefix doubling then discards.
    runs = map_and_shuffle(
        texts.select("text_no", "text"),
        emit_anchors,
        ["anchor"],
        "text_no",
        "span",
        int_keys=True,
    )
    shared_runs = (
        runs.drop("shard")
        .sortWithinPartitions("anchor")
        .mapInArrow(_filter_shared_runs, _RUNS_SCHEMA)
    )
    runs_by_text = shared_runs.repartition("text_no").sortWithinPartitions("text_no")
    with materialize_temporarily(
        runs_by_text.mapInArrow(_merge_runs, _REGIONS_SCHEMA), "bounds"
    ) as bounds:
        region_size = F.col("end") - F.col("start") + min_bytes - 1
        binary_texts = texts.select("text_no", "doc_id", F.col("text").cast("binary"))
        regions = bounds.join(binary_texts, "text_no").select(
            "leader",
            "text_no",
            "doc_id",
            F.col("start").cast("long"),
            F.substring("text", F.col("start") + 1, region_size).alias("bytes"),
        )
        return materialize(regions, "regions")


def _emit_salted_anchors(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's anchor runs, salting hot anchors to avoid skew.

    Salted runs qualify as candidates by frequency alone. One extra row is emitted with the unsalted
    anchor so that runs from other batches can still match it.
    """
    for batch in batches:
        chunks = text_slices(batch["text"], _ANCHOR_CHUNK_BYTES)
        runs = pa.concat_batches(
            [_extract_anchor_runs(batch[chunk], min_bytes) for chunk in chunks]
        )
        anchors = runs["anchor"].to_numpy().copy()
        buckets = anchors & _ANCHOR_CLASSES - 1
        candidate_idx = np.flatnonzero(
            (np.bincount(buckets) >= _HOT_ANCHOR_THRESHOLD)[buckets]
        )
        codes, is_first = factorize_values(anchors[candidate_idx])
        is_hot = (np.bincount(codes) >= _HOT_ANCHOR_THRESHOLD)[codes]
        yield runs.take(candidate_idx[is_hot & is_first])
        anchors[candidate_idx[is_hot]] += runs["text_no"][0].as_py() + 1
        yield runs.set_column(0, "anchor", anchors)


def _extract_anchor_runs(chunk: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return one row per run of consecutive windows with the same anchor.

    ``span`` is ``start << 32 | count``. Counts have low cardinality, so they compress better than
    end offsets.
    """
    texts = Utf8Buffer(chunk["text"])
    min_hashes = window_min_hashes(
        texts.data, min_bytes, int(min_bytes * _ANCHOR_FRACTION)
    )
    is_run_start = run_start_mask(min_hashes)
    is_run_start[texts.offsets[:-1]] = is_run_start[::_MAX_REGION_BYTES] = True
    starts = np.flatnonzero(is_run_start)
    run_counts = np.diff(np.searchsorted(starts, texts.offsets))
    text_starts = texts.offsets[:-1].repeat(run_counts)
    text_ends = texts.offsets[1:].repeat(run_counts)
    ends = np.minimum(np.append(starts[1:], len(min_hashes)), text_ends - min_bytes + 1)
    runs = {
        "anchor": min_hashes[starts],
        "text_no": chunk["text_no"].to_numpy().repeat(run_counts),
        "span": (starts - text_starts) << 32 | (ends - starts),
    }
    return pa.record_batch(runs).filter(starts < ends)


def _filter_shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep sorted runs whose anchor is hot, occurs in multiple texts or is at a batch boundary."""
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        text_nos = batch["text_no"].to_numpy()
        group_starts = np.flatnonzero(run_start_mask(anchors))
        counts = np.diff(group_starts, append=len(batch))
        leaders = np.minimum.reduceat(text_nos, group_starts)
        is_shared = (leaders != np.maximum.reduceat(text_nos, group_starts)) | (
            counts >= _HOT_ANCHOR_THRESHOLD
        )
        is_shared[[0, -1]] = True
        runs = batch.take(ranges(group_starts[is_shared], counts[is_shared]))
        yield pa.record_batch(
            {
                "text_no": runs["text_no"],
                "span": runs["span"],
                "leader": leaders[is_shared].repeat(counts[is_shared]),
                "is_cut": runs["anchor"].to_numpy() % _ANCHORS_PER_REGION == 0,
            }
        )


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        order = np.lexsort([batch["span"].to_numpy(), batch["text_no"].to_numpy()])
        text_nos, spans, leaders, is_cut = (
            np.asarray(column)[order] for column in batch.columns
        )
        starts = (spans >> 32).astype(np.int32)
        ends = starts + spans.astype(np.int32)
        is_group_start = run_start_mask(text_nos, starts // _MAX_REGION_BYTES)
        is_group_start[1:] |= (starts[1:] != ends[:-1]) | is_cut[1:]
        group_starts = np.flatnonzero(is_group_start)
        regions = {
            "leader": np.minimum.reduceat(leaders, group_starts),
            "text_no": text_nos[group_starts],
            "start": starts[group_starts],
            "end": np.maximum.reduceat(ends, group_starts),
        }
        yield pa.record_batch(regions)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent sorted spans; return them and the remaining bytes."""
    removed, kept = [], []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        bounds = [0]
        for span in text_spans or []:
            if len(bounds) > 1 and span["start"] <= bounds[-1]:
                bounds[-1] = max(bounds[-1], span["end"])
            else:
                bounds += [span["start"], span["end"]]
        removed.append(list(zip(bounds[1::2], bounds[2::2])))
        kept.append(
            b"".join(
                text[start:end]
                for start, end in zip(bounds[::2], [*bounds[1::2], None])
            )
        )
    columns = [pa.array(removed, spans.type), pa.array(kept, texts.type)]
    return pa.StructArray.from_arrays(columns, ["removed", "kept"])
