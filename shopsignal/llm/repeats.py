"""Find repeated substrings in a corpus using suffix arrays.

The corpus is too large for a single suffix array, so it is partitioned by content (see `anchors`):

1. Count the anchors first, and extract only the segments whose anchor occurs more than once.
2. Deduplicate the segments and partition them by anchor. Each task then has every occurrence of
   its anchors' windows, and scans a suffix array of its segments for maximal repeats.
3. Handle skewed anchors (too many distinct segments, e.g. inside a common line) recursively.
   Their segments are searched as a separate corpus, with longer anchors that distinguish them.

Hashes are used only for partitioning and matches are found by comparing bytes, so no repeat is
missed. Texts are read as UTF-8 bytes, with null treated as empty. A repeat never crosses a text
boundary, but may occur twice in one text and overlap itself. Duplicate rows count as repeats.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_hexdigest

from shopsignal.llm.anchors import Anchoring
from shopsignal.llm.arrays import from_list_array, group_into_lists, concat_ranges
from shopsignal.llm.batches import map_texts, release_memory, slice_batches, text_bytes
from shopsignal.llm.spans import (
    extract_span_bytes,
    merge_spans,
    span,
    complement_spans,
    bind_once,
)
from shopsignal.llm.steps import (
    digest,
    document_key,
    pack_documents,
    materialize_to_storage,
    text_or_empty,
)
from shopsignal.llm.suffix_array import SuffixArray

MIN_BYTES = 200
INITIAL_GRAM_BYTES = 32
TASK_SEGMENTS = 2048

# An extractor takes a suffix array and its bytes, and returns match starts, ends and repeat IDs.
Matches = tuple[np.ndarray, np.ndarray, pa.Array]
MatchExtractor = Callable[[SuffixArray, np.ndarray], Matches]


def find_repeat_groups(
    docs: DataFrame, min_bytes: int = MIN_BYTES, task_segments: int = TASK_SEGMENTS
) -> DataFrame:
    """Return maximal repeat occurrences as `repeat_id`, `doc_id` and byte offsets `start`, `end`.

    Rows that share a `repeat_id` list all occurrences of one string. A passage of any length
    forms a single group, unless part of it also occurs elsewhere. That part then forms its own
    group, and the text on each side may form another. A long periodic region has quadratically
    many occurrences; only those that fit within one segment are listed.
    """
    matches = materialize_to_storage(
        _find_matches(docs, min_bytes, task_segments, _extract_occurrences).distinct()
    )
    doc_keys = docs.select("doc_id", document_key().alias("key"))
    return doc_keys.join(_merge_across_segments(matches), "key").select(
        "repeat_id", "doc_id", "start", "end"
    )


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, task_segments: int = TASK_SEGMENTS
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes`, repeated `spans` and remaining bytes (`kept`).

    Spans are the maximal byte ranges covered by substrings of length `min_bytes` that also occur
    at another position. All occurrences are covered, including the first. Texts shorter than
    `min_bytes` have no spans. `task_segments` limits memory per task without affecting the result.
    """
    text = text_or_empty("doc.text")
    n_bytes = octet_length(text)
    return _with_spans(docs.select("doc_id", "text"), min_bytes, task_segments).select(
        "doc.doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        merge_spans(col("spans"), n_bytes).alias("spans"),
        extract_span_bytes(text, complement_spans(col("spans"), n_bytes)).alias("kept"),
    )


def remove_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return all documents with repeated spans removed from `text`. Null texts stay null.

    Partially covered characters are removed entirely, so that the text remains valid UTF-8.
    """
    text = col("doc.text")
    retained_spans = _align_to_char_boundaries(
        text, complement_spans(col("spans"), octet_length(text))
    )
    deduped_text = when(isnull("spans"), text).otherwise(
        extract_span_bytes(text, retained_spans).cast("string")
    )
    doc = col("doc").withField("text", deduped_text).alias("doc")
    return _with_spans(docs, min_bytes, TASK_SEGMENTS).select(doc).select("doc.*")


def _with_spans(docs: DataFrame, min_bytes: int, task_segments: int) -> DataFrame:
    matches = _find_matches(docs, min_bytes, task_segments, _extract_covered_spans)
    spans = collect_set(span(col("start"), col("end"))).alias("spans")
    return pack_documents(docs).join(
        materialize_to_storage(matches.groupBy("key").agg(spans)), "key", "left"
    )


def _merge_across_segments(matches: DataFrame) -> DataFrame:
    """Merge the fragments of long repeats that were split across segments.

    Fragments of one repeat overlap and share a layout: they occur in the same texts at the same
    relative offsets. All fragments of a layout begin in one text, which bounds the size of each
    window partition.
    """
    first_matches = matches.groupBy("repeat_id").agg(
        F.min(struct("key", "start"))["start"].alias("first"),
        F.max(col("end") - col("start")).alias("length"),
    )
    relative_offset = col("start") - col("first")
    layout_hash = array(
        [bit_xor(xxhash64(lit(seed), "key", relative_offset)) for seed in range(2)]
    )
    fragments = matches.join(
        materialize_to_storage(first_matches), "repeat_id"
    ).groupBy(first_matches.columns)
    fragments = fragments.agg(layout_hash.alias("layout")).withColumn(
        "last", col("first") + col("length")
    )

    layout_window = Window.partitionBy("layout").orderBy("first", "repeat_id")
    prev_max_end = F.max("last").over(
        layout_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_repeats = (
        fragments.withColumn("gap", col("first") > prev_max_end)
        .withColumn("run", count_if("gap").over(layout_window))
        .groupBy("layout", "run")
        .agg(
            F.min(struct("first", "repeat_id"))["repeat_id"].alias("repeat_id"),
            (F.max("last") - F.min("first")).alias("length"),
        )
    )
    joined = matches.join(materialize_to_storage(merged_repeats), "repeat_id")
    return materialize_to_storage(
        joined.withColumn("end", col("start") + col("length")).drop("length")
    )


def _find_matches(
    docs: DataFrame, min_bytes: int, task_segments: int, extractor: MatchExtractor
) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    data = text_or_empty().cast("binary")
    texts = docs.select(document_key(), data, lit(False)).toDF("key", "data", "copied")
    anchoring = Anchoring(min_bytes, min(INITIAL_GRAM_BYTES, (min_bytes + 1) // 2))
    return _search_texts(texts, anchoring, task_segments, extractor)


def _search_texts(
    texts: DataFrame,
    anchoring: Anchoring,
    task_segments: int,
    extractor: MatchExtractor,
) -> DataFrame:
    """Find matches in rows of `key`, `data` and `copied` (true if the row had duplicates)."""
    shared_segments = _find_shared_segments(texts, anchoring)
    unique_segments = materialize_to_storage(
        shared_segments.groupBy("anchor", col("segment").alias("key"), "data").agg(
            ((count("*") > 1) | bool_or("copied")).alias("copied")
        )
    )
    skewed_anchors = materialize_to_storage(
        unique_segments.groupBy("anchor").count().where(col("count") > task_segments)
    )
    if anchoring.gram == anchoring.window or skewed_anchors.isEmpty():
        matches = _scan_segments(
            unique_segments, anchoring.window, task_segments, extractor
        )
    else:
        flagged = materialize_to_storage(
            unique_segments.join(skewed_anchors, "anchor", "left")
        )
        non_skewed = flagged.where(isnull("count"))
        skewed = flagged.where(isnotnull("count"))
        matches = _scan_segments(
            non_skewed, anchoring.window, task_segments, extractor
        ).union(
            _search_texts(
                skewed.select(texts.columns),
                anchoring.finer(),
                task_segments,
                extractor,
            )
        )
    segment_matches = materialize_to_storage(matches).withColumnRenamed(
        "key", "segment"
    )
    text_offsets = [
        (col("offset") + col(name)).alias(name) for name in ("start", "end")
    ]
    return shared_segments.join(segment_matches, "segment").select(
        "key", *text_offsets, "repeat_id"
    )


def _find_shared_segments(texts: DataFrame, anchoring: Anchoring) -> DataFrame:
    """Return segments whose anchor repeats, with the source text's `key` and their `offset`."""
    # Hash the key to a compact join key. A collision only extracts a few unnecessary segments.
    texts = texts.withColumn("owner", xxhash64("key"))
    anchor_lists = map_texts(
        "data", partial(_compute_anchors, anchoring), "anchors: array<long>"
    )
    anchors = materialize_to_storage(
        texts.select("owner", "copied", anchor_lists["anchors"].alias("anchors"))
    )
    anchors = anchors.select("owner", "copied", explode("anchors").alias("anchor"))
    counts = anchors.groupBy("anchor").agg(
        (count("*") + count_if("copied")).alias("count")
    )
    shared_anchors = materialize_to_storage(
        counts.where(col("count") > 1).select("anchor")
    )
    anchors_by_text = anchors.join(shared_anchors, "anchor", "semi").groupBy("owner")
    anchors_by_text = materialize_to_storage(
        anchors_by_text.agg(collect_set("anchor").alias("wanted"))
    )
    schema = "key binary, copied boolean, offset long, anchor long, data binary"
    segments = texts.join(anchors_by_text, "owner").mapInArrow(
        partial(_extract_segments, anchoring), schema
    )
    return materialize_to_storage(segments.withColumn("segment", digest("data")))


def _compute_anchors(anchoring: Anchoring, texts: pa.Array) -> dict:
    segments = anchoring.segments(*text_bytes(texts))
    counts = 1 + segments.periodic
    text_idx = np.repeat(segments.text, counts)
    anchors = np.repeat(segments.anchor, counts)
    return {"anchors": group_into_lists(text_idx, anchors, len(texts))}


def _extract_segments(
    anchoring: Anchoring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "data"):
        data, bounds = text_bytes(batch["data"])
        segments = anchoring.segments(data, bounds)
        is_shared = pd.Index(segments.anchor).isin(from_list_array(batch["wanted"])[0])
        text_idx, starts, ends, anchors, _ = (column[is_shared] for column in segments)
        segment_bytes = map(
            data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_idx),
                "copied": batch["copied"].take(text_idx),
                "offset": starts - bounds[text_idx],
                "anchor": anchors,
                "data": pa.array(segment_bytes, pa.binary()),
            }
        )


def _scan_segments(
    segments: DataFrame, min_bytes: int, task_segments: int, extractor: MatchExtractor
) -> DataFrame:
    """Hash-partition segments by anchor and extract matches from each group's suffix array."""

    def scan_group(group: pa.Table) -> pa.Table:
        data, bounds = text_bytes(group["data"].combine_chunks())
        suffixes = SuffixArray.of(data, bounds, group["copied"].to_numpy(), min_bytes)
        starts, ends, repeat_ids = extractor(suffixes, data)
        release_memory()
        segment_idx = np.searchsorted(bounds, starts, "right") - 1
        offsets = {
            "start": starts - bounds[segment_idx],
            "end": ends - bounds[segment_idx],
        }
        return pa.table(
            {"key": group["key"].take(segment_idx), **offsets, "repeat_id": repeat_ids}
        )

    num_groups = segments.count() // task_segments + 1
    return (
        segments.withColumn("group", pmod(xxhash64("anchor"), lit(num_groups)))
        .groupBy("group")
        .applyInArrow(scan_group, "key binary, start long, end long, repeat_id string")
    )


def _extract_covered_spans(suffixes: SuffixArray, _data: np.ndarray) -> Matches:
    starts, ends = suffixes.covered()
    return starts, ends, pa.nulls(len(starts), pa.string())


def _extract_occurrences(suffixes: SuffixArray, data: np.ndarray) -> Matches:
    lengths, first_ranks, end_ranks = (
        np.array(list(suffixes.maximal_repeats()), np.int64).reshape(-1, 3).T
    )
    repeat_ids = [
        xxh3_128_hexdigest(data[start : start + n])
        for start, n in zip(suffixes.starts[first_ranks], lengths)
    ]
    repeat_idx = np.repeat(np.arange(len(repeat_ids)), end_ranks - first_ranks)
    starts = suffixes.starts[concat_ranges(first_ranks, end_ranks - first_ranks)]
    return (
        starts,
        starts + lengths[repeat_idx],
        pa.array(repeat_ids, pa.string()).take(repeat_idx),
    )


def _align_to_char_boundaries(text: Column, spans: Column) -> Column:
    """Shrink byte spans so that they contain only complete UTF-8 characters."""

    def align_spans(data: Column) -> Column:
        def is_char_boundary(offset: Column) -> Column:
            return ~data.substr(offset + 1, lit(1)).between(b"\x80", b"\xbf")

        def find_boundary(offset: Column, step: int) -> Column:
            return F.filter(sequence(offset, offset + 3 * step), is_char_boundary)[0]

        return transform(
            spans, lambda s: span(find_boundary(s.start, 1), find_boundary(s.end, -1))
        )

    return bind_once(text.cast("binary"), align_spans)
