"""Detect and remove benchmark contamination in training data, using only built-in Spark functions.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A window is a
word n-gram of a benchmark item, or the whole item if it is shorter. Window hashes are broadcast so
that documents are scanned without a shuffle. Only candidate hits are shuffled, to be verified
against the window text.

A benchmark has `item_id` and `text`. Null text is treated as empty in both inputs, and an item with
no words has no windows. Items with a null id still match but are omitted from `item_ids`.
Duplicate items count once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from shopsignal.llm.spans import (
    merge_spans,
    span,
    total_length,
    complement_spans,
    bind_once,
)
from shopsignal.llm.steps import (
    document_key,
    pack_documents,
    materialize_to_storage,
    text_or_empty,
)

WINDOW_WORDS = 13
# A document is contaminated if at least 1 / WORDS_PER_HIT of its words match.
WORDS_PER_HIT = 20
# Maximum hashes per broadcast (about 100 MB). Larger benchmarks require multiple scans.
BROADCAST_HASHES = 2_000_000

# All non-alphanumeric ASCII characters. They are listed individually because Java's regex engine
# uses a lookup table for single characters but checks ranges sequentially.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_hashes: int = BROADCAST_HASHES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` per document.

    `n_hit` counts the words covered by any matching window, and `spans` are the maximal runs of
    those words. `item_ids` lists the matching items in sorted order. Duplicate input rows produce
    duplicate output rows.
    """
    return _find_verified_hits(
        docs, benchmark, window_words, broadcast_hashes, list_all=True
    ).select(
        "doc_id",
        col("n_words").cast("long"),
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Filter out contaminated documents and return the rest unchanged."""
    verified_hits = _find_verified_hits(docs, benchmark, window_words, BROADCAST_HASHES)
    return (
        pack_documents(docs)
        .join(verified_hits.filter("contaminated"), "key", "anti")
        .select("doc.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from `text`, keeping all documents."""
    text = col("doc.text")

    def slice_unmatched(words: Column) -> Column:
        gaps = complement_spans(col("spans"), size(words))
        return transform(
            gaps, lambda gap: F.slice(words, gap.start + 1, gap.end - gap.start)
        )

    leading_separators = regexp_extract(text, f"^[{SEPARATORS}]*", 0)
    words = regexp_extract_all(text, lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0)
    cleaned = concat(
        leading_separators, array_join(flatten(bind_once(words, slice_unmatched)), "")
    )
    doc = col("doc").withField("text", when(isnull("spans"), text).otherwise(cleaned))
    verified_hits = _find_verified_hits(docs, benchmark, window_words, BROADCAST_HASHES)
    return (
        pack_documents(docs)
        .join(verified_hits, "key", "left")
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def _find_verified_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    broadcast_hashes: int,
    list_all: bool = False,
) -> DataFrame:
    """Return one row per document `key` that has verified hits.

    With `list_all`, return a row for every document instead, including `doc_id` and `n_words`.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    windows = materialize_to_storage(_build_benchmark_windows(benchmark, window_words))
    num_buckets = windows.count() // broadcast_hashes + 1
    buckets = [
        windows.filter(pmod("hash", lit(num_buckets)) == i) for i in range(num_buckets)
    ]
    first_scan = materialize_to_storage(
        _find_candidate_hits(docs, buckets[0], list_all)
    )
    candidate_hits = reduce(
        DataFrame.union,
        [
            materialize_to_storage(_find_candidate_hits(docs, bucket))
            for bucket in buckets[1:]
        ],
        first_scan,
    )
    hit_span = span(col("start"), col("start") + col("length"))
    verified_hits = materialize_to_storage(
        candidate_hits.join(windows, "window")
        .groupBy("key", "n_words")
        .agg(
            collect_set(hit_span).alias("hits"),
            collect_set("item_id").alias("item_ids"),
        )
        .withColumn("spans", merge_spans(col("hits"), col("n_words")))
        .withColumn("n_hit", total_length(col("spans")))
        .withColumn("contaminated", WORDS_PER_HIT * col("n_hit") >= col("n_words"))
        .select(
            "key",
            "n_hit",
            "spans",
            sort_array("item_ids").alias("item_ids"),
            "contaminated",
        )
    )
    if not list_all:
        return verified_hits
    all_docs = first_scan.filter(isnull("window")).select("doc_id", "key", "n_words")
    return all_docs.join(verified_hits, "key", "left")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows with `length`, `hash` and first-word hash `opening`."""
    n_words = size("words")
    items = benchmark.select("item_id", _split_words().alias("words")).filter(
        n_words > 0
    )
    items = items.withColumns(
        {"codes": _hash_words(), "length": least(n_words, lit(window_words))}
    )
    window_starts = items.withColumn(
        "start", explode(sequence(lit(0), n_words - col("length")))
    )
    return window_starts.select(
        "item_id",
        "length",
        _window("codes")[0].alias("opening"),
        xxhash64(_window("codes")).alias("hash"),
        _window_text().alias("window"),
    ).distinct()


def _find_candidate_hits(
    docs: DataFrame, windows: DataFrame, list_all: bool = False
) -> DataFrame:
    """Find document n-grams whose hash is in `windows`, which must be small enough to broadcast.

    Each position is hashed only for the lengths of windows that start with its word. With
    `list_all`, every document also emits a sentinel row after its last word, with a null `window`.
    """
    first_words = broadcast(windows.select("opening", "length").distinct())
    hashes = broadcast(windows.select("hash").distinct())
    keep_sentinel = isnull("code") & lit(list_all)
    return (
        docs.select(
            "doc_id", document_key().alias("key"), _split_words().alias("words")
        )
        .withColumn("codes", _hash_words())
        .select(
            "*", posexplode_outer(array_append("codes", None)).alias("start", "code")
        )
        .join(first_words, col("code") == col("opening"), "left")
        .filter(isnotnull("opening") | keep_sentinel)
        .join(hashes, xxhash64(_window("codes")) == col("hash"), "left")
        .filter(isnotnull("hash") | keep_sentinel)
        .select(
            "doc_id",
            "key",
            size("words").alias("n_words"),
            "start",
            _window_text().alias("window"),
        )
    )


def _split_words() -> Column:
    """Split `text` into words, preserving case."""
    return array_remove(split(text_or_empty(), f"[{SEPARATORS}]+"), "")


def _hash_words() -> Column:
    """Hash each lowercased word once, for reuse by all windows that contain it."""
    return transform("words", lambda word: xxhash64(_ascii_lower(word)))


def _ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. `lower` is much cheaper, but would also change non-ASCII letters."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    )


def _window(column: str) -> Column:
    return F.slice(column, col("start") + 1, col("length"))


def _window_text() -> Column:
    return _ascii_lower(array_join(_window("words"), " "))
