"""Byte-pair encoding (BPE) and decoding of a corpus, using a lexicon of its frequent words.

Spark counts words across all documents. The most frequent are encoded once and compiled into a
transducer, which every worker memory-maps. Other words fall back to exact BPE merges, so lexicon
size affects only speed, never the token ids. Texts are not shuffled.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length

from shopsignal.llm.arrays import to_list_array, from_list_array
from shopsignal.llm.batches import broadcast_model, map_texts, slice_batches
from shopsignal.llm.bpe_model import SHORT_WORD, BpeModel
from shopsignal.llm.steps import materialize_to_storage, text_or_empty
from shopsignal.llm.transducer import Transducer
from shopsignal.llm.words import split_before_spaces
from shopsignal.sources import files
from shopsignal.workspace import new_scratch_path

LEXICON_WORDS = 1 << 16


def encode_documents(
    docs: DataFrame,
    model: BpeModel,
    lexicon_words: int = LEXICON_WORDS,
    decoded: bool = False,
) -> DataFrame:
    """Add a `token_ids` column and, optionally, a `decoded` column with the round-tripped text.

    Existing columns with those names are replaced. Null or empty text yields no ids, and there is
    no truncation or padding. A special token's string in the text is encoded as that token.
    """
    lexicon_file = _publish_lexicon(docs, model, lexicon_words)
    model_bc = broadcast_model(docs.sparkSession, model)

    def encode(texts: pa.Array) -> dict:
        ids = encode_texts(
            texts, Transducer.mapped(SparkFiles.get(lexicon_file)), model_bc.value
        )
        return {"token_ids": ids} | (
            {"decoded": model_bc.value.decode(ids)} if decoded else {}
        )

    fields = {"token_ids": "array<int>"} | ({"decoded": "string"} if decoded else {})
    result = map_texts("text", encode, ", ".join(map(": ".join, fields.items())))
    return docs.withColumns({name: result[name] for name in fields})


def decode_documents(df: DataFrame, model: BpeModel) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, skipping null and unknown ids."""
    model_bc = broadcast_model(df.sparkSession, model)

    def decode(ids: pa.Array) -> pa.Array:
        return model_bc.value.decode(ids)

    return df.withColumn("decoded", arrow_udf(decode, "string")("token_ids"))


def encode_texts(texts: pa.Array, lexicon: Transducer, model: BpeModel) -> pa.ListArray:
    """Encode texts to token ids by lexicon lookup, falling back to BPE merges for unknown words."""
    words = split_before_spaces(texts)
    is_known, lexicon_ids = lexicon.look_up(words.distinct)
    encodings = pa.concat_arrays(
        [lexicon_ids, model.encode(words.distinct.filter(~is_known))]
    )
    indices = (
        np.where(is_known, np.cumsum(is_known), len(lexicon_ids) + np.cumsum(~is_known))
        - 1
    )
    ids, offsets = from_list_array(encodings.take(indices[words.codes]))
    return to_list_array(ids, offsets[words.bounds])


def count_words(docs: DataFrame) -> DataFrame:
    """Return each `word` in the corpus, verbatim with its leading spaces, and its `count`."""

    def count_per_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = split_before_spaces(batch["text"])
            counts = np.bincount(words.codes)
            yield pa.record_batch(
                {"word": words.distinct.cast(pa.string()), "count": counts}
            )

    texts_df = docs.select(text_or_empty().alias("text"))
    partial_counts_df = texts_df.mapInArrow(count_per_slice, "word string, count long")
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _publish_lexicon(docs: DataFrame, model: BpeModel, lexicon_words: int) -> str:
    """Compile the lexicon to shared storage. Executors, including new ones, fetch it by name."""
    spark = docs.sparkSession
    words = _get_frequent_words(docs, lexicon_words)
    entries = zip(words.cast(pa.binary()).to_pylist(), model.encode(words).to_pylist())
    path = files.qualify_path(spark, new_scratch_path(spark, "lexicon"))
    files.write_bytes(spark, path, Transducer.compile(entries).to_bytes())
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _get_frequent_words(docs: DataFrame, max_words: int) -> pa.Array:
    """Return up to `max_words` of the most frequent short words, excluding ties at the cutoff.

    The cutoff comes from a histogram of counts, so no single task has to merge partial top-k lists.
    """
    count = col("count")
    is_short = octet_length("word") <= SHORT_WORD
    candidates_df = materialize_to_storage(
        count_words(docs).where(is_short & (count > 1))
    )
    histogram = candidates_df.groupBy(count).agg(F.count("*").alias("words")).toPandas()
    histogram = histogram.sort_values("count", ascending=False)
    cutoff = max(histogram["count"][histogram["words"].cumsum() > max_words], default=0)
    return candidates_df.where(count > cutoff).toArrow()["word"].combine_chunks()
