"""Map each word in a corpus to its value in a lookup table that may not fit in memory."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxwatch.llm.packing import pack, unpack
from paxwatch.llm.words import Words, as_lists, limit_arrow_batch_size, iter_text_chunks
from paxwatch.storage.scratch import checkpoint

ENDING_GROUPS = 1024

_ENDING_BYTES = 3


class EncodedTexts(NamedTuple):
    """A batch of texts: the id and word count of each document, and a flat array of all word values."""

    doc_ids: pa.Array
    lengths: np.ndarray
    values: np.ndarray


def ending_groups(words: Words) -> np.ndarray:
    """Hash the suffix of each vocabulary word into one of ``ENDING_GROUPS`` buckets."""
    return (words.vocabulary_hashes(_ENDING_BYTES) % np.uint64(ENDING_GROUPS)).astype(
        np.int64
    )


def _encode(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Dictionary-encode the corpus, one row per chunk. Indices refer to ``vocabulary``, then the chunk's ``rare``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_text_chunks(batch["text"]):
                words = Words.split(texts)
                indices = words.places_in(vocabulary)
                rare_ids = np.flatnonzero(indices < 0)
                indices[rare_ids] = len(vocabulary) + np.arange(len(rare_ids))
                columns = {
                    "doc_ids": as_lists(
                        batch["doc_id"].slice(offset, len(texts)), [len(texts)]
                    ),
                    "lengths": [pack(words.counts)],
                    "places": [pack(indices[words.ids])],
                    "endings": [pack(ending_groups(words)[rare_ids])],
                    "rare": as_lists(words.vocabulary.take(rare_ids), [len(rare_ids)]),
                }
                yield pa.record_batch(columns)
                offset += len(texts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_ids array<{id_type}>, lengths binary, places binary, endings binary, rare array<string>"
    encoded = docs.select("doc_id", "text").mapInArrow(encode_batches, schema)
    return checkpoint(encoded.withColumn("piece", F.monotonically_increasing_id()))


def map_word_values(
    docs: DataFrame,
    lookup_df: DataFrame,
    in_memory: Column,
    suffix_defaults: np.ndarray,
    map_func: Callable[[Iterator[EncodedTexts]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Replace each ``word`` with its ``value`` in ``lookup_df`` and apply ``map_func`` to the encoded texts.

    Words missing from the lookup table fall back to the ``suffix_defaults`` entry for their suffix bucket.

    Lookup rows that satisfy ``in_memory`` are sent to every task and the rest are joined, so the predicate does not
    affect the result. Each word is joined once per corpus chunk that contains it, which avoids join key skew.
    """
    limit_arrow_batch_size()
    frequent = (
        lookup_df.filter(in_memory)
        .select("word", "value", "count")
        .toArrow()
        .sort_by([("count", "descending")])
    )
    frequent_values = frequent["value"].to_numpy()
    encoded = _encode(docs, frequent["word"].combine_chunks())
    rare_words = encoded.select("piece", F.posexplode("rare").alias("place", "word"))
    rare_matches = rare_words.join(
        lookup_df.filter(~in_memory).hint("merge"), "word"
    ).repartition("piece")
    matches_by_chunk = rare_matches.groupBy("piece").agg(
        F.collect_list(F.struct("place", "value")).alias("found")
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedTexts]:
        for batch in batches:
            for doc_ids, lengths, indices, suffix_buckets, matches in zip(
                *batch.columns
            ):
                rare_values = suffix_defaults[unpack(suffix_buckets.as_py())]
                if matches.is_valid:
                    matched_indices, matched_values = matches.values.flatten()
                    rare_values[matched_indices.to_numpy()] = matched_values.to_numpy()
                values = np.concatenate([frequent_values, rare_values])[
                    unpack(indices.as_py())
                ]
                yield EncodedTexts(doc_ids.values, unpack(lengths.as_py()), values)

    joined = encoded.join(matches_by_chunk.hint("merge"), "piece", "left")
    decoder_input = joined.select("doc_ids", "lengths", "places", "endings", "found")
    return decoder_input.mapInArrow(
        lambda batches: map_func(decode_batches(batches)), schema
    )
