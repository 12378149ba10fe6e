"""Pack documents into fixed-length training sequences with little padding and no unnecessary splits.

Only the histogram of chunk lengths is collected to the driver. The resulting plan reserves slot ranges
for each length, and each chunk is assigned a slot by its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    flatten,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from matinee.frames import create_literal_df
from matinee.llm.batches import (
    arrow_schema,
    to_record_batch,
    limit_arrow_batch_size,
    text_or_empty,
)
from matinee.llm.packing_plan import plan_packing
from matinee.llm.tables import store
from matinee.llm.vocabularies import TextEncoder
from matinee.session import get_shuffle_partitions
from matinee.sizes import broadcast_if_small

CHUNKS_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, token_ids array<int>"
SLOTS_SCHEMA = "length bigint, first_rank bigint, n_places bigint, copies bigint, first_sequence bigint, first_offset bigint"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split it only if it exceeds `max_length`.

    Returns one `CHUNKS_SCHEMA` row per chunk. Only the first chunk of a long document can be partial,
    so the end of the document keeps the most context. `start` is the chunk's token offset, and
    `ids_crc32` is the checksum of its token ids as little-endian 32-bit integers.
    A null or empty text yields only the EOS token. Every row is treated as a document, even if it is
    a duplicate or has a null id; other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    encoder = TextEncoder(docs.sparkSession, tokenizer_path)
    schema = arrow_schema(CHUNKS_SCHEMA)

    def chunk_document(doc_id: int | None, encoded: pa.Array) -> Iterator[tuple]:
        ids = np.append(encoded.to_numpy(), eos_token_id).astype("<i4")
        for chunk_index, end in enumerate(
            range((len(ids) - 1) % max_length + 1, len(ids) + 1, max_length)
        ):
            start = max(0, end - max_length)
            yield doc_id, chunk_index, start, end - start, crc32(ids[start:end]), ids[
                start:end
            ]

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))
            yield to_record_batch(
                [
                    chunk
                    for doc_id, ids in encoded
                    for chunk in chunk_document(doc_id, ids.values)
                ],
                schema,
            )

    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(chunk_batches, CHUNKS_SCHEMA)


def _iter_slots(plan: Counter) -> Iterator[dict]:
    """Yield the range of chunk ranks assigned to each distinct length in each pattern."""
    n_sequences, n_assigned = 0, Counter()
    for pattern, repeats in sorted(plan.items()):
        offset = 0
        for length, copies in Counter(pattern).items():
            slot_range = {
                "first_rank": n_assigned[length],
                "n_places": repeats * copies,
                "copies": copies,
            }
            yield {
                "length": length,
                "first_sequence": n_sequences,
                "first_offset": offset,
            } | slot_range
            n_assigned[length] += repeats * copies
            offset += length * copies
        n_sequences += repeats


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Add a zero-based `_rank` within each length. Chunks are hashed into buckets that are ranked separately."""
    bucket = pmod(xxhash64("_serial"), get_shuffle_partitions(chunks.sparkSession))
    bucketed = chunks.withColumn("_bucket", bucket)
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("_bucket")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "_bucket")
        .count()
        .select("length", "_bucket", n_preceding.alias("_earlier"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "_bucket").orderBy("_serial"))
        - 1
    )
    return bucketed.join(bucket_offsets, ["length", "_bucket"]).withColumn(
        "_rank", col("_earlier") + rank_in_bucket
    )


def assign_chunks_to_sequences(chunks: DataFrame, max_length: int) -> DataFrame:
    """Add a zero-based `sequence_id` and an `offset` to each chunk. `length` must be between 1 and `max_length`.

    Chunks are contiguous within a sequence, and duplicate rows get separate slots.
    All other columns pass through, so drop `token_ids` first if only the layout is needed.
    """
    chunks = chunks.drop("sequence_id", "offset")
    wrapped = chunks.select(struct("*").alias("_piece"), col("length").cast("long"))
    stored = store(wrapped.withColumn("_serial", monotonically_increasing_id()))
    valid_length = when(col("length").between(1, max_length), col("length"))
    length_counts = dict(stored.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {max_length}"
        )

    slots = create_literal_df(
        chunks.sparkSession,
        _iter_slots(plan_packing(length_counts, max_length)),
        SLOTS_SCHEMA,
    )
    slot_index = col("_rank") - col("first_rank")
    candidates = _rank_within_length(stored).join(broadcast_if_small(slots), "length")
    return candidates.filter((slot_index >= 0) & (slot_index < col("n_places"))).select(
        "_piece.*",
        (col("first_sequence") + call_function("div", slot_index, col("copies"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot_index % col("copies") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids`, plus its chunks' `doc_ids` and `offsets` for attention masks."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return assigned_chunks.groupBy("sequence_id").agg(
        flatten(chunks["token_ids"]).alias("token_ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )
