"""Find anchors by joining each text's seeds to their first occurrence in an earlier document.

There is more than one seed per word, so seeds are shuffled as packed blocks rather than rows. A large
corpus is joined in multiple passes, each covering part of the hash space and freeing its shuffle files.
As the corpus grows, more of its seeds become anchors, and fewer of a document's anchors share a bucket.
Anchors are therefore shuffled back as compressed blocks, one per bucket and document group, also in passes.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from matinee.frames import n_parts, one_task_each, union_all
from matinee.kernels.arrays import expand_ranges
from matinee.llm.batches import arrow_schema, to_record_batch, limit_arrow_batch_size
from matinee.llm.tables import store
from matinee.operators.joins import LookupJoin, join_lookup

BUCKET_WORDS = 2**19
GROUP_WORDS = 2**21
PASS_WORDS = 2**25
MOST_PASSES = 4
SUMMARIES_PER_BATCH = 128
# Maximum occurrences of a seed sent to its bucket per batch. The overflow uses a salted join to avoid bucket skew.
HOT_COPIES = 128
ANCHOR = np.dtype(
    [("doc_id", "<i8"), ("place", "<i4"), ("source_id", "<i8"), ("source_place", "<i4")]
)
_COPY = np.dtype([("doc_id", "<i8"), ("place", "<i4")])
_BLOCKS = "bucket int, is_surplus boolean, ids binary, seeds binary, places binary"
_BLOCK_TYPES = {"ids": np.int64, "seeds": np.int64, "places": np.int32}
_JOINED = "group int, doc_id bigint, seed bigint, place int, packed binary"
_PRIME, _SCRAMBLER = 2**31 - 1, 950_706_376

# Takes the concatenated word hashes of several texts and, for each word, the number of words remaining in its text.
# Returns the seed hashes and their start indices.
Seeder = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
# Takes a document's `ANCHOR` records, sorted by position, and whether its id is unique. Returns its summary or None.
Summariser = Callable[[np.ndarray, bool], tuple | None]


def extract_seed_columns(batch: pa.RecordBatch, seeder: Seeder) -> list[np.ndarray]:
    """Return each seed's document id, hash and position from a batch of `doc_id` and `words` (32-bit hashes)."""
    batch = batch.sort_by("doc_id")
    texts = batch["words"].to_pylist()
    sizes = np.array([len(text) // 4 for text in texts])
    doc_idx, places = expand_ranges(np.zeros_like(sizes), sizes)
    seeds, starts = seeder(
        np.frombuffer(b"".join(texts), np.uint32).astype(np.uint64),
        sizes[doc_idx] - places,
    )
    return [
        batch["doc_id"].to_numpy()[doc_idx[starts]],
        seeds,
        places[starts].astype(np.int32),
    ]


def join_seed_sources(seeds: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the rows of `seeds` whose seed occurs in an earlier document, with the earliest as `source_id`.

    `sources` must include all rows of `seeds`.
    """
    first_occurrences = sources.groupBy("seed").agg(
        F.min(
            struct(col("doc_id").alias("source_id"), col("place").alias("source_place"))
        ).alias("first"),
        F.max("doc_id").alias("last_id"),
    )
    shared_seeds = first_occurrences.filter(
        col("first.source_id") < col("last_id")
    ).select("seed", "first.*")
    return LookupJoin.salted(seeds, "seed")(seeds, shared_seeds).filter(
        col("source_id") < col("doc_id")
    )


def _find_equal_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(
        np.append(True, sorted_values[1:] != sorted_values[:-1])[: len(sorted_values)]
    )
    return starts, np.diff(starts, append=len(sorted_values))


def _partition_seeds(
    ids: np.ndarray, seeds: np.ndarray, places: np.ndarray, n_buckets: int
) -> Iterator[tuple]:
    """Hash-partition seeds into `_BLOCKS` rows. Overflow from hot seeds goes to a bucket chosen per batch."""
    unique_seeds, counts = np.unique(seeds, return_counts=True)
    hot_idx = np.flatnonzero(np.isin(seeds, unique_seeds[counts > HOT_COPIES]))
    hot_idx = hot_idx[np.lexsort((places[hot_idx], ids[hot_idx], seeds[hot_idx]))]
    overflow_idx = hot_idx[HOT_COPIES:][
        seeds[hot_idx[HOT_COPIES:]] == seeds[hot_idx[:-HOT_COPIES]]
    ]
    keys = 2 * ((seeds >> 32) % n_buckets)
    keys[overflow_idx] = 2 * ((seeds.sum() >> 32) % n_buckets) + 1
    order = np.argsort(keys.astype(np.min_scalar_type(2 * n_buckets)), kind="stable")
    for start, size in zip(*_find_equal_runs(keys[order])):
        rows = order[start : start + size]
        bucket, is_overflow = divmod(int(keys[rows[0]]), 2)
        yield bucket, bool(is_overflow), ids[rows].tobytes(), seeds[
            rows
        ].tobytes(), places[rows].tobytes()


def _unpack_blocks(blocks: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(blocks[name].to_pylist()), dtype)
        for name, dtype in _BLOCK_TYPES.items()
    ]


def _pack_records(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split the records at `starts` and serialise each segment as one binary value."""
    offsets = (np.append(starts, len(records)) * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _compress_anchors(anchors: np.ndarray) -> bytes:
    """Compress anchors with zstd, prefixed by their count. Transposing into byte planes improves compression."""
    byte_planes = anchors.view(np.uint8).reshape(-1, ANCHOR.itemsize).T
    return len(anchors).to_bytes(4) + pa.compress(
        byte_planes.tobytes(), "zstd", asbytes=True
    )


def _decompress_anchors(block: bytes) -> np.ndarray:
    """Decompress a block into a byte matrix with one column per anchor."""
    byte_planes = pa.decompress(
        block[4:], int.from_bytes(block[:4]) * ANCHOR.itemsize, "zstd", asbytes=True
    )
    return np.frombuffer(byte_planes, np.uint8).reshape(ANCHOR.itemsize, -1)


def _assign_group(ids: np.ndarray | Column, n_groups: int) -> np.ndarray | Column:
    """Hash ids evenly into groups. NumPy and Spark give the same result despite their different modulo sign rules."""
    return (ids % _PRIME + _PRIME) * _SCRAMBLER % _PRIME % n_groups


def _pack_anchors_by_group(columns: list[np.ndarray], n_groups: int) -> dict:
    """Compress seeds with an earlier source into one `packed` block per `group`. `columns` follows `ANCHOR`."""
    ids, _, source_ids, _ = columns
    anchor_idx = np.flatnonzero(ids > source_ids)
    groups = _assign_group(ids[anchor_idx], n_groups).astype(
        np.min_scalar_type(n_groups)
    )
    order = np.lexsort((ids[anchor_idx], groups))
    anchor_idx, groups = anchor_idx[order], groups[order]
    anchors = np.asarray(
        np.rec.fromarrays([column[anchor_idx] for column in columns], dtype=ANCHOR)
    )
    starts, sizes = _find_equal_runs(groups)
    blocks = [
        _compress_anchors(anchors[start : start + size])
        for start, size in zip(starts, sizes)
    ]
    return {
        "group": groups[starts].astype(np.int32),
        "packed": pa.array(blocks, pa.binary()),
    }


def _pack_overflow_by_seed(blocks: pa.Table) -> dict:
    ids, seeds, places = _unpack_blocks(blocks)
    order = np.argsort(seeds)
    starts = _find_equal_runs(seeds[order])[0]
    records = np.rec.fromarrays([ids[order], places[order]], dtype=_COPY)
    return {"seed": seeds[order[starts]], "packed": _pack_records(records, starts)}


def _join_overflow(
    n_groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        packed = batch["packed"].to_pylist()
        records, sizes = np.frombuffer(b"".join(packed), _COPY), [
            len(block) // _COPY.itemsize for block in packed
        ]
        sources = (
            np.repeat(batch[name].to_numpy(), sizes) for name in ("doc_id", "place")
        )
        yield pa.record_batch(
            _pack_anchors_by_group(
                [records["doc_id"], records["place"], *sources], n_groups
            )
        )


def _join_bucket(blocks: pa.Table, schema: pa.Schema, n_groups: int) -> pa.Table:
    """Join one bucket's seeds to their first occurrences and return `_JOINED` rows.

    Each row is either a `group` with `packed` anchors, or a hot `seed` with its first occurrence or its overflow.
    """
    is_overflow = blocks["is_surplus"].to_numpy()
    ids, seeds, places = _unpack_blocks(blocks.filter(~is_overflow))
    order = np.argsort(seeds)
    sizes = _find_equal_runs(seeds[order])[1]
    order = order[np.repeat(sizes > 1, sizes)]
    ids = ids[order]
    seeds = seeds[order]
    places = places[order]
    starts, sizes = _find_equal_runs(seeds)
    source_ids = np.repeat(np.minimum.reduceat(ids, starts), sizes)
    masked_places = np.where(ids == source_ids, places, np.iinfo(np.int32).max)
    source_places = np.repeat(np.minimum.reduceat(masked_places, starts), sizes)
    hot_idx = starts[sizes >= HOT_COPIES]
    parts = [
        _pack_anchors_by_group([ids, places, source_ids, source_places], n_groups),
        {
            "seed": seeds[hot_idx],
            "doc_id": source_ids[hot_idx],
            "place": source_places[hot_idx],
        },
        _pack_overflow_by_seed(blocks.filter(is_overflow)),
    ]
    return pa.concat_tables(
        [schema.empty_table(), *map(pa.table, parts)], promote_options="default"
    )


def _one_pass(
    words: DataFrame,
    seeder: Seeder,
    number: int,
    n_passes: int,
    n_buckets: int,
    n_groups: int,
) -> DataFrame:
    block_schema = arrow_schema(_BLOCKS)
    joined_schema = arrow_schema(_JOINED)

    def get_pass_seeds(
        word_hashes: np.ndarray, n_remaining: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        seeds, starts = seeder(word_hashes, n_remaining)
        selected = np.flatnonzero((seeds >> 16).astype(np.uint16) % n_passes == number)
        return seeds[selected], starts[selected]

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield to_record_batch(
                list(
                    _partition_seeds(
                        *extract_seed_columns(batch, get_pass_seeds), n_buckets
                    )
                ),
                block_schema,
            )

    buckets = one_task_each(
        words.mapInArrow(partition_batches, _BLOCKS), "bucket", n_buckets
    )
    return store(
        buckets.applyInArrow(
            lambda table: _join_bucket(table, joined_schema, n_groups), _JOINED
        )
    )


def _summarise_group(group: pa.Table, summariser: Summariser) -> Iterator[tuple]:
    """Yield a group's document summaries. Each input row holds either `packed` anchors or a duplicated `doc_id`."""
    if not (blocks := group["packed"].drop_null().to_pylist()):
        return
    anchors = np.frombuffer(
        np.hstack([_decompress_anchors(block) for block in blocks]).T.tobytes(), ANCHOR
    )
    order = np.argsort(anchors["doc_id"])
    duplicate_ids = set(group["doc_id"].drop_null().to_pylist())
    for start, size in zip(*_find_equal_runs(anchors["doc_id"][order])):
        doc_anchors = anchors.take(order[start : start + size])
        doc_id = int(doc_anchors["doc_id"][0])
        if summary := summariser(
            doc_anchors.take(np.argsort(doc_anchors["place"])),
            doc_id not in duplicate_ids,
        ):
            yield doc_id, *summary


def summarise_anchors(
    words: DataFrame, seeder: Seeder, summariser: Summariser, summary_ddl: str
) -> DataFrame:
    """Apply `summariser` to the anchors of each `doc_id` in `words`, which must already be materialised.

    Returns a materialised DataFrame with `doc_id` and the columns in `summary_ddl`.
    """
    limit_arrow_batch_size(words.sparkSession)
    n_words = words.agg(F.sum("n_words")).first()[0] or 0
    n_passes = min(MOST_PASSES, n_parts(n_words, PASS_WORDS))
    n_buckets = n_parts(n_words, n_passes * BUCKET_WORDS)
    n_cores = words.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        n_buckets, n_cores * n_parts(n_words, n_passes * n_cores * GROUP_WORDS)
    )
    n_groups = n_passes * n_tasks
    joined = union_all(
        _one_pass(words, seeder, number, n_passes, n_buckets, n_groups)
        for number in range(n_passes)
    )
    sources = joined.filter(col("packed").isNull()).select("seed", "doc_id", "place")
    overflow = joined.select("seed", "packed").dropna()
    hot_anchors = join_lookup(overflow, sources, "seed").mapInArrow(
        partial(_join_overflow, n_groups), "group int, packed binary"
    )
    duplicate_ids = words.groupBy("doc_id").count().filter(col("count") > 1)
    extra_rows = store(
        union_all(
            [
                hot_anchors,
                duplicate_ids.select(
                    _assign_group(col("doc_id"), n_groups).alias("group"), "doc_id"
                ),
            ]
        )
    )
    blocks = union_all([joined.select("group", "packed").dropna(), extra_rows])
    output_ddl = f"doc_id bigint, {summary_ddl}"
    schema = arrow_schema(output_ddl)

    def summarise_group(group: pa.Table) -> pa.Table:
        batches = batched(_summarise_group(group, summariser), SUMMARIES_PER_BATCH)
        return pa.Table.from_batches(
            [to_record_batch(rows, schema) for rows in batches], schema
        )

    def summarise_pass(number: int) -> DataFrame:
        task_blocks = blocks.withColumn(
            "task", (col("group") - number * n_tasks).cast("int")
        )
        pass_blocks = task_blocks.filter(col("task").between(0, n_tasks - 1))
        return store(
            one_task_each(pass_blocks, "task", n_tasks).applyInArrow(
                summarise_group, output_ddl
            )
        )

    return union_all(map(summarise_pass, range(n_passes)))
