"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. Seeds are word n-grams, short enough that every passage contains some unedited. Each is joined to
   the first document containing it (`anchors`), so a passage in a million documents yields a million
   matches rather than one per pair of documents.
2. Wherever a document has enough anchors for a passage, its matches with each source are chained
   (`chaining`). A single match also counts as a chain.
3. Only the source pages that a chain touches are fetched, and the chain is aligned against them.
   Most chains are common phrases with no matching context; these are pruned in bulk.
   Large workloads are aligned in passes, limiting the pages on disk to a fraction of the corpus.
4. A passage may consist of short fragments that each occur earlier elsewhere, so that no seed
   points to the source of the full passage. Uncovered ranges that are dense with anchors are
   therefore matched against all documents, using their k-mers of the minimum passage length.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, takewhile
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from matinee.frames import n_parts, union_all
from matinee.functions.numeric import bucket
from matinee.llm import chaining
from matinee.llm.anchors import (
    extract_seed_columns,
    summarise_anchors,
    join_seed_sources,
)
from matinee.llm.batches import arrow_schema, with_arrow_columns
from matinee.llm.chaining import Match
from matinee.llm.tables import (
    row_key,
    store,
    materialise_result,
    with_edits,
    with_texts,
)
from matinee.llm.words import (
    hash_words,
    sliding_argmin,
    find_true_runs,
    to_utf8_bytes,
    hash_ngrams,
    word_spans,
)
from matinee.operators.joins import LookupJoin
from matinee.sizes import broadcast_if_small

PAGE_WORDS = 128
# Each pass fetches pages for this fraction of the corpus's words, or for `FETCH_WORDS` if that is larger.
FETCH_SHARE = 0.5
FETCH_WORDS = 2**26
# Number of leading hash bits used to index the bitmap that filters k-mers.
FILTER_BITS = 26
_KMERS = "doc_id bigint, seed bigint, place int"
_CHAINS = "chains binary, dense array<array<int>>, wanted array<struct<source_id: bigint, page: int>>"
# Record layout of the binary `chains` column: one record per match, with chains stored consecutively.
_LINK = np.dtype(
    [
        ("source_id", "<i8"),
        ("n_matches", "<i4"),
        ("start", "<i4"),
        ("source_start", "<i4"),
        ("size", "<i4"),
    ]
)
_FINDINGS = (
    "findings array<struct<place: int, n_words: int, start: int, end: int, n_equal: int, "
    "source_id: bigint, source_place: int, seed: bigint>>"
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and search parameters for duplicate passages.

    A passage has at least `min_words` words, and every prefix and suffix has at least `edit_cost` matching
    words per word that differs from the source. It therefore starts and ends with `short_seed_words`
    matching words, and all n-grams of that length are seeds. Since these may be common phrases that point to
    other documents, the minimizer (lowest-hash n-gram of `seed_words` words) of each `window` is also a seed.
    """

    min_words: int = 50
    edit_cost: float = 4.0
    seed_words: int = 8
    window: int = 12
    gap_cost: float = 0.1
    max_gap: int = 48

    def __post_init__(self) -> None:
        if (
            min(self.seed_words, self.window) < 1
            or self.seed_words + self.window - 1 > self.min_words
        ):
            raise ValueError("the shortest passage must hold a whole window of seeds")

    @property
    def short_seed_words(self) -> int:
        """Number of matching words needed to offset one edit."""
        return max(1, min(ceil(self.edit_cost), self.seed_words))

    @property
    def reach(self) -> int:
        """Number of words an alignment may extend beyond either end of a chain."""
        return 2 * self.min_words

    def seeds(
        self, words: np.ndarray, n_remaining: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return seed hashes and indices for concatenated texts; `n_remaining` counts down each text's words."""
        short_hashes = hash_ngrams(words, self.short_seed_words)
        long_hashes = hash_ngrams(words, self.seed_words)
        short_starts = np.flatnonzero(n_remaining >= self.short_seed_words)
        window_starts = np.flatnonzero(n_remaining >= self.seed_words + self.window - 1)
        minimizer_starts = (
            window_starts + sliding_argmin(long_hashes, self.window)[window_starts]
        )
        minimizer_starts = minimizer_starts[np.diff(minimizer_starts, prepend=-1) > 0]
        return np.append(
            short_hashes[short_starts], long_hashes[minimizer_starts]
        ), np.append(short_starts, minimizer_starts)

    def pages(self, chain: list[Match]) -> range:
        """Return the source page numbers needed to align a chain."""
        first = max(0, chain[0].source_start - self.reach)
        last = chain[-1].source_end + self.reach
        return range(first // PAGE_WORDS, last // PAGE_WORDS + 1)


def _hash_text_words(text: bytes) -> np.ndarray:
    return hash_words(text.lower().split()).astype(np.uint32)


def _hash_documents(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Materialise the 32-bit word hashes (`words`) of each text long enough to contain a passage."""

    def hash_batch(text_batch: pa.Array) -> list:
        words = [_hash_text_words(text) for text in to_utf8_bytes(text_batch)]
        return [
            [hashes.tobytes() for hashes in words],
            [len(hashes) for hashes in words],
        ]

    hashed = with_arrow_columns(
        texts, ["text"], hash_batch, "words binary, n_words bigint", drop=["text"]
    )
    return store(hashed.filter(col("n_words") >= search.min_words))


def _seeded_ranges(
    places: np.ndarray, max_step: int, n_words: int
) -> list[tuple[int, int]]:
    """Merge seeds of `n_words` words at sorted positions into word ranges, splitting at steps over `max_step`."""
    breaks = np.flatnonzero(places[1:] - places[:-1] > max_step)
    starts = [int(places[0]), *places[breaks + 1].tolist()]
    last_starts = [*places[breaks].tolist(), int(places[-1])]
    return [
        (start, last_start + n_words) for start, last_start in zip(starts, last_starts)
    ]


def _can_bridge_gaps(run_lengths: list[int], gap_costs: list[float]) -> Iterator[bool]:
    """Yield, for the gap after each run of matching words, whether the preceding runs can offset its cost."""
    score = 0
    for length, cost in zip(run_lengths, gap_costs):
        score = max(score, 0) + length - cost
        yield score >= 0


def _find_candidate_ranges(
    places: np.ndarray, search: PassageSearchConfig
) -> list[list[int]]:
    """Return all word ranges that could contain a passage from any source.

    In the best case, every word covered by an anchor matches the source. A gap between anchors starts with an
    edit and needs another before any matching run reaches the seed length, or that run would be an anchor.
    """
    n_words = search.short_seed_words
    runs = _seeded_ranges(places, n_words, n_words)
    run_lengths = [end - start for start, end in runs]
    gaps = [next_run[0] - run[1] for run, next_run in zip(runs, runs[1:])]
    gap_costs = [
        search.edit_cost + (gap - 1) // n_words * (search.edit_cost - n_words + 1)
        for gap in gaps
    ]
    forwards = _can_bridge_gaps(run_lengths, gap_costs)
    backwards = reversed(list(_can_bridge_gaps(run_lengths[::-1], gap_costs[::-1])))
    ranges = [list(runs[0])]
    for (start, end), *can_bridge in zip(runs[1:], forwards, backwards):
        if all(can_bridge):
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    return [[start, end] for start, end in ranges if end - start >= search.min_words]


def _build_range_chains(
    anchors: np.ndarray, is_one_text: bool, search: PassageSearchConfig
) -> Iterator[tuple[int, list[Match]]]:
    """Yield (source id, chain) pairs for a candidate range, skipping chains deep inside passage-length matches."""
    n_words = search.short_seed_words
    source_ids, source_indices = np.unique(anchors["source_id"], return_inverse=True)
    # Offset each source into its own position range. A match spans an edit only if one seed covers the edit's cost.
    positions = anchors["place"]
    source_positions = (source_indices << 32) + anchors["source_place"]
    range_start = int(positions[0])
    matches_by_source = defaultdict(list)
    is_uncovered = np.ones(positions[-1] + n_words - range_start, bool)
    for match in chaining.merge_diagonal_runs(
        positions, source_positions, n_words + (search.edit_cost <= n_words)
    ):
        source_index, source_start = divmod(match.source_start, 2**32)
        matches_by_source[source_index].append(
            Match(match.start, source_start, match.size)
        )
        if is_one_text and match.size >= search.min_words:
            is_uncovered[
                match.start - range_start : match.end + n_words - 1 - range_start
            ] = False
    uncovered_flags = is_uncovered.tobytes()
    ids = source_ids.tolist()
    margin = search.min_words
    for source_index, matches in matches_by_source.items():
        for chain in (
            chaining.chains(matches, search.gap_cost, search.max_gap)
            if len(matches) > 1
            else [matches]
        ):
            nearby_flags = uncovered_flags[
                max(0, chain[0].start - margin - range_start) : chain[-1].end
                + margin
                - range_start
            ]
            if 1 in nearby_flags or any(
                match.size >= search.min_words for match in chain
            ):
                yield ids[source_index], chain


def _chain_anchors(
    anchors: np.ndarray, is_one_text: bool, search: PassageSearchConfig
) -> tuple[bytes, list, list] | None:
    """Return a document's chains (longest first), its ranges where every seed is an anchor, and its required pages."""
    positions, source_chains = np.ascontiguousarray(anchors["place"]), []
    for candidate_range in _find_candidate_ranges(positions, search):
        source_chains += _build_range_chains(
            anchors[slice(*np.searchsorted(positions, candidate_range))],
            is_one_text,
            search,
        )
    if not source_chains:
        return None
    source_chains.sort(key=lambda entry: -sum(match.size for match in entry[1]))
    contiguous_ranges = _seeded_ranges(positions, 1, search.short_seed_words)
    dense_ranges = [
        [start, end]
        for start, end in contiguous_ranges
        if end - start >= search.min_words
    ]
    records = np.array(
        [
            (source, len(chain), *match)
            for source, chain in source_chains
            for match in chain
        ],
        _LINK,
    )
    return (
        records.tobytes(),
        dense_ranges,
        sorted(
            {
                (source, page)
                for source, chain in source_chains
                for page in search.pages(chain)
            }
        ),
    )


def _build_document_chains(hashed: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return one `_CHAINS` row per document that has chains. A document has at most one anchor per seed."""
    return summarise_anchors(
        hashed, search.seeds, partial(_chain_anchors, search=search), _CHAINS
    )


def _split_into_passes(chained: DataFrame, hashed: DataFrame) -> list[DataFrame]:
    """Split the chained documents into enough passes to fit their requested pages within the fetch budget."""
    n_words = hashed.agg(F.sum("n_words")).first()[0] or 0
    n_pages = chained.agg(F.sum(F.size("wanted"))).first()[0] or 0
    n_passes = n_parts(
        n_pages * PAGE_WORDS, max(FETCH_WORDS, int(FETCH_SHARE * n_words))
    )
    return [
        chained.filter(bucket(n_passes, "doc_id") == pass_index)
        for pass_index in range(n_passes)
    ]


def _source_pages(chained: DataFrame, hashed: DataFrame) -> DataFrame:
    """Return each document's requested source pages as 32-bit word hashes. Each page is extracted only once."""

    def extract_pages(word_buffers: pa.Array, page_numbers: pa.Array) -> list:
        pages = []
        for buffer, requested in zip(
            word_buffers.to_pylist(), page_numbers.to_pylist()
        ):
            words = np.frombuffer(buffer, np.uint32)
            pages.append(
                [
                    (page, words[page * PAGE_WORDS : (page + 1) * PAGE_WORDS].tobytes())
                    for page in requested
                ]
            )
        return [pages]

    requests = chained.select("doc_id", inline("wanted"))
    requests_by_source = store(
        requests.groupBy(col("source_id").alias("doc_id")).agg(
            collect_set("page").alias("numbers")
        )
    )
    output_schema = "pages array<struct<page: int, words: binary>>"
    requested_docs = hashed.join(broadcast_if_small(requests_by_source), "doc_id")
    sources = with_arrow_columns(
        requested_docs,
        ["words", "numbers"],
        extract_pages,
        output_schema,
        ["words", "numbers"],
    )
    join_key = xxhash64("source_id", "page").alias("page_key")
    pages = (
        sources.select(col("doc_id").alias("source_id"), inline("pages"))
        .distinct()
        .select(join_key, "*")
    )
    keyed_requests = requests.select("doc_id", join_key)
    pages_by_doc = LookupJoin.salted(keyed_requests, "page_key")(
        keyed_requests, pages
    ).groupBy("doc_id")
    return pages_by_doc.agg(
        sort_array(collect_list(struct("source_id", "page", "words"))).alias("pages")
    )


def _extract_chain_passages(
    chain: list,
    source_id: int,
    words: np.ndarray,
    pages: dict,
    search: PassageSearchConfig,
) -> Iterator[dict]:
    """Align one chain against its source and yield the resulting passages."""
    page_numbers = search.pages(chain)
    source_words = np.frombuffer(
        b"".join(takewhile(len, (pages[source_id, page] for page in page_numbers))),
        np.uint32,
    )
    source_offset = page_numbers[0] * PAGE_WORDS
    shifted = [
        Match(start, source_start - source_offset, size)
        for start, source_start, size in chain
    ]
    # If several texts share an id, the chain may belong to a different one.
    if shifted[-1].end > len(words) or shifted[-1].source_end > len(source_words):
        return
    blocks = chaining.align(
        shifted, words, source_words, search.reach, search.edit_cost
    )
    for segment in chaining.find_best_segments(blocks, search.edit_cost):
        if (n_words := segment[-1].end - segment[0].start) >= search.min_words:
            yield {
                "place": segment[0].start,
                "n_words": n_words,
                "n_equal": sum(block.size for block in segment),
                "source_id": source_id,
                "source_place": source_offset + segment[0].source_start,
            }


def _prune_chains(
    words: np.ndarray, chains: bytes, pages: dict, search: PassageSearchConfig
) -> Iterator[tuple[list, int]]:
    """Yield (chain, source id) pairs, skipping single matches that can't extend to a passage. `pages` must be sorted."""
    if not len(words):
        return
    records = np.frombuffer(chains, _LINK)
    source_words = np.frombuffer(b"".join(pages.values()), np.uint32)
    page_starts = dict(
        zip(
            pages,
            accumulate(
                (len(page) // source_words.itemsize for page in pages.values()),
                initial=0,
            ),
        )
    )
    page_numbers = np.maximum(0, records["source_start"] - search.reach) // PAGE_WORDS
    offsets = [
        page_starts[key]
        for key in zip(records["source_id"].tolist(), page_numbers.tolist())
    ] - page_numbers * PAGE_WORDS
    matches = records["start"], records["source_start"] + offsets, records["size"]
    upper_bounds = chaining.alignment_upper_bounds(
        words, source_words, *matches, search.min_words
    )
    rows, cursor = (
        records[
            (records["n_matches"] > 1) | (upper_bounds >= search.min_words)
        ].tolist(),
        0,
    )
    while cursor < len(rows):
        source_id, n_matches = rows[cursor][:2]
        yield [Match(*row[2:]) for row in rows[cursor : cursor + n_matches]], source_id
        cursor += n_matches


def _align_chains(
    words: np.ndarray,
    chains: bytes,
    pages: dict,
    is_covered: np.ndarray,
    search: PassageSearchConfig,
) -> Iterator[dict]:
    """Align a document's chains and yield the passages, marking their words in `is_covered`.

    A fully covered chain is deferred, and aligned later only if uncovered words remain nearby.
    """
    pending = list(_prune_chains(words, chains, pages, search))
    for margin in (0, search.min_words):
        current, pending = pending, []
        for chain, source_id in current:
            if is_covered[
                max(0, chain[0].start - margin) : chain[-1].end + margin
            ].all():
                pending.append((chain, source_id))
                continue
            for passage in _extract_chain_passages(
                chain, source_id, words, pages, search
            ):
                span = slice(passage["place"], passage["place"] + passage["n_words"])
                if not is_covered[span].all():
                    is_covered[span] = True
                    yield passage
        pending.reverse()


def _find_uncovered_kmers(
    words: np.ndarray,
    dense_ranges: list[list[int]],
    is_covered: np.ndarray,
    n_words: int,
) -> Iterator[dict]:
    """Yield the k-mers of `n_words` words in the dense ranges that contain at least one uncovered word."""
    n_uncovered_before = np.append(0, np.cumsum(~is_covered))
    for start, end in dense_ranges:
        seeds = hash_ngrams(words[start:end], n_words)
        positions = start + np.arange(len(seeds))
        for position in positions[
            n_uncovered_before[positions + n_words] > n_uncovered_before[positions]
        ]:
            yield {
                "place": position,
                "n_words": n_words,
                "n_equal": n_words,
                "seed": seeds[position - start],
            }


def _find_document_matches(
    text: str,
    chains: bytes,
    dense_ranges: list,
    pages: list[dict],
    search: PassageSearchConfig,
) -> list[dict]:
    words = _hash_text_words(text.encode())
    page_lookup = {(page["source_id"], page["page"]): page["words"] for page in pages}
    is_covered = np.zeros(len(words), bool)
    matches = list(_align_chains(words, chains, page_lookup, is_covered, search))
    matches += _find_uncovered_kmers(words, dense_ranges, is_covered, search.min_words)
    if not matches:
        return []
    starts, ends = word_spans(text).T
    return [
        match
        | {
            "start": starts[match["place"]],
            "end": ends[match["place"] + match["n_words"] - 1],
        }
        for match in matches
    ]


def _find_kmer_occurrences(
    kmers: DataFrame, hashed: DataFrame, n_words: int
) -> DataFrame:
    """Return every occurrence of `kmers` in the corpus, plus false positives from a fixed-size bitmap filter."""
    bit_indices = kmers.select(
        shiftrightunsigned("seed", 64 - FILTER_BITS).alias("slot")
    )
    bits = bit_or(expr("shiftleft(1L, int(slot % 64))")).alias("bits")
    cells = bit_indices.groupBy(shiftright("slot", 6).alias("cell")).agg(bits).toArrow()
    cell_indices = cells["cell"].to_numpy()
    cell_bits = cells["bits"].to_numpy()
    schema = arrow_schema(_KMERS)

    def extract_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.zeros(2**FILTER_BITS // 64, np.int64)
        bitmap[cell_indices] = cell_bits

        def filter_kmers(
            words: np.ndarray, n_remaining: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            starts = np.flatnonzero(n_remaining >= n_words)
            seeds = hash_ngrams(words, n_words)[starts]
            hash_prefixes = (seeds >> (64 - FILTER_BITS)) & (2**FILTER_BITS - 1)
            hits = np.flatnonzero(
                (bitmap[hash_prefixes >> 6] >> (hash_prefixes & 63)) & 1
            )
            return seeds[hits], starts[hits]

        for batch in filter(len, batches):
            yield pa.record_batch(extract_seed_columns(batch, filter_kmers), schema)

    return hashed.mapInArrow(extract_kmers, _KMERS)


def find_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per passage that also occurs in a document with a lower id, ignoring ASCII case and spacing.

    A passage in `doc_id` spans `n_words` words from word offset `place`, or code points `start` to `end`.
    `n_equal` of those words match `source_id` from word offset `source_place`. Passages may overlap,
    and `row_key` distinguishes texts that share an id. Duplicates within a single id are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), "text").dropna()

    def match_batch(*columns: pa.Array) -> list:
        return [
            [
                _find_document_matches(*row, search)
                for row in zip(*(column.to_pylist() for column in columns))
            ]
        ]

    def align_documents(chained: DataFrame, hashed: DataFrame) -> DataFrame:
        candidates = with_texts(chained.drop("wanted"), texts).join(
            _source_pages(chained, hashed), "doc_id"
        )
        input_cols = ["text", "chains", "dense", "pages"]
        aligned = with_arrow_columns(
            candidates.withColumn("row_key", row_key()),
            input_cols,
            match_batch,
            _FINDINGS,
            drop=input_cols,
        )
        return store(aligned.select("doc_id", "row_key", inline("findings")))

    def build_passages() -> DataFrame:
        hashed = _hash_documents(texts, search)
        chained = materialise_result(
            spark, lambda: _build_document_chains(hashed, search)
        )
        matches = union_all(
            align_documents(pass_docs, hashed)
            for pass_docs in _split_into_passes(chained, hashed)
        )
        kmers = matches.filter(col("seed").isNotNull()).drop(
            "source_id", "source_place"
        )
        exact_matches = join_seed_sources(
            kmers, _find_kmer_occurrences(kmers, hashed, search.min_words)
        )
        passages = matches.filter(col("seed").isNull()).unionByName(exact_matches)
        return passages.drop("seed").distinct()

    return materialise_result(spark, build_passages)


def _remove_passages(
    text: str | None, passages: list[dict] | None
) -> tuple[str | None, int, list[tuple[int, int]]]:
    if not passages:
        return text, 0, []
    spans = word_spans(text)
    is_removed = np.zeros(len(spans), bool)
    for passage in passages:
        is_removed[passage["place"] : passage["place"] + passage["n_words"]] = True
    removed_spans = np.append(spans[:, 0], len(text))[find_true_runs(is_removed)]
    bounds = [0, *removed_spans.ravel().tolist(), len(text)]
    remaining_text = "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        remaining_text,
        int(is_removed.sum()),
        [tuple(span) for span in removed_spans.tolist()],
    )


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove each duplicate passage and its trailing whitespace from all but the document with the lowest id.

    Adds `n_removed_words` and `removed_spans` (code point offsets into the original text). All rows are kept,
    even if no words remain. Null, empty and short texts, and rows with a null id, are unchanged; long texts
    are searched in full. Rows that share an id are deduplicated against earlier documents, not each other.
    Other columns pass through; existing columns with the same names as the added ones are overwritten.
    """
    ranges = collect_set(struct("place", "n_words")).alias("edit")
    docs_with_edits, edit_col = with_edits(
        docs, store(find_passages(docs, search).groupBy("row_key").agg(ranges))
    )

    def apply_edits(texts: pa.Array, passages: pa.Array) -> list:
        return list(
            zip(*map(_remove_passages, texts.to_pylist(), passages.to_pylist()))
        )

    output_schema = "text string, n_removed_words bigint, removed_spans array<struct<start: bigint, end: bigint>>"
    return with_arrow_columns(
        docs_with_edits, ["text", edit_col], apply_edits, output_schema, drop=[edit_col]
    )
