"""Format multimodal conversations whose turns consist of typed parts: text, images, audio and documents."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, chain, groupby, starmap
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    call_function,
    coalesce,
    col,
    concat_ws,
    lit,
    struct,
    transform,
    when,
)

from matinee.llm import chat_template as template
from matinee.llm.batches import (
    BATCH_BYTES,
    arrow_schema,
    to_record_batch,
    limit_arrow_batch_size,
    text_or_empty,
    with_arrow_columns,
)
from matinee.llm.tables import store
from matinee.llm.vocabularies import TextEncoder
from matinee.operators.joins import LookupJoin, join_lookup
from matinee.operators.ranking import with_position

PART_TYPES = ("text", "image", "audio", "document")
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
FORMATTED_SCHEMA = (
    "conv_id bigint, section bigint, segment int, is_whole boolean, n_turns int, formatted string, "
    "loss_spans array<struct<start: bigint, end: bigint>>, "
    "attachments array<struct<placeholder: string, type: string, uri: string, start: bigint, n_tokens: bigint>>, "
    "n_tokens bigint"
)
DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_attachments bigint, n_tokens bigint"
)
SECTION_TURNS = 1024
SEGMENT_CHARS = 2**22
ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class MediaTokenCosts:
    """Token counts that a model's encoders produce for each type of attachment."""

    tile_pixels: int = 512
    per_image: int = 64
    per_tile: int = 128
    per_audio_second: int = 25
    per_page: int = 256


def _ceil_units(amount: float | None, unit: float = 1) -> int:
    """Return `amount / unit` rounded up, or 1 if the amount is missing or out of range."""
    return ceil(amount / unit) if amount and 0 < amount < 2**24 else 1


class _TurnFormatter:
    """Visitor that renders turns into a single text and records the offsets of loss spans and attachments."""

    def __init__(
        self, costs: MediaTokenCosts, begins_conversation: bool, last_placeholder: int
    ):
        self.costs = costs
        self.last_placeholder = last_placeholder
        self.pieces = []
        self.texts = []
        self.loss_spans = []
        self.attachments = []
        self.n_turns = self.n_chars = self.n_fixed_tokens = 0
        self._pending_text, self._is_learned = [], False
        if begins_conversation:
            self._write(template.BOS_TOKEN, 1)

    def visit_turn(self, role: str, parts: Iterable[dict]) -> None:
        opening, closing = template.get_role_markers(role)
        self._write(opening, 1)
        self._is_learned = role == "assistant"
        for part in parts:
            getattr(self, f"visit_{part['type']}")(part)
        self._end_text()
        self._write(closing, 1)
        self.n_turns += 1

    def visit_text(self, part: dict) -> None:
        self._pending_text.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        tiles_x, tiles_y = (
            _ceil_units(part[dim], self.costs.tile_pixels)
            for dim in ("width", "height")
        )
        self._attach(
            "image",
            part,
            self.costs.per_image + tiles_x * tiles_y * self.costs.per_tile,
        )

    def visit_audio(self, part: dict) -> None:
        self._attach(
            "audio", part, _ceil_units(part["seconds"]) * self.costs.per_audio_second
        )

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, _ceil_units(part["pages"]) * self.costs.per_page)

    def _attach(self, part_type: str, part: dict, n_tokens: int) -> None:
        self._end_text()
        self.last_placeholder += 1
        placeholder = template.placeholder(part_type, self.last_placeholder)
        self.attachments.append(
            (placeholder, part_type, part["uri"], self.n_chars, n_tokens)
        )
        self._write(placeholder, n_tokens)

    def _end_text(self) -> None:
        """Flush buffered text. Adjacent parts are escaped together because a control string could span them."""
        if text := template.escape("".join(self._pending_text)):
            if self._is_learned:
                self.loss_spans.append((self.n_chars, self.n_chars + len(text)))
            self.texts.append(text)
            self._write(text, 0)
        self._pending_text.clear()

    def _write(self, piece: str, n_tokens: int) -> None:
        self.pieces.append(piece)
        self.n_chars += len(piece)
        self.n_fixed_tokens += n_tokens


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _format_segments(
    turns: Iterator[dict], costs: MediaTokenCosts, segment_chars: int
) -> Iterator[tuple[tuple, _TurnFormatter]]:
    sections = groupby(turns, itemgetter("conv_id", "section", "is_cut", "n_earlier"))
    for (conv_id, section, is_split, start_offset), rows in sections:
        segment = 0
        formatter = _TurnFormatter(
            costs, begins_conversation=section == 0, last_placeholder=start_offset
        )
        for row in rows:
            if formatter.n_turns and formatter.n_chars >= segment_chars:
                yield (conv_id, section, segment, False), formatter
                segment += 1
                formatter = _TurnFormatter(
                    costs,
                    begins_conversation=False,
                    last_placeholder=formatter.last_placeholder,
                )
            formatter.visit_turn(row["role"], row["parts"])
        yield (conv_id, section, segment, segment == 0 and not is_split), formatter


def _with_token_counts(
    segments: list[tuple[tuple, _TurnFormatter]], encoder: TextEncoder
) -> list[tuple]:
    texts = pa.array(
        [text for _, fmt in segments for text in fmt.texts], pa.large_string()
    )
    end_offsets = np.cumsum([len(fmt.texts) for _, fmt in segments], dtype=np.int64)
    token_counts = np.split(
        pc.list_value_length(encoder.encode(texts)).to_numpy(), end_offsets
    )
    return [
        (
            *key,
            fmt.n_turns,
            "".join(fmt.pieces),
            fmt.loss_spans,
            fmt.attachments,
            fmt.n_fixed_tokens + counts.sum(),
        )
        for (key, fmt), counts in zip(segments, token_counts)
    ]


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a `parts` column to plain-text turns, with `text` as the only part."""
    values = {"type": lit("text"), "text": text_or_empty()}
    fields = (
        values.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    )
    return turns.withColumn("parts", array(struct(*fields)))


def _normalise_parts(turns: DataFrame) -> Column:
    """Return `parts` with nulls removed and each part conformed to `PART_FIELDS`, with a type from `PART_TYPES`."""
    input_fields = turns.select("parts").schema[0].dataType.elementType.names

    def normalise_part(part: Column) -> Column:
        fields = {
            name: part[name] if name in input_fields else lit(None)
            for name in PART_FIELDS
        }
        inferred_type = when(fields["uri"] != "", "document").otherwise("text")
        fields["type"] = when(
            fields["type"].isin(*PART_TYPES), fields["type"]
        ).otherwise(inferred_type)
        return struct(
            *(
                fields[name].try_cast(dtype).alias(name)
                for name, dtype in PART_FIELDS.items()
            )
        )

    return coalesce(transform(array_compact("parts"), normalise_part), array())


def _assign_sections(df: DataFrame, section_turns: int) -> DataFrame:
    """Return each `turn_key` with its `section` and `n_earlier`, the conversation's attachment count in prior sections.

    Sections are assigned by the rank of the turn number, so gaps in the numbering don't affect their size.
    """
    n_attached = array_size(F.filter("parts", lambda part: part["type"] != "text"))
    turns = store(
        df.groupBy("key", "turn", "turn_key").agg(F.sum(n_attached).alias("n_attached"))
    )
    ranked = with_position(turns, ["key", "turn"], wide=True)
    first_positions = store(ranked.groupBy("key").agg(F.min("pos").alias("first_pos")))
    section = call_function("div", col("pos") - col("first_pos"), lit(section_turns))
    sectioned = join_lookup(ranked, first_positions, "key").withColumn(
        "section", section
    )

    section_totals = sectioned.groupBy("key", "section").agg(
        F.sum("n_attached").alias("n_own")
    )
    n_earlier = F.sum("n_own").over(Window.partitionBy("key").orderBy("section")) - col(
        "n_own"
    )
    with_offsets = sectioned.join(
        section_totals.withColumn("n_earlier", n_earlier), ["key", "section"]
    )
    return store(with_offsets.select("turn_key", "section", "n_earlier"))


def _with_sections(df: DataFrame, section_turns: int) -> DataFrame:
    """Add `section`, `n_earlier` and `is_cut`. Only conversations with more than `section_turns` rows are ranked."""
    keyed = df.withColumn("key", coalesce(col("conv_id").cast("string"), lit("")))
    oversized_keys = store(
        keyed.groupBy("key").count().filter(col("count") > section_turns).select("key")
    )
    join = LookupJoin.choose(keyed, oversized_keys, "key")
    oversized_rows = join(keyed, oversized_keys, "left_semi").withColumn(
        "turn_key", concat_ws(" ", "key", "turn")
    )
    split_rows = join_lookup(
        oversized_rows, _assign_sections(oversized_rows, section_turns), "turn_key"
    )
    unsplit_rows = join(keyed, oversized_keys, "left_anti").select(
        *df.columns, lit(0), lit(0), lit(False)
    )
    return split_rows.select(
        *df.columns, "section", "n_earlier", lit(True).alias("is_cut")
    ).union(unsplit_rows)


def format_chats(
    turns: DataFrame,
    tokenizer_path: str,
    costs: MediaTokenCosts = MediaTokenCosts(),
    section_turns: int = SECTION_TURNS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` (structs of `PART_FIELDS`) as training texts.

    `formatted` contains turn markers and a numbered placeholder per attachment. `attachments` lists
    their URIs, offsets and expanded token counts, and `loss_spans` locates the assistant's text. Offsets
    are in code points. `n_tokens` is the sum of text tokens, attachment tokens and one token per marker.

    A conversation normally produces one row, with `is_whole` set. An oversized one is distributed across
    tasks in sections of `section_turns` turn numbers, and a section starts a new segment after the turn
    that reaches `segment_chars`. Concatenating the rows in `section` and `segment` order gives exactly
    the text of the unsplit conversation, with continuous placeholder numbering.

    Turns are ordered by number (nulls first), then by role and content; duplicate rows are kept as
    repeated turns. Rows with a null `conv_id` form one conversation. Null roles, texts and parts are
    treated as empty. A part of unknown type is a document if it has a `uri`, and text otherwise.
    Other columns are ignored.
    """
    limit_arrow_batch_size(turns.sparkSession)
    encoder = TextEncoder(turns.sparkSession, tokenizer_path)
    schema = arrow_schema(FORMATTED_SCHEMA)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_chars = [], 0
        for key, formatter in _format_segments(
            _iter_rows(batches), costs, segment_chars
        ):
            buffer.append((key, formatter))
            n_chars += formatter.n_chars
            if n_chars >= BATCH_BYTES or len(buffer) >= ROWS_PER_BATCH:
                yield to_record_batch(_with_token_counts(buffer, encoder), schema)
                buffer, n_chars = [], 0
        if buffer:
            yield to_record_batch(_with_token_counts(buffer, encoder), schema)

    role = coalesce("role", lit("")).alias("role")
    parts = _normalise_parts(turns).alias("parts")
    normalised = turns.select(col("conv_id").cast("long"), "turn", role, parts)
    partitioned = _with_sections(normalised, section_turns).repartition(
        "conv_id", "section"
    )
    return partitioned.sortWithinPartitions(
        "conv_id", "section", "turn", "role", "parts"
    ).mapInArrow(format_partition, FORMATTED_SCHEMA)


def _digest_conversation(conv_id: int | None, segments: Iterable[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = n_attachments = n_tokens = 0
    for segment in segments:
        for role, text in template.parse_turns(segment["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in segment["loss_spans"]:
            text = template.unescape(segment["formatted"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(segment["formatted"])
        n_attachments += len(segment["attachments"])
        n_tokens += segment["n_tokens"]
    digests = (turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest())
    return conv_id, n_turns, *digests, formatted_chars, n_attachments, n_tokens


def audit_chats(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and return one row for each, with digests of its turns and loss-span text.

    Unsplit conversations are hashed before the shuffle. Hashing is inherently sequential, so the segments
    of a split conversation are shuffled to a single task and streamed through it one at a time.
    """
    schema = arrow_schema(DIGESTS_SCHEMA)

    def digest_unsplit(segments: pa.Array) -> list:
        return [
            [
                _digest_conversation(row["conv_id"], [row]) if row["is_whole"] else None
                for row in segments.to_pylist()
            ]
        ]

    def get_digest(conv_id: int | None, rows: Iterator[dict]) -> tuple:
        first_row = next(rows)
        if first_row["digest"]:
            return tuple(first_row["digest"].values())
        return _digest_conversation(
            conv_id, (row["unread"] for row in chain([first_row], rows))
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            starmap(get_digest, groupby(_iter_rows(batches), itemgetter("conv_id"))),
            ROWS_PER_BATCH,
        ):
            yield to_record_batch(rows, schema)

    sort_keys = ["conv_id", "section", "segment"]
    segment = struct(*formatted.columns)
    rows = formatted.select(
        *sort_keys,
        segment.alias("row"),
        when(~col("is_whole"), segment).alias("unread"),
    )
    prehashed = with_arrow_columns(
        rows, ["row"], digest_unsplit, f"digest struct<{DIGESTS_SCHEMA}>", drop=["row"]
    )
    return (
        prehashed.repartition("conv_id")
        .sortWithinPartitions(sort_keys)
        .mapInArrow(digest_partition, DIGESTS_SCHEMA)
    )
