"""Format conversations as training text and validate role order with a finite-state machine.

The state is the previous turn's role, so validating a turn only requires its predecessor. Each
conversation is sorted within slices of turn numbers, and one summary row per slice carries the
state across slice boundaries. Text is shuffled once, and long conversations span many tasks.
"""

import hashlib
import itertools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tenorlake.llm.chat_template import (
    ESCAPE,
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    Role,
    unescape,
)
from tenorlake.llm.rows import sanitize_text
from tenorlake.runtime import materialize

_LAST_SLICE = (1 << 63) - 1
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "fault": pa.string(),
    }
)


def build_chat_segments(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    slice_turns: int = 1024,
) -> DataFrame:
    """Expand each ``conv_id, turn, role, text`` row into opening, escaped text and closing rows.

    Returns ``conv_id, slice, turn_no, is_last, role, fault, segment_no, text, loss``; ``turn_no``
    is zero-based. ``fault`` is null for valid turns, otherwise ``unknown_role``, ``out_of_order``
    or ``unfinished`` (the last turn does not reach a final state). Invalid turns are still
    formatted, so the caller can decide what to drop.

    A null text or role is treated as empty, and text is never truncated. Rows are ordered by
    ``turn`` (nulls last), role and text, and duplicate rows count as separate turns. Rows with a
    null ``conv_id`` are dropped. Empty input returns no rows. Other columns are ignored, so they
    cannot cause name collisions.
    """
    ordered_turns = _with_turn_order(turns, slice_turns)
    role, state = F.col("role"), F.col("state")

    def role_attr(name: Column, getter: Callable[[Role], object]) -> Column:
        return F.coalesce(
            *[F.when(name == key, getter(spec)) for key, spec in template.roles.items()]
        )

    is_valid_transition = F.when(state.isNull(), role.isin(*template.first)).otherwise(
        role_attr(state, lambda spec: role.isin(*spec.then))
    )
    fault = (
        F.when(~role.isin(*template.roles), "unknown_role")
        .when(~is_valid_transition, "out_of_order")
        .when(
            F.col("is_last") & ~role_attr(role, lambda spec: spec.final), "unfinished"
        )
    )
    name_prefix, text_prefix, fallback_closing = map(F.lit, template.other_role)
    fallback_opening = F.concat(name_prefix, _escape_text(role, template), text_prefix)
    opening = F.concat(
        F.when(state.isNull(), template.begin).otherwise(""),
        F.coalesce(role_attr(role, lambda spec: spec.opening), fallback_opening),
    )
    closing = F.coalesce(role_attr(role, lambda spec: spec.closing), fallback_closing)
    loss = F.coalesce(role_attr(role, lambda spec: spec.loss), F.lit(False))
    segments = F.stack(
        F.lit(3),
        *(F.lit(0), opening, F.lit(False)),
        *(F.lit(1), _escape_text(F.col("text"), template), loss),
        *(F.lit(2), closing, loss & template.loss_on_closing),
    )
    turn_cols = ("conv_id", "slice", "turn_no", "is_last", "role", fault.alias("fault"))
    return ordered_turns.select(
        *turn_cols, segments.alias("segment_no", "text", "loss")
    )


def render_chats(segments: DataFrame, part_turns: int = 1024) -> DataFrame:
    """Concatenate segments into rows of ``conv_id, first_turn, text, mask, fault, is_whole``.

    A conversation produces one row unless it spans multiple slices or exceeds ``part_turns``, in
    which case ``first_turn`` gives the order of its rows. ``mask`` lists the ``chars`` and ``loss``
    of each segment in ``text``, and ``fault`` is the row's first validation error.
    """
    segments_sql = "sort_array(collect_list(struct(turn_no, segment_no, text, loss, fault))) AS segments"
    parts = segments.groupBy("conv_id", "slice", F.expr(f"turn_no DIV {part_turns}"))
    return parts.agg(
        F.expr(segments_sql), F.expr("bool_or(is_last) AS ends")
    ).selectExpr(
        "conv_id",
        "segments[0].turn_no AS first_turn",
        "array_join(segments.text, '') AS text",
        "transform(segments, one -> struct(length(one.text) AS chars, one.loss)) AS mask",
        "get(array_compact(segments.fault), 0) AS fault",
        "segments[0].turn_no = 0 AND ends AS is_whole",
    )


def digest_chats(
    rendered: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse and hash rendered conversations to verify the training text and loss mask.

    ``turns_sha256`` hashes each turn's role and text as parsed from the markers, each followed by a
    newline. ``loss_sha256`` hashes the unescaped text selected by the loss mask. Single-row
    conversations are hashed map-side, so only their digests are shuffled. Hashing is sequential,
    so the rows of a multi-row conversation are streamed through a single task.
    """

    @F.arrow_udf(from_arrow_schema(_DIGEST_SCHEMA))
    def digest_single_row_chats(chats: pa.Array) -> pa.Array:
        digests = [
            _compute_digest([chat], template) if chat else None
            for chat in chats.to_pylist()
        ]
        return pa.array(digests, pa.struct(_DIGEST_SCHEMA))

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        conversations = itertools.groupby(rows, lambda row: row["conv_id"])
        digests = (
            _finalize_digest(conv_rows, template) for _, conv_rows in conversations
        )
        for digest_batch in itertools.batched(digests, 4096):
            yield pa.RecordBatch.from_pylist(digest_batch, _DIGEST_SCHEMA)

    chat = F.struct("conv_id", "text", "mask", "fault")
    is_whole = F.col("is_whole")
    prehashed = rendered.select(
        "conv_id",
        "first_turn",
        digest_single_row_chats(F.when(is_whole, chat)).alias("digest"),
        F.when(~is_whole, chat).alias("part"),
    )
    sorted_parts = prehashed.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_parts.mapInArrow(digest_partition, from_arrow_schema(_DIGEST_SCHEMA))


def _with_turn_order(turns: DataFrame, slice_turns: int) -> DataFrame:
    """Add ``turn_no``, ``state`` (the previous turn's role) and ``is_last`` to each turn."""
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.expr(f"turn DIV {slice_turns}"), F.lit(_LAST_SLICE)).alias(
            "slice"
        ),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    slice_stats = rows.groupBy("conv_id", "slice").agg(
        F.expr("count(*) AS turns"), F.expr("max(struct(turn, role)).role AS last_role")
    )
    conv_window = Window.partitionBy("conv_id").orderBy("slice")
    slice_boundaries = slice_stats.select(
        "conv_id",
        "slice",
        (F.sum("turns").over(conv_window) - F.col("turns")).alias("turns_before"),
        F.lag("last_role").over(conv_window).alias("entry_state"),
        F.lead("slice").over(conv_window).alias("next_slice"),
    ).where("turns_before > 0 OR next_slice IS NOT NULL")
    slice_window = Window.partitionBy("conv_id", "slice").orderBy(
        "turn", "role", "text"
    )
    return rows.join(
        materialize(slice_boundaries), ["conv_id", "slice"], "left"
    ).withColumns(
        {
            "turn_no": F.coalesce("turns_before", F.lit(0))
            + F.row_number().over(slice_window)
            - 1,
            "state": F.coalesce(F.lag("role").over(slice_window), "entry_state"),
            "is_last": F.lead("role").over(slice_window).isNull()
            & F.col("next_slice").isNull(),
        }
    )


def _escape_text(text: Column, template: ChatTemplate) -> Column:
    text = F.replace(text, F.lit(ESCAPE), F.lit(2 * ESCAPE))
    for marker in sorted(template.markers):
        text = F.replace(text, F.lit(marker), F.lit(marker[0] + ESCAPE + marker[1:]))
    return text


def _finalize_digest(rows: Iterator[dict], template: ChatTemplate) -> dict:
    """Return a single-row conversation's precomputed digest, or compute one from all parts."""
    first_row = next(rows)
    parts = (row["part"] for row in itertools.chain([first_row], rows))
    return first_row["digest"] or _compute_digest(parts, template)


def _compute_digest(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    fault = None
    for part in parts:
        for role, text in template.read_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        offsets = itertools.accumulate(
            (segment["chars"] for segment in part["mask"]), initial=0
        )
        for segment, (start, end) in zip(part["mask"], itertools.pairwise(offsets)):
            if segment["loss"]:
                text = unescape(part["text"][start:end])
                loss_hash.update(text.encode())
                loss_chars += len(text)
        formatted_chars += len(part["text"])
        fault = fault or part["fault"]
    return {
        "conv_id": part["conv_id"],
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "fault": fault,
    }
