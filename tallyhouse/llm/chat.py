"""Format conversations as training text with a loss mask, using only Spark expressions.

Consecutive turns with the same role are merged into a block, in which each text keeps its own marker::

    <turn>user<text>Hello.<text>Anyone there?</turn><turn>assistant<text>Yes.</turn>

A marker inside a role or text is escaped with a backslash after its first character, and an already escaped marker
gets an extra backslash. All other content is unchanged, so every turn round-trips exactly.
"""

from collections.abc import Collection
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import (
    let,
    array_indices,
    prefix_scan,
    span,
    extract_substrings,
)
from tallyhouse.llm.frames import text_or_empty


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that open a block, prefix each of its texts and close it."""

    opening: str = "<turn>"
    text: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        first_char = self.opening[:1]
        if any(
            len(marker) < 2 or marker.rfind(first_char) != 0 or "\\" in marker
            for marker in markers
        ):
            raise ValueError(
                "Markers start with the same character, hold it only there and hold no backslash."
            )
        if sum(
            marker.startswith(other) for marker in markers for other in markers
        ) > len(markers):
            raise ValueError("No marker may start with another.")

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, f"({_escape_regex(self.opening[0])})(?={self._rest})", r"$1\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, rf"({_escape_regex(self.opening[0])})\\(?={self._rest})", "$1"
        )

    @property
    def _rest(self) -> str:
        return (
            r"\\*+(?:"
            + "|".join(_escape_regex(marker[1:]) for marker in astuple(self))
            + ")"
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Aggregate rows of turn, role and text into one row per ``conv_id`` with ``formatted`` text and a ``loss_mask``.

    The mask lists the code point spans of the trained roles' texts, excluding markers. ``turns_per_part`` splits
    conversations at multiples of that turn number and adds a ``part`` column; set it when a conversation may be too
    large for a single row.

    Turns are not deduplicated. A null role or text is treated as empty, null turn numbers sort last, and ties are
    broken by role and text. Rows with a null id form one conversation. Other columns are ignored. Texts are never
    truncated, and empty input returns no rows.
    """
    group_keys = {"conv_id": F.col("conv_id")}
    if turns_per_part:
        group_keys["part"] = F.floor(F.col("turn") / turns_per_part)
    turn = F.struct(
        F.isnull("turn").alias("last"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    grouped = turns.groupBy(*(key.alias(name) for name, key in group_keys.items()))
    conversations_df = grouped.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segments = F.transform(
        _merge_consecutive_turns(F.col("turns")),
        lambda block: _render_block_segments(block, template, trained_roles),
    )
    return conversations_df.select(
        *group_keys, F.flatten(segments).alias("pieces")
    ).select(
        *group_keys,
        F.concat_ws("", "pieces.text").alias("formatted"),
        _build_loss_mask(F.col("pieces")).alias("loss_mask"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into the role and text of each original turn."""

    def parse_block(fields: Column) -> Column:
        role = template.unescape(F.substr(fields[0], F.lit(len(template.opening) + 1)))
        texts = F.slice(fields, 2, F.size(fields))
        return F.transform(
            texts,
            lambda text: F.struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    blocks = F.split(formatted, _escape_regex(template.closing))
    return F.flatten(
        F.transform(
            blocks,
            lambda block: let(
                F.split(block, _escape_regex(template.text)), parse_block
            ),
        )
    )


def extract_masked_text(
    formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""
    return F.concat_ws(
        "", F.transform(extract_substrings(formatted, loss_mask), template.unescape)
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Return one struct of ``role`` and ``texts`` for each run of turns with the same role."""

    def build_block(start: Column, end: Column) -> Column:
        texts = F.slice(turns, start + 1, end - start)["text"]
        return F.struct(turns[start]["role"].alias("role"), texts.alias("texts"))

    def build_blocks(starts: Column) -> Column:
        return F.zip_with(
            starts,
            F.array_append(F.slice(starts, 2, F.size(starts)), F.size(turns)),
            build_block,
        )

    return let(
        F.filter(
            array_indices(turns),
            lambda i: ~turns[i]["role"].eqNullSafe(F.get(turns, i - 1)["role"]),
        ),
        build_blocks,
    )


def _render_block_segments(
    block: Column, template: ChatTemplate, trained_roles: Collection[str]
) -> Column:
    """Render a block as text segments, flagging those that belong in the loss mask as ``trained``."""

    def build_segment(text: Column, is_trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(is_trained).alias("trained"))

    def render_turn(text: Column) -> Column:
        return F.array(
            build_segment(F.lit(template.text)),
            build_segment(template.escape(text), block["role"].isin(*trained_roles)),
        )

    header = build_segment(
        F.concat(F.lit(template.opening), template.escape(block["role"]))
    )
    body = F.flatten(F.transform(block["texts"], render_turn))
    return F.concat(
        F.array(header), body, F.array(build_segment(F.lit(template.closing)))
    )


def _build_loss_mask(segments: Column) -> Column:
    trained_indices = F.filter(
        array_indices(segments), lambda i: segments[i]["trained"]
    )
    segment_offsets = prefix_scan(
        F.transform(segments, lambda segment: F.length(segment["text"]))
    )
    return let(
        segment_offsets,
        lambda offsets: F.transform(
            trained_indices, lambda i: span(offsets[i], offsets[i + 1])
        ),
    )


def _escape_regex(text: str) -> str:
    return rf"\Q{text}\E"
