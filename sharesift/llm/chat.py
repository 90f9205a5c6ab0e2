"""Format conversations for fine-tuning using only built-in Spark functions.

A template defines each role's markers and a finite-state machine that validates turn order. The state
is the role of the previous turn, and each role lists the states it may follow.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, LOST = "(start)", "(unknown role)"
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class Role:
    """A role's markers, the states it may follow, and whether its text is included in the training loss."""

    opens: str
    closes: str
    follows: tuple[str, ...]
    is_learned: bool = False
    may_end: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Format for rendering conversations as text.

    Turns with an undeclared role are kept. The three ``unknown`` markers go before the role name,
    between the name and the text, and after the text. ``learns_closing`` also includes the closing
    marker of ``is_learned`` roles in the loss, which teaches the model when to stop.
    """

    begins: str
    roles: Mapping[str, Role]
    unknown: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    learns_closing: bool = False

    def __post_init__(self) -> None:
        for marker in self.markers:
            if not re.fullmatch(r"[^\w&#;][^&#;]*", marker):
                raise ValueError(
                    f"{marker!r} must start with punctuation and hold none of & # ;"
                )
            for other in self.markers:
                suffixes = (marker[i:] for i in range(marker == other, len(marker)))
                if any(
                    other.startswith(suffix) or suffix.startswith(other)
                    for suffix in suffixes
                ):
                    raise ValueError(
                        f"{marker!r} and {other!r} can overlap, so a text could forge one"
                    )
        if len(set(self.openers)) < len(self.openers):
            raise ValueError("each role needs an opening marker of its own")

    @property
    def openers(self) -> list[str]:
        """The markers that start a turn."""
        return [*(role.opens for role in self.roles.values()), self.unknown[0]]

    @property
    def markers(self) -> list[str]:
        """All control strings."""
        closers = (role.closes for role in self.roles.values())
        return sorted({self.begins, *self.openers, *closers, *self.unknown} - {""})

    def escape(self, text: Column) -> Column:
        """Escape ``&`` and the first character of each control string as entities, e.g. ``&#91;INST]``."""
        text = F.replace(text, F.lit("&"), F.lit("&#38;"))
        for char in self._first_characters():
            suffix_pattern = "|".join(
                re.escape(marker[1:]) for marker in self.markers if marker[0] == char
            )
            text = F.regexp_replace(
                text, f"{re.escape(char)}(?={suffix_pattern})", f"&#{ord(char)};"
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        for char in [*self._first_characters(), "&"]:
            text = F.replace(text, F.lit(f"&#{ord(char)};"), F.lit(char))
        return text

    def _first_characters(self) -> list[str]:
        return sorted({marker[0] for marker in self.markers})


INSTRUCT_TEMPLATE = ChatTemplate(
    begins="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]", follows=(START,)),
        "user": Role("[INST]", "[/INST]", follows=(START, "system", "assistant")),
        "assistant": Role(
            "[ANSWER]", "</s>", follows=("user", "tool"), is_learned=True, may_end=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", follows=("assistant", "tool")),
    },
)


def build_chat_segments(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Expand (conv_id, turn, role, text) rows into one row per marker or escaped text.

    The result has ``conv_id``, ``part``, ``n_parts``, the turn's zero-based ``position``, ``segment``
    (0 opening, 1 text, 2 closing), ``role``, ``text``, ``loss`` and the turn's ``fault``: null,
    ``unknown_role``, ``out_of_order`` or ``unfinished``. Invalid turns are still formatted.
    Each range of ``turns_per_part`` turn numbers forms a part, and parts are processed separately.

    Null roles and texts become empty strings, null turns sort last, and null IDs form one conversation.
    Rows with the same turn number are all kept, ordered by role and then text. Other columns are
    ignored. Empty input produces empty output.
    """
    role, state = F.col("role"), F.col("state")
    roles = template.roles.items()
    allowed_states = _literal_map({name: list(spec.follows) for name, spec in roles})[
        role
    ]
    validation_error = (
        F.when(~role.isin(*template.roles), "unknown_role")
        .when(~F.array_contains(allowed_states, state), "out_of_order")
        .when(
            F.col("is_last")
            & ~role.isin([name for name, spec in roles if spec.may_end]),
            "unfinished",
        )
    )
    unknown_opening = F.concat(
        F.lit(template.unknown[0]), template.escape(role), F.lit(template.unknown[1])
    )
    opening = F.concat(
        F.when(F.col("position") == 0, template.begins).otherwise(""),
        F.coalesce(
            _literal_map({name: spec.opens for name, spec in roles})[role],
            unknown_opening,
        ),
    )
    closers = _literal_map({name: spec.closes for name, spec in roles})
    in_loss = role.isin([name for name, spec in roles if spec.is_learned])
    segments = [
        (opening, F.lit(False)),
        (template.escape(F.col("text")), in_loss),
        (
            F.coalesce(closers[role], F.lit(template.unknown[2])),
            in_loss & F.lit(template.learns_closing),
        ),
    ]
    structs = (
        F.struct(F.lit(index).alias("segment"), text.alias("text"), loss.alias("loss"))
        for index, (text, loss) in enumerate(segments)
    )
    return _with_states(turns, template, turns_per_part).select(
        "conv_id",
        "part",
        "n_parts",
        "position",
        "role",
        validation_error.alias("fault"),
        F.inline(F.array(*structs)),
    )


def _with_states(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Add each turn's position and the state machine's state before that turn."""
    normalized = turns.select(
        "conv_id",
        F.expr(f"turn div {turns_per_part:d}").alias("part"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn(
        "state_after",
        F.when(F.col("role").isin(*template.roles), F.col("role")).otherwise(LOST),
    )

    # A header row per part carries the state and turn offset from earlier parts, which avoids a join.
    conv_window = Window.partitionBy("conv_id")
    ordered_conv_window = conv_window.orderBy(F.asc_nulls_last("part"))
    headers = (
        normalized.groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("size"),
            F.max(F.struct("turn", "role", "state_after")).alias("last"),
        )
        .select(
            "conv_id",
            "part",
            F.lag("last.state_after", default=START)
            .over(ordered_conv_window)
            .alias("state_after"),
            F.struct(
                (F.sum("size").over(ordered_conv_window) - F.col("size")).alias(
                    "earlier"
                ),
                F.sum("size").over(conv_window).alias("n_turns"),
                F.count("*").over(conv_window).alias("n_parts"),
            ).alias("lead"),
        )
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy(
        F.isnull("lead"), "turn", "role", "text"
    )
    header = F.first("lead").over(part_window)
    position = header["earlier"] + F.row_number().over(part_window) - 2
    return (
        normalized.unionByName(headers, allowMissingColumns=True)
        .withColumns(
            {
                "state": F.lag("state_after").over(part_window),
                "position": position,
                "is_last": position == header["n_turns"] - 1,
                "n_parts": header["n_parts"],
            }
        )
        .where(F.isnull("lead"))
    )


def render_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each part's segments into ``text``, with ``n_turns``, ``n_faults`` and ``loss_spans``.

    Each span has a zero-based ``start`` and a ``length``, in code points. Concatenating the parts
    in order, nulls last, gives the full text of a conversation.
    """
    part_window = Window.partitionBy("conv_id", "part").orderBy("position", "segment")
    length = F.length("text")
    span = F.struct(
        (F.sum(length).over(part_window) - length).alias("start"),
        length.alias("length"),
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("position", "segment", "text"))
    )
    return (
        segments.withColumn("span", span)
        .groupBy("conv_id", "part", "n_parts")
        .agg(
            F.array_join(sorted_segments["text"], "").alias("text"),
            F.sort_array(F.collect_list(F.when(F.col("loss"), F.col("span")))).alias(
                "loss_spans"
            ),
            F.count_if(F.col("segment") == 0).alias("n_turns"),
            F.count(F.when(F.col("segment") == 0, F.col("fault"))).alias("n_faults"),
        )
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Parse rendered text back into an array of (role, text) structs."""
    opener, separator, closer = template.unknown

    def parse_turn(raw_turn: Column) -> Column:
        def strip_markers(prefix: str, suffix: str) -> Column:
            return F.substring(
                raw_turn,
                len(prefix) + 1,
                F.length(raw_turn) - len(prefix) - len(suffix),
            )

        def make_turn(role: Column, content: Column) -> Column:
            return F.struct(
                role.alias("role"), template.unescape(content).alias("text")
            )

        role_cases = (
            F.when(
                raw_turn.startswith(spec.opens),
                make_turn(F.lit(name), strip_markers(spec.opens, spec.closes)),
            )
            for name, spec in template.roles.items()
        )
        name, content = (
            F.substring_index(strip_markers(opener, closer), separator, side)
            for side in (1, -1)
        )
        return F.coalesce(*role_cases, make_turn(template.unescape(name), content))

    raw_turns = F.split(text, f"(?={'|'.join(map(re.escape, template.openers))})")
    return F.transform(F.array_remove(raw_turns, template.begins), parse_turn)


def extract_loss_text(
    text: Column, loss_spans: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Return the text covered by ``loss_spans``, concatenated without a separator and unescaped."""
    span_texts = F.transform(
        loss_spans, lambda span: F.substring(text, span["start"] + 1, span["length"])
    )
    return template.unescape(F.array_join(span_texts, ""))


def _literal_map(values: Mapping[str, str | list[str]]) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(values.items())))
