"""Render conversations as training text with round-trip validation, using only DataFrame functions.

Turns are first rendered without escaping and parsed back. If the parsed turns differ from the input, their content
conflicts with the template grammar, so the escape level is raised until the round trip succeeds. This leaves ordinary
text unchanged and prevents message content from injecting turn boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    format_string,
    get,
    isnull,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from siftwell.operators.joins import join_small_side
from siftwell.sources.scratch import materialize

# Level 0 escapes nothing. Level 1 escapes complete control strings and text that looks like an escape sequence.
# Level 2 also escapes every character that can start or end a control string.
_ESCAPE_LEVELS = (0, 1, 2)
_ESCAPE = "&"


@dataclass(frozen=True)
class Template:
    """A chat template whose control strings are reserved for delimiting turns.

    `markers` maps each role to its opening and closing strings. Any other role is rendered as `other[0]`, the role,
    `other[1]`, the text and `other[2]`. Characters are escaped as `&<decimal code point>;`.
    """

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    loss_role: str = "assistant"

    def __post_init__(self) -> None:
        if not all(self._controls()) or set(self._edges()) & set(
            f"{_ESCAPE};0123456789"
        ):
            raise ValueError(
                "a control string cannot be empty, or begin or end with a character of an escape"
            )
        if self.loss_role not in self.markers:
            raise ValueError(f"the role {self.loss_role} needs markers of its own")

    def render(self, turn: Column) -> Column:
        """Render a struct of `role` and `text` as a string, without escaping."""
        role, text = turn["role"], turn["text"]
        rendered = concat(
            lit(self.other[0]), role, lit(self.other[1]), text, lit(self.other[2])
        )
        for role_name, (prefix, suffix) in self.markers.items():
            rendered = when(
                role == role_name, concat(lit(prefix), text, lit(suffix))
            ).otherwise(rendered)
        return rendered

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into unescaped turns. Each opening marker starts a turn; malformed turns are null."""
        prefixes = [self.other[0], *(prefix for prefix, _ in self.markers.values())]
        control_pattern = _alternation_pattern(self._controls())

        def tokenize(segment: Column) -> Column:
            markers = regexp_extract_all(segment, lit(control_pattern), 0)
            return struct(
                markers.alias("markers"),
                split(segment, control_pattern).alias("fields"),
            )

        return transform(
            transform(
                split(rendered, f"(?={_alternation_pattern(prefixes)})"), tokenize
            ),
            self._turn,
        )

    def escape(self, text: Column, level: int) -> Column:
        """Escape reserved strings in the text at the given escape level."""
        if level == 0:
            return text
        code_pattern = "|".join(str(ord(char)) for char in (_ESCAPE, *self._edges()))
        text = regexp_replace(
            text, f"{_ESCAPE}(?=(?:{code_pattern});)", _escape_char(_ESCAPE)
        )
        for reserved in self._controls() if level == 1 else self._edges():
            text = replace(
                text, lit(reserved), lit(_escape_char(reserved[0]) + reserved[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, regardless of the level used."""
        for char in (*self._edges(), _ESCAPE):
            text = replace(text, lit(_escape_char(char)), lit(char))
        return text

    def _turn(self, tokens: Column) -> Column:
        """Parse one turn from its control strings and the fields around them. Return null if it is malformed."""
        markers = tokens["markers"]
        fields = tokens["fields"]
        role = when(markers == lit(list(self.other)), self.unescape(get(fields, 1)))
        for role_name, marker_pair in self.markers.items():
            role = when(markers == lit(list(marker_pair)), role_name).otherwise(role)
        is_well_formed = (
            role.isNotNull() & (fields[0] == "") & (element_at(fields, -1) == "")
        )
        return when(
            is_well_formed,
            struct(
                role.alias("role"), self.unescape(element_at(fields, -2)).alias("text")
            ),
        )

    def _controls(self) -> list[str]:
        return list(
            dict.fromkeys(
                [
                    *self.other,
                    *(marker for pair in self.markers.values() for marker in pair),
                ]
            )
        )

    def _edges(self) -> list[str]:
        return sorted(
            {char for control in self._controls() for char in (control[0], control[-1])}
        )


def conversation_part(turns_per_part: int) -> Column:
    """Return a row's part number within its conversation. Rows with a null turn number go in the last part."""
    return coalesce(expr(f"turn DIV {turns_per_part}"), lit(2**63 - 1))


def format_conversations(
    turns_df: DataFrame, template: Template, turns_per_part: int = 256
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training text, using a single shuffle.

    Returns `conv_id`, `part`, the rendered `text`, its `escape_level`, and `loss_spans`: the `start` (zero-based, in
    code points) and `length` of each message from the template's loss role. Each part covers `turns_per_part` turn
    numbers, which spreads very long conversations across tasks. Concatenating the parts in order gives the full text.

    Null roles and texts are treated as empty strings. Rows with duplicate turn numbers are all kept, ordered by role
    and text, and null turn numbers sort last. Rows with a null `conv_id` form one conversation. The query fails if no
    escape level round-trips exactly, which can only happen with an ambiguous template.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sortable_turn = struct(isnull("turn"), "turn", struct(role, text).alias("content"))
    parts = turns_df.groupBy("conv_id", conversation_part(turns_per_part).alias("part"))
    parts = parts.agg(sort_array(collect_list(sortable_turn))["content"].alias("turns"))

    escape_level = raise_error(
        format_string("the template cannot express conversation %s", "conv_id")
    )
    selected_turns = lit(None)
    for level in reversed(_ESCAPE_LEVELS):
        escaped = _escape_turns(col("turns"), template, level)
        escape_level = when(
            template.parse(_render_turns(escaped, template)) == col("turns"), level
        ).otherwise(escape_level)
        selected_turns = when(col("escape_level") == level, escaped).otherwise(
            selected_turns
        )
    escaped_df = parts.withColumn("escape_level", escape_level).withColumn(
        "escaped", selected_turns
    )
    return escaped_df.select(
        "conv_id",
        "part",
        _render_turns(col("escaped"), template).alias("text"),
        _loss_spans(col("escaped"), template).alias("loss_spans"),
        "escape_level",
    )


def parse_conversations(parts_df: DataFrame, template: Template) -> DataFrame:
    """Add the parsed `turns` and `loss_text`, the unescaped text of the loss spans, to formatted parts."""

    def extract_span_text(span: Column) -> Column:
        return template.unescape(substring("text", span["start"] + 1, span["length"]))

    loss_text = array_join(transform("loss_spans", extract_span_text), "")
    return parts_df.withColumns(
        {"turns": template.parse(col("text")), "loss_text": loss_text}
    )


def conversation_digests(
    turns_df: DataFrame, template: Template, turns_per_part: int = 256
) -> DataFrame:
    """Format conversations and compute checksums of the parsed output for reconciliation with the source.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over each role and text, newline-terminated), `loss_chars` and
    `loss_sha256` (over all text in the loss spans), and `formatted_chars`. Partial SHA-256 digests cannot be merged, so
    multi-part conversations are reassembled after all per-part work. Single-part conversations skip that shuffle.
    """
    keyed_df = turns_df.select(
        "conv_id", "turn", "role", "text", struct("conv_id").alias("conversation")
    )
    multipart_keys_df = materialize(
        keyed_df.where(conversation_part(turns_per_part) != 0)
        .select("conversation")
        .distinct()
    )
    transcript = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )

    def build_parts(how: str) -> DataFrame:
        filtered_df = join_small_side(
            keyed_df, multipart_keys_df, ["conversation"], ["turn"], how
        )
        return parse_conversations(
            format_conversations(filtered_df, template, turns_per_part), template
        ).select(
            "conv_id",
            "part",
            size("turns").cast("bigint").alias("n_turns"),
            array_join(transcript, "").alias("transcript"),
            "loss_text",
            length("text").cast("bigint").alias("formatted_chars"),
        )

    def concat_parts(name: str) -> Column:
        return expr(
            f"array_join(sort_array(collect_list(struct(part, {name}))).{name}, '') AS {name}"
        )

    totals = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    merged_df = (
        build_parts("left_semi")
        .groupBy("conv_id")
        .agg(*totals, concat_parts("transcript"), concat_parts("loss_text"))
    )
    return merged_df.unionByName(build_parts("left_anti").drop("part")).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(transcript, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "formatted_chars",
    )


def _escape_turns(turns: Column, template: Template, level: int) -> Column:
    def escape_turn(turn: Column) -> Column:
        return struct(
            *(
                template.escape(turn[name], level).alias(name)
                for name in ("role", "text")
            )
        )

    return transform(turns, escape_turn)


def _render_turns(turns: Column, template: Template) -> Column:
    return array_join(transform(turns, template.render), "")


def _loss_spans(turns: Column, template: Template) -> Column:
    prefix = template.markers[template.loss_role][0]

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        span = struct(
            (acc["at"] + len(prefix)).alias("start"),
            length(turn["text"]).alias("length"),
        )
        spans = when(
            turn["role"] == template.loss_role, array_append(acc["spans"], span)
        )
        next_offset = acc["at"] + length(template.render(turn))
        return struct(
            next_offset.alias("at"), spans.otherwise(acc["spans"]).alias("spans")
        )

    initial = struct(
        lit(0).alias("at"),
        array().cast("array<struct<start:int,length:int>>").alias("spans"),
    )
    return aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])


def _escape_char(char: str) -> str:
    return f"{_ESCAPE}{ord(char)};"


def _alternation_pattern(strings: list[str]) -> str:
    """Build a longest-match regex alternation. A first-character lookahead skips the alternatives at most positions."""
    first_chars = "".join(sorted({re.escape(string[0]) for string in strings}))
    return f"(?=[{first_chars}])(?:{'|'.join(map(re.escape, sorted(strings, key=len, reverse=True)))})"
