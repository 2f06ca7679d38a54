"""Render conversations as training text with a loss mask, and parse them back into turns."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.reply_trees import BRANCH_KEYS, select_top_branches

INSTRUCTION_MARKERS = {
    "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_CONTROL_STRING = re.compile(r"<[^<>\[&]+>|\[[^\[\]<&]+\]")
# Characters escaped as numeric character references. "&" is last to avoid double unescaping.
_ESCAPED = "<[&"


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that start a conversation and delimit each role's turns.

    Roles missing from `markers` use the three `other_role` delimiters around the role name and
    text. Control strings in message text have their opening bracket escaped to prevent turn
    injection.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=INSTRUCTION_MARKERS.copy
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if not all(map(_CONTROL_STRING.fullmatch, self._controls)):
            raise ValueError("control strings must look like <name> or [name]")
        if len({self.begin, *self._openings}) != len(self._openings) + 1:
            raise ValueError("every role needs an opening of its own")

    def escape(self, text: Column) -> Column:
        """Escape control strings, and any ampersand that would be read as an escape sequence."""
        codes = "|".join(str(ord(character)) for character in _ESCAPED)
        text = F.regexp_replace(text, f"&(?=#(?:{codes});)", _to_char_reference("&"))
        for control in dict.fromkeys(self._controls):
            text = F.replace(
                text,
                F.lit(control),
                F.lit(_to_char_reference(control[0]) + control[1:]),
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        for character in _ESCAPED:
            text = F.replace(
                text, F.lit(_to_char_reference(character)), F.lit(character)
            )
        return text

    def enclosure(self, role: Column) -> Column:
        """Return the opening and closing delimiters for `role` as a two-element array."""
        opening, separator, closing = map(F.lit, self.other_role)
        cases = [
            F.when(role == name, F.lit(list(pair)))
            for name, pair in self.markers.items()
        ]
        return F.coalesce(
            *cases, F.array(F.concat(opening, self.escape(role), separator), closing)
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into its original (role, text) turns."""
        closings = [
            closing for *_, closing in (*self.markers.values(), self.other_role)
        ]
        pattern = f"(?s)({_build_alternation(self._openings)})(.*?)(?:{_build_alternation(closings)})"
        separator = self.other_role[1]

        def parse_turn(turn: Column) -> Column:
            body = F.regexp_extract(turn, pattern, 2)
            cases = [
                F.when(turn.startswith(x[0]), name) for name, x in self.markers.items()
            ]
            return F.struct(
                F.coalesce(
                    *cases, self.unescape(F.substring_index(body, separator, 1))
                ).alias("role"),
                self.unescape(F.substring_index(body, separator, -1)).alias("text"),
            )

        return F.transform(
            F.regexp_extract_all(formatted, F.lit(pattern), 0), parse_turn
        )

    def read_trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each span in the loss mask."""

        def extract_span(utf32: Column, span: Column) -> Column:
            # Include the preceding character so a leading U+FEFF is not read as a byte order mark.
            span_bytes = F.substring(utf32, 4 * span.start - 3, 4 * span.length + 4)
            return self.unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

        # UTF-32 is fixed-width, so spans can be sliced by byte offset without scanning the prefix.
        encoded = F.array(F.encode(formatted, "UTF-32"))
        return F.transform(
            encoded,
            lambda utf32: F.transform(loss_spans, lambda x: extract_span(utf32, x)),
        )[0]

    @property
    def _openings(self) -> list[str]:
        return [opening for opening, *_ in (*self.markers.values(), self.other_role)]

    @property
    def _controls(self) -> list[str]:
        return [
            self.begin,
            *(x for pair in self.markers.values() for x in pair),
            *self.other_role,
        ]


def format_reply_trees(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), per_tree: int = 1
) -> DataFrame:
    """Format each branch that `select_top_branches` selects from `messages` as one conversation.

    Returns one row per branch: conv_id, branch_rank, branch_score, the `formatted` text, and
    `loss_spans`, the zero-based start and length in code points of each trained-role message.
    Null roles and texts are written as empty strings, and text is never truncated. See
    `select_top_branches` for how other malformed rows are handled.
    """
    branches = select_top_branches(messages, per_tree).withColumn("part", F.lit(0))
    return _formatted_parts(branches, template).drop("part")


def format_in_parts(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    per_tree: int = 1,
    part_turns: int = 256,
) -> DataFrame:
    """Format branches of any length like `format_reply_trees`, one row per `part_turns` turns.

    Concatenating the texts in zero-based `part` order gives the full conversation. Each part holds
    complete turns and its `loss_spans` are relative to its own start, so no task needs to hold
    more than one part.
    """
    if part_turns < 1:
        raise ValueError(f"a part holds at least one turn, not {part_turns}")
    part = F.call_function("div", F.col("position"), F.lit(part_turns))
    return _formatted_parts(
        select_top_branches(messages, per_tree).withColumn("part", part), template
    )


def _formatted_parts(branches: DataFrame, template: ChatTemplate) -> DataFrame:
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    begin = F.when(F.col("part") == 0, template.begin).otherwise("")
    opening = F.col("enclosure")[0]
    closing = F.col("enclosure")[1]
    part_window = Window.partitionBy("conv_id", "branch_rank", "part").orderBy(
        "position"
    )
    cumulative_length = F.sum(F.length("turn")).over(part_window)
    length = F.length("text").cast("long")
    start = F.length(begin) + cumulative_length - F.length(closing) - length
    span = F.struct(start.alias("start"), length.alias("length"))
    turns = F.array_sort(F.collect_list(F.struct("position", "turn")))["turn"]
    return (
        branches.withColumns(
            {"enclosure": template.enclosure(role), "text": template.escape(text)}
        )
        .withColumn("turn", F.concat(opening, "text", closing))
        .withColumn("span", F.when(role == template.trained_role, span))
        .groupBy(*BRANCH_KEYS, "part")
        .agg(
            F.concat(begin, F.array_join(turns, "")).alias("formatted"),
            F.array_sort(F.collect_list("span")).alias("loss_spans"),
        )
    )


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _build_alternation(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))
