"""Render chat turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    concat,
    instr,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
)

from tallyline.llm.chat_layouts import COMMON_LAYOUTS, Layouts, with_turns

_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``separator``, text, ``closing`` and a newline.

    Text is escaped to prevent turn injection: backslashes are doubled, and a backslash is inserted after the first
    character of any opening or closing marker. Separators within a role are escaped the same way. The loss mask
    covers the text of turns whose role is in ``trained_roles``.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        for marker in (self.opening, self.separator, self.closing):
            overlaps_itself = any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            )
            if len(marker) < 2 or "\\" in marker or overlaps_itself:
                raise ValueError(
                    f"{marker!r} needs two characters, no backslash, and an end unlike its start"
                )

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            return concat(
                self._header(turn), self._escape(turn["text"]), lit(self._footer())
            )

        return make_valid_utf8(array_join(transform(turns, render_turn), ""))

    def loss_spans(self, turns: Column) -> Column:
        """Return the zero-based, half-open code point ranges of the trained roles' text in the rendered output."""

        # Precompute turn lengths, because Spark re-evaluates an expression each time it is used inside a lambda.
        def measure_turn(turn: Column) -> Column:
            header_len = length(make_valid_utf8(self._header(turn)))
            text_len = length(make_valid_utf8(self._escape(turn["text"])))
            return struct(
                turn["role"].alias("role"),
                header_len.alias("header_length"),
                text_len.alias("text_length"),
            )

        def merge_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + turn["header_length"]
            end = start + turn["text_length"]
            extended_spans = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(
                turn["role"].isin(*self.trained_roles), extended_spans
            ).otherwise(acc["spans"])
            return struct(
                (end + len(self._footer())).alias("length"), spans.alias("spans")
            )

        initial = struct(
            lit(0).alias("length"), array().cast(_SPANS_TYPE).alias("spans")
        )
        return aggregate(transform(turns, measure_turn), initial, merge_turn)["spans"]

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text back into turns."""

        def split_turn(rendered_turn: Column) -> Column:
            return _split_once(
                substr(rendered_turn, lit(len(self.opening) + 1)), self.separator
            )

        def to_turn(parts: Column) -> Column:
            return struct(
                unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
            )

        rendered_turns = array_remove(
            split(formatted, _escape_regex(self._footer())), ""
        )
        return transform(transform(rendered_turns, split_turn), to_turn)

    def _header(self, turn: Column) -> Column:
        return concat(
            lit(self.opening),
            self._escape(turn["role"], self.separator),
            lit(self.separator),
        )

    def _footer(self) -> str:
        return f"{self.closing}\n"

    def _escape(self, text: Column, *extra_markers: str) -> Column:
        markers = ("\\", self.opening, self.closing, *extra_markers)
        if any(earlier[:2] in later[1:] for earlier, later in combinations(markers, 2)):
            # Escaping a marker that starts inside another would hide the outer one, so match all in a single pass.
            pattern = "|".join(
                f"{_escape_regex(marker[0])}(?={_escape_regex(marker[1:])})"
                for marker in markers
            )
            return regexp_replace(text, pattern, r"$0\\")
        for marker in markers:
            text = replace(text, lit(marker), lit(f"{marker[0]}\\{marker[1:]}"))
        return text


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Layouts = COMMON_LAYOUTS,
) -> DataFrame:
    """Add or replace the ``with_turns`` columns, the ``formatted`` text and its ``loss_spans``.

    The last two are null for records that match no layout. Empty text from a trained role gets an empty span.
    """
    turns = col("turns")
    columns = {
        "formatted": template.render(turns),
        "loss_spans": template.loss_spans(turns),
    }
    return with_turns(records, layouts).withColumns(columns)


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Return the text covered by the loss mask, concatenated and unescaped.

    Spark resolves an offset by scanning code points from the start of the string. To avoid rescanning a long chat
    for every span, each span is located in ``rest``, the suffix that starts at the previous span.
    """

    def append_span_text(acc: Column) -> Column:
        return array_append(
            acc["earlier"], left(acc["rest"], acc["end"] - acc["start"])
        )

    def merge_span(acc: Column, span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        suffix = substr(acc["rest"], start - acc["start"] + 1)
        rest = when(start >= acc["start"], suffix).otherwise(
            substr(formatted, start + 1)
        )
        return struct(
            append_span_text(acc).alias("earlier"),
            rest.alias("rest"),
            start.alias("start"),
            end.alias("end"),
        )

    empty_array = array().cast("array<string>").alias("earlier")
    initial = struct(
        empty_array, formatted.alias("rest"), lit(0).alias("start"), lit(0).alias("end")
    )
    return unescape(
        array_join(aggregate(spans, initial, merge_span, append_span_text), "")
    )


def unescape(text: Column) -> Column:
    return when(
        text.contains("\\"), regexp_replace(text, r"(?s)\\(.)", "$1")
    ).otherwise(text)


def _split_once(text: Column, separator: str) -> Column:
    """Split on the first separator, or return ``[text]`` if absent. Unlike ``split``, stops decoding at the match."""
    position = instr(text, separator)
    parts = array(left(text, position - 1), substr(text, position + len(separator)))
    return when(position > 0, parts).otherwise(array(text))


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches ``text`` literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)
