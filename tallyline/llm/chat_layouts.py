"""Normalise chat records from different JSON layouts into a common list of turns.

A record's *fingerprint* is a hash of its nested field paths, such as ``messages[].content``. The first time
a task sees a fingerprint, it selects the layout that covers the most of those paths. Layouts are declarative:
they specify the paths to roles and texts, and the Spark extraction expression is derived from them.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    nullif,
    row_number,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from tallyline.operators.ordered import with_running_aggregates
from tallyline.plans.side_data import collect_side_table

TURNS_TYPE = "array<struct<role: string, text: string>>"

_ARRAY_PATH_MARKER = "[]."
_MAX_TURNS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Turn:
    """A fixed-role turn read from ``path``. Any text at ``addition`` is appended after a blank line.

    An ``optional`` turn is omitted if its text is missing or null.
    """

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    def paths(self) -> set[str]:
        return {self.path, self.addition} - {None}

    def fits(self, paths: frozenset[str]) -> bool:
        return self.optional or self.path in paths

    def read(self, record: Column) -> Column:
        text = _extract_text(record, self.path)
        extra_texts = (
            [nullif(_extract_text(record, self.addition), lit(""))]
            if self.addition
            else []
        )
        turn = array(_build_turn(lit(self.role), concat_ws("\n\n", text, *extra_texts)))
        return (
            when(text.isNull(), array().cast(TURNS_TYPE)).otherwise(turn)
            if self.optional
            else turn
        )


@dataclass(frozen=True)
class Messages:
    """One turn per element of the array at ``path``, using the first non-null of ``texts``. Roles may be remapped."""

    path: str
    role: str
    texts: Sequence[str]
    renamed: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        return {
            f"{self.path}{_ARRAY_PATH_MARKER}{subpath}"
            for subpath in (self.role, *self.texts)
        }

    def fits(self, paths: frozenset[str]) -> bool:
        return any(
            f"{self.path}{_ARRAY_PATH_MARKER}{subpath}" in paths
            for subpath in self.texts
        )

    def read(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _extract_text(message, self.role)
            mapped_roles = (when(role == old, new) for old, new in self.renamed.items())
            return _build_turn(
                coalesce(*mapped_roles, role),
                coalesce(*(_extract_text(message, subpath) for subpath in self.texts)),
            )

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), to_turn
        )


Layouts = Mapping[str, Sequence[Turn | Messages]]

_SYSTEM = Turn("system", "system", optional=True)

# Layouts commonly used by public chat and instruction datasets.
COMMON_LAYOUTS: Layouts = {
    "messages": (_SYSTEM, Messages("messages", "role", ["content[].text", "content"])),
    "speakers": (
        _SYSTEM,
        Messages(
            "conversations", "from", ["value"], {"human": "user", "gpt": "assistant"}
        ),
    ),
    "contents": (
        Messages("contents", "role", ["parts[].text"], {"model": "assistant"}),
    ),
    "instruction": (
        _SYSTEM,
        Turn("user", "instruction", addition="input"),
        Turn("assistant", "output"),
    ),
    "prompt": (_SYSTEM, Turn("user", "prompt"), Turn("assistant", "completion")),
    "question": (
        _SYSTEM,
        Turn("user", "question", addition="context"),
        Turn("assistant", "answer"),
    ),
}


def with_turns(records: DataFrame, layouts: Layouts = COMMON_LAYOUTS) -> DataFrame:
    """Add or replace the ``fingerprint``, ``layout`` and ``turns`` columns, derived from the JSON in ``record``.

    Fields that a layout does not reference are ignored, and ties between layouts go to the first. A null role or
    text becomes an empty string. Records that match no layout get a null layout and null turns; count them by
    fingerprint to find missing layouts. Null or malformed records also get a null fingerprint.
    """

    @arrow_udf("fingerprint string, layout string")
    def detect_layout(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        layout_cache: dict[str | None, str | None] = {}
        for batch in batches:
            fingerprints = []
            for record in batch:
                fingerprint, paths = _fingerprint(record.as_py())
                if fingerprint not in layout_cache:
                    layout_cache[fingerprint] = _select_layout(layouts, paths)
                fingerprints.append(fingerprint)
            columns = [
                pa.array(values, pa.string())
                for values in (fingerprints, map(layout_cache.get, fingerprints))
            ]
            yield pa.StructArray.from_arrays(columns, ["fingerprint", "layout"])

    json_col = make_valid_utf8("record")
    detected = detect_layout(json_col)
    columns = {
        "fingerprint": detected["fingerprint"],
        "layout": detected["layout"],
        "turns": try_parse_json(json_col),
    }
    turn_exprs = (
        when(
            col("layout") == name, concat(*(spec.read(col("turns")) for spec in specs))
        )
        for name, specs in layouts.items()
    )
    return records.withColumns(columns).withColumn("turns", coalesce(*turn_exprs))


def collect_turns(
    df: DataFrame, most_turns: int = 256, task_turns: int = _MAX_TURNS_PER_TASK
) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into rows of ``conv_id``, ``part`` and ``turns``.

    Conversations are split into parts of at most ``most_turns`` turns, numbered from 0. Every row becomes a turn,
    including duplicates. Turns are ordered by ``turn`` (nulls last), then by role and text, where nulls become
    empty strings. Rows with a null ``conv_id`` are dropped, and other columns are ignored.

    Conversations with more than ``task_turns`` turns are sorted across multiple tasks. This does not affect the result.
    """
    message = _build_turn(col("role"), col("text")).alias("said")
    turns = df.where("conv_id IS NOT NULL").select(
        "conv_id", isnull("turn").alias("unnumbered"), "turn", message
    )
    order_cols = ["unnumbered", "turn", "said"]
    oversized_ids = find_oversized_conversations(df, task_turns)
    is_oversized = col("conv_id").isin(oversized_ids)

    position = row_number().over(Window.partitionBy("conv_id").orderBy(*order_cols))
    parts = _collect_turns_by_part(
        turns.where(~is_oversized).withColumn("place", position), most_turns
    )
    if not oversized_ids:
        return parts
    numbered_turns = with_running_aggregates(
        turns.where(is_oversized).withColumn("place", lit(1)),
        ["conv_id"],
        order_cols,
        {"place": F.sum},
    )
    return parts.union(_collect_turns_by_part(numbered_turns, most_turns))


def find_oversized_conversations(
    df: DataFrame, task_turns: int = _MAX_TURNS_PER_TASK
) -> list[int]:
    """Return the IDs with more than ``task_turns`` rows. ``collect_turns`` spreads only these across partitions."""
    turn_counts = df.where("conv_id IS NOT NULL").groupBy("conv_id").count()
    return [
        row.conv_id
        for row in collect_side_table(turn_counts.where(col("count") > task_turns))
    ]


def _collect_turns_by_part(numbered_turns: DataFrame, most_turns: int) -> DataFrame:
    parts = numbered_turns.groupBy(
        "conv_id", expr(f"(place - 1) div {most_turns} AS part")
    )
    return parts.agg(
        sort_array(collect_list(struct("place", "said")))["said"].alias("turns")
    )


def _build_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at ``path``. If the path traverses an array, join the elements' texts with newlines."""
    array_path, marker, subpath = path.partition(_ARRAY_PATH_MARKER)
    if not marker:
        return try_variant_get(value, f"$.{path}", "string")
    elements = try_variant_get(value, f"$.{array_path}", "array<variant>")
    return array_join(
        transform(elements, lambda element: _extract_text(element, subpath)), "\n"
    )


def _fingerprint(record: str | None) -> tuple[str | None, frozenset[str]]:
    try:
        paths = frozenset(_iter_field_paths(json.loads(record or ""), ""))
    except (ValueError, RecursionError):
        return None, frozenset()
    return (
        hashlib.blake2b(json.dumps(sorted(paths)).encode(), digest_size=8).hexdigest(),
        paths,
    )


def _iter_field_paths(value: object, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _iter_field_paths(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_field_paths(child, f"{path}[]")
    else:
        yield path


def _select_layout(layouts: Layouts, paths: frozenset[str]) -> str | None:
    candidates = [
        name
        for name, specs in layouts.items()
        if all(spec.fits(paths) for spec in specs)
    ]
    return max(
        candidates,
        key=lambda name: sum(len(spec.paths() & paths) for spec in layouts[name]),
        default=None,
    )
