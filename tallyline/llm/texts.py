"""Convert texts to numpy arrays of bytes, code points, word hashes and character n-gram hashes.

These arrays use dozens of times more memory than the source text. A task therefore processes one *batch* of
texts at a time, and splits long texts into *chunks* at word boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyline.llm.ragged import Ragged

SPACE = ord(" ")

_SLICE_BYTES = 256 * 1024
_PIECE_BYTES = 256 * 1024
_ROW_OVERHEAD_BYTES = 64

# The multipliers of the SplitMix64 finalizer, and 2**32 divided by the golden ratio.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
GOLDEN_RATIO_32 = 0x9E3779B1


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def text_columns(schema: str, compute: Callable[[pa.Array], list]) -> dict[str, Column]:
    """Build the ``schema`` columns with an Arrow UDF. ``compute`` maps a batch of texts to one array per column."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def to_struct_array(columns: list) -> pa.StructArray:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(struct_type)
    def compute_columns(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct_array(compute(batch)) for batch in slices(texts)]
        )

    struct_col = compute_columns(sanitised_text())
    return {name: struct_col[name] for name in struct_type.names}


def with_text_columns(
    docs: DataFrame, schema: str, compute: Callable[[pa.Array], list]
) -> DataFrame:
    """Add the columns from ``text_columns``, replacing any existing columns with the same names."""
    return docs.withColumns(text_columns(schema, compute))


def slices(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Split an array into batches of whole texts, each at most ``size`` bytes plus one text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    split_points = np.flatnonzero(np.diff(cumulative_bytes // size)) + 1
    return (
        texts[start:end]
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def chunk_texts(texts: pa.Array, more_words: int = 0) -> Iterable[pa.Array]:
    """Split texts into chunks, returning one array per chunk index. Shorter texts are padded with empty chunks.

    Chunks end just before a word, so a run without whitespace is never split. Each chunk is then extended to
    overlap the following chunks by ``more_words`` words.
    """
    text_bytes = utf8_bytes(texts)
    if text_bytes.lengths().max(initial=0) <= _PIECE_BYTES:
        return [texts]
    pattern = re.compile(
        rb"(.{1,%d}\S*\s*)(?=((?:\S+\s*){0,%d}))" % (_PIECE_BYTES, more_words),
        re.DOTALL,
    )
    chunks_by_text = [
        (match[1] + match[2] for match in pattern.finditer(text)) for text in text_bytes
    ]
    return (
        pa.array(chunks, pa.string())
        for chunks in zip_longest(*chunks_by_text, fillvalue=b"")
    )


def utf8_bytes(texts: pa.Array) -> Ragged:
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> Ragged:
    decoded = str(utf8_bytes(texts).values, "utf-8")
    return Ragged.of_lengths(
        np.frombuffer(decoded.encode("utf-32-le"), "<u4"),
        pc.utf8_length(texts).to_numpy(),
    )


def is_whitespace(chars: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (chars == SPACE) | ((chars >= ord("\t")) & (chars <= ord("\r")))


def collapse_whitespace(chars: Ragged) -> tuple[Ragged, np.ndarray]:
    """Collapse each whitespace run to one space. Also return each retained value's index in ``chars.values``."""
    is_space = is_whitespace(chars.values)
    follows_space = np.append(False, is_space)
    follows_space[chars.offsets] = False
    indices = np.flatnonzero(~(is_space & follows_space[:-1]))
    normalised = np.where(is_space, chars.values.dtype.type(SPACE), chars.values)
    return Ragged(normalised[indices], np.searchsorted(indices, chars.offsets)), indices


def is_letter(chars: np.ndarray) -> np.ndarray:
    alphabet = np.arange(chars.max(initial=0) + 1, dtype=np.uint32)
    return np.char.isalpha(alphabet.view("U1")).take(chars)


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    numbers = (numbers ^ (numbers >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    numbers = (numbers ^ (numbers >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return numbers ^ (numbers >> 31)


class Words:
    """The words in a batch of texts, defined as runs where ``in_word`` is true. A word never spans two texts."""

    def __init__(self, chars: Ragged, in_word: np.ndarray) -> None:
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[chars.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        self._spellings = Ragged.of_lengths(chars.values[in_word], ends - starts + 1)
        self._offsets = np.searchsorted(starts, chars.offsets)

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> Words:
        text_bytes = utf8_bytes(texts)
        return cls(text_bytes, ~is_whitespace(text_bytes.values))

    def counts(self) -> np.ndarray:
        return np.diff(self._offsets)

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word, with one row per text."""
        char_hashes = self._addends(self._spellings.places())
        return Ragged(
            mix64(np.add.reduceat(char_hashes, self._spellings.offsets[:-1])),
            self._offsets,
        )

    def stems(self, shortest: int, longest: int) -> Ragged:
        """Hash each word prefix of length ``shortest`` to ``longest`` inclusive, using the same hash as for words."""
        positions = self._spellings.places()
        prefix_sums = np.append(np.uint64(0), np.cumsum(self._addends(positions)))
        ends = np.flatnonzero((positions >= shortest - 1) & (positions < longest))
        prefix_hashes = mix64(
            prefix_sums[ends + 1] - prefix_sums[ends - positions[ends]]
        )
        return Ragged(
            prefix_hashes, np.searchsorted(ends, self._spellings.offsets[self._offsets])
        )

    def _addends(self, positions: np.ndarray) -> np.ndarray:
        return mix64(((positions + 1) << 32).view(np.uint64) | self._spellings.values)


def word_hashes(texts: pa.Array) -> Ragged:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    return Ragged.joined(
        Words.between_blanks(pc.ascii_lower(chunk)).hashes()
        for chunk in chunk_texts(texts)
    )


def word_counts(texts: pa.Array) -> np.ndarray:
    return sum(Words.between_blanks(chunk).counts() for chunk in chunk_texts(texts))


def character_ngrams(chars: Ragged, in_word: np.ndarray, orders: range) -> Ragged:
    """Return 32-bit hashes of each word's character n-grams, after padding the word with one space on each side."""
    padded = chars.with_values(
        np.where(in_word, chars.values, np.uint32(SPACE))
    ).padded(SPACE, 1, 1)
    size = len(padded.values)
    lookahead = np.pad(padded.values, (0, orders.stop), constant_values=SPACE)
    is_word_char = lookahead != SPACE

    hashes = np.empty((size, len(orders)), np.uint32)
    valid = np.empty((size, len(orders)), bool)
    rolling_hash = np.zeros(size, np.uint32)
    within_word = is_word_char[:size]
    for order in range(1, orders.stop):
        rolling_hash = (rolling_hash ^ lookahead[order - 1 :][:size]) * np.uint32(
            GOLDEN_RATIO_32
        )
        rolling_hash ^= rolling_hash >> 15
        if order == 2:
            within_word = within_word | is_word_char[1:][:size]
        elif order > 2:
            within_word = within_word & is_word_char[order - 2 :][:size]
        if order in orders:
            hashes[:, order - orders.start], valid[:, order - orders.start] = (
                rolling_hash,
                within_word,
            )
    return Ragged(hashes.ravel(), padded.offsets * len(orders)).where(valid.ravel())
