"""Encode texts using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyline.llm.ragged import Ragged
from tallyline.llm.texts import SPACE, slices, utf8_bytes

_MOST_REMEMBERED_BYTES = 6 * 1024 * 1024
_PUNCTUATION = b".,;:!?#$%&*"


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's JSON ``definition`` and its end-of-document token id. No other special token is added.

    ``by_word`` requires a tokenizer with an end-of-word suffix. It must drop ASCII whitespace and encode the text
    on either side independently, and do likewise where an ASCII letter is followed by one of ``.,;:!?#$%&*``.
    Each distinct word is then encoded once per task and cached, which gives the same ids several times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.end_id < 2**32:
            raise ValueError(
                f"the end id must be an unsigned 32-bit integer, not {self.end_id}"
            )

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> Encoding:
        """Load the definition once. It is serialised with the tasks, so executors do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def encoder(self) -> Encoder:
        return _WordEncoder(self) if self.by_word else Encoder(self)


class Encoder:
    """A per-task tokenizer wrapper that encodes texts to token ids."""

    def __init__(self, encoding: Encoding) -> None:
        # Spark already runs a task on every core, so tokenizer threads would only add memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(encoding.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = encoding.end_id
        max_token_id = max([encoding.end_id, *self._tokenizer.get_vocab().values()])
        self.id_type = np.dtype("<u2" if max_token_id < 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, with the end token appended."""
        return self._ids(texts).padded(self._end_id, 0, 1)

    def _ids(self, texts: pa.Array) -> Ragged:
        return Ragged.from_arrow(self._id_lists(texts))

    def _id_lists(self, texts: pa.Array) -> pa.ListArray:
        arrays = []
        list_type = pa.list_(pa.from_numpy_dtype(self.id_type))
        for batch in slices(texts):
            results = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            arrays.append(pa.array([result.ids for result in results], list_type))
        return pa.concat_arrays(arrays)


class _WordEncoder(Encoder):
    def __init__(self, encoding: Encoding) -> None:
        super().__init__(encoding)
        if not (suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None)):
            raise ValueError(
                "only a tokenizer that marks the ends of words can encode by word"
            )
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._words = pa.array([], pa.string())
        self._word_ids = self._id_lists(self._words)

    def _ids(self, texts: pa.Array) -> Ragged:
        if self._words.nbytes > _MOST_REMEMBERED_BYTES:
            # Evict from the end: words are cached in first-seen order, so common words tend to come first.
            n_retained = len(self._words) * 3 // 4
            self._words, self._word_ids = (
                self._words[:n_retained],
                self._word_ids[:n_retained],
            )
        n_cached = len(self._words)
        words = pc.ascii_split_whitespace(_separate_punctuation(texts))
        dict_encoded = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(self._words[n_cached:])]
        )

        ids = Ragged.from_arrow(self._word_ids.take(dict_encoded.indices[n_cached:]))
        return Ragged(ids.values, ids.offsets[words.offsets.to_numpy()])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        arrays = [
            *map(self._encode_together, slices(words.filter(is_alpha))),
            self._id_lists(words.filter(~is_alpha)),
        ]
        return pa.concat_arrays(arrays).take(
            np.argsort(np.argsort(~is_alpha, kind="stable"))
        )

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words as a single text and split the ids at end-of-word tokens.

        Falls back to encoding each word separately if the number of end-of-word tokens differs from the word count.
        """
        ids = self._id_lists(pa.array([" ".join(words.to_pylist())])).values.to_numpy()
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        return (
            Ragged(ids, offsets).to_arrow()
            if len(offsets) == len(words) + 1
            else self._id_lists(words)
        )


def _separate_punctuation(texts: pa.Array) -> pa.StringArray:
    text_bytes = utf8_bytes(texts)
    punctuation_indices = np.flatnonzero(
        np.isin(np.arange(256), list(_PUNCTUATION))[text_bytes.values]
    )
    split_points = punctuation_indices[
        np.char.isalpha(text_bytes.values[punctuation_indices - 1].view("S1"))
    ]
    offsets = (
        text_bytes.offsets + np.searchsorted(split_points, text_bytes.offsets)
    ).astype(np.int32)
    separated_bytes = np.insert(text_bytes.values, split_points, SPACE)
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(separated_bytes)
    )
