"""Tests that token files contain exactly the tokenizer's output for each full text."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyline.llm import tokenizing
from tallyline.llm.token_files import read_token_files, write_token_files
from tallyline.llm.tokenizing import Encoding
from tests.llm.support import EDGE_CASE_TEXTS, corpus_table, prose
from tests.support import rows

CHARACTERS = " \n\u00a0\u2003\x85\x1c'.,;:!?#$%&*|Σİ\u0301\u030c\u0338Js5é"
PIECES = [
    *EDGE_CASE_TEXTS[1:],
    *CHARACTERS,
    "ll",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def load_encoding(name, end_id=2, by_word=False):
    return Encoding.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], name)), end_id, by_word
    )


@pytest.fixture(scope="module")
def word_encoding():
    return load_encoding("word_bpe_49k.json", by_word=True)


@pytest.fixture(scope="module")
def both_encoders(word_encoding):
    return word_encoding.encoder(), Tokenizer.from_str(word_encoding.definition)


@given(
    texts=st.lists(
        st.lists(st.sampled_from(PIECES), max_size=8).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, max_examples=400)
def test_per_word_encoding_matches_full_text_encoding(both_encoders, texts):
    word_encoder, tokenizer = both_encoders
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [row.tolist() for row in word_encoder.encode(pa.array(texts))] == expected


def test_per_word_encoding_requires_end_of_word_markers():
    with pytest.raises(ValueError, match="ends of words"):
        load_encoding("byte_bpe_50k.json", by_word=True).encoder()


def test_word_cache_eviction_preserves_token_ids(both_encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MOST_REMEMBERED_BYTES", 100)
    word_encoder, tokenizer = both_encoders
    for text in (prose(seed % 3, 40) for seed in range(6)):
        assert (
            word_encoder.encode(pa.array([text])).values[:-1].tolist()
            == tokenizer.encode(text).ids
        )


@pytest.mark.parametrize(
    "name, end_id, by_word, id_type",
    [
        ("word_bpe_49k.json", 2, True, "<u2"),
        ("byte_bpe_50k.json", 70_000, False, "<u4"),
    ],
)
def test_round_trip(spark, tmp_path, name, end_id, by_word, id_type):
    encoding = load_encoding(name, end_id, by_word)
    output_dir = tmp_path / "token files"
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 50_000),
        *(prose(seed, 20) for seed in range(30)),
    ]
    records = sorted(
        [
            *((7 - 3 * i, text) for i, text in enumerate(texts)),
            (0, "twice"),
            (0, "twice"),
        ]
    )
    manifest = write_token_files(
        corpus_table(spark, [*records[::-1], (None, "no id")]),
        str(output_dir),
        encoding,
        shards=4,
    )

    tokenizer = Tokenizer.from_str(encoding.definition)
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in records
    ]
    starts = np.cumsum([0, *map(len, ids)])
    expected = [
        (doc_id, start, len(tokens), tokens)
        for (doc_id, _), start, tokens in zip(records, starts, ids)
    ]
    assert rows(read_token_files(spark, str(output_dir))) == expected
    packed = rows(read_token_files(spark, str(output_dir), packed=True), "start", "ids")
    assert [np.frombuffer(data, "<u4").tolist() for _, data in packed] == ids

    shards = rows(manifest, "first_token", "first_document", "name")
    assert len(shards) == 4 and all(
        starts[first_doc] == first_token for first_token, first_doc, _ in shards
    )
    flat_ids = np.concatenate(
        [
            np.memmap(output_dir / f"{shard}.tokens", id_type, "r")
            for *_, shard in shards
        ]
    )
    assert flat_ids.tolist() == sum(ids, [])


def test_empty_corpus_writes_no_shards_and_existing_directory_is_rejected(
    spark, tmp_path, word_encoding
):
    output_dir = str(tmp_path / "tokens")
    assert (
        rows(write_token_files(corpus_table(spark, []), output_dir, word_encoding))
        == []
    )
    assert rows(read_token_files(spark, output_dir)) == []
    with pytest.raises(FileExistsError):
        write_token_files(corpus_table(spark, []), output_dir, word_encoding)
