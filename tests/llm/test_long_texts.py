"""Test that chunking a long text does not change results and keeps task memory proportional to the text size."""

import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm import context_tree, texts
from tallyline.llm.decontamination import locate_passages
from tallyline.llm.language import fit_profiles
from tallyline.llm.minhash import MinHash
from tallyline.llm.qgram_filter import PassageIndex
from tallyline.llm.quality import SubwordConfig
from tallyline.llm.ragged import Ragged
from tallyline.llm.texts import code_points, chunk_texts, utf8_bytes, word_counts
from tallyline.llm.toxicity import fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus_table,
    label_table,
    prose,
    words_of,
)

# A synthetic benchmark passage, and a made-up word used as a placeholder for an insult.
PASSAGE = prose(1, 20, "abcdéfghij")
INSULT = "grobnak"

SAMPLES = pa.array(
    [
        *EDGE_CASE_TEXTS[1:],
        f"{prose(2, 40)} 🙂 {PASSAGE.upper()}\n{INSULT} {prose(3, 40)} {PASSAGE} {INSULT}",
        f"{' ' * 90}{'漢' * 90}{PASSAGE[:40]}x{PASSAGE[42:]} ".replace(" ", " \t" * 40),
    ]
)


@pytest.fixture(scope="module")
def readers(spark):
    """Map each operator name to a function that applies it to a batch of texts."""
    records = [
        (seed, f"{prose(seed, 30)} {INSULT * (seed % 5 == 0)}", "xy"[seed % 2])
        for seed in range(100)
    ]
    docs = corpus_table(spark, records, "lang string")
    labels = [(seed, int(seed % 5 == 0)) for seed in range(100)]
    index = PassageIndex(code_points(pa.array([PASSAGE])), q=8, error_rate=0.1)
    return {
        "language": fit_profiles(docs).identify,
        "toxicity": fit_toxicity(docs, label_table(spark, labels)).judge,
        "quality": lambda batch: [
            sum(buckets.sums() for buckets in SubwordConfig().buckets(batch))
        ],
        "sketches": MinHash().sketch,
        "leaks": lambda batch: locate_passages(index, batch).T,
        "sizes": lambda batch: [word_counts(batch)],
    }


@pytest.fixture(
    params=["language", "toxicity", "quality", "sketches", "leaks", "sizes"]
)
def read(readers, request):
    return lambda batch: [list(column) for column in readers[request.param](batch)]


@given(
    st.lists(st.text("ab é🙂\n ", max_size=20), min_size=1, max_size=4),
    st.integers(1, 9),
)
@settings(deadline=None)
def test_chunking_is_lossless_and_preserves_word_boundaries(originals, size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(texts, "_PIECE_BYTES", size)
        chunks_by_text = list(
            zip(*(chunk.to_pylist() for chunk in chunk_texts(pa.array(originals))))
        )
    assert ["".join(chunks) for chunks in chunks_by_text] == originals
    assert [sum(map(words_of, chunks), []) for chunks in chunks_by_text] == list(
        map(words_of, originals)
    )


@pytest.mark.parametrize("size", [1, 17, 200])
def test_results_are_independent_of_chunk_size(read, monkeypatch, size):
    expected = read(SAMPLES)
    monkeypatch.setattr(texts, "_PIECE_BYTES", size)
    assert len(list(chunk_texts(SAMPLES))) > 2 and len(expected[0]) > 1
    assert read(SAMPLES) == expected


def test_byte_contexts_span_chunk_boundaries(monkeypatch):
    (expected,) = context_tree.iter_byte_grams(utf8_bytes(SAMPLES), 4)
    monkeypatch.setattr(context_tree, "_GRAMS_PER_INSTALMENT", 3)
    concatenated = Ragged.joined(context_tree.iter_byte_grams(utf8_bytes(SAMPLES), 4))
    assert concatenated.to_arrow() == expected.to_arrow()


def test_peak_memory_is_proportional_to_text_size(read):
    long_text = pa.array([f"{prose(4, 20_000)} " * 50])
    tracemalloc.start()
    try:
        read(long_text)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 14 * long_text.nbytes
