"""Test that the q-gram filter has no false negatives. The benchmark and the typos in its excerpts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyline.llm import qgram_filter
from tallyline.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from tallyline.llm.qgram_filter import PassageIndex
from tallyline.llm.queries import benchmark_leaks
from tallyline.llm.texts import code_points
from tallyline.sources.literals import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus_table,
    prose,
    with_conflicting_columns,
)
from tests.support import rows

SHORT_ITEM = prose(1, 20, "abcdéfghij")[:99] + "."
LONG_ITEM = prose(2, 90)


def benchmark_table(spark, records):
    return with_conflicting_columns(
        literal_table(spark, records, "item_id bigint, text string")
    )


def min_edit_distance(passage, text):
    row = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_row, row = row, [row[0] + 1]
        for pos, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (passage_char != text_char),
                    prev_row[pos + 1] + 1,
                    row[pos] + 1,
                )
            )
    return min(row)


def add_typos(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    "q, error_rate, hits_at_once",
    [(3, 0.2, 50), (4, 0.1, 10**6), (8, 0.1, 7), (5, 0.0, 10**6)],
)
def test_qgram_filter_matches_full_alignment(monkeypatch, q, error_rate, hits_at_once):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(q)
    passages = [
        "ab" * 12,
        *(
            prose(seed, 20, "abc")[:size]
            for seed, size in enumerate([8, 15, 30, 45, 60])
        ),
    ]
    texts = [
        "",
        "ab" * 60,
        passages[-1][:30],
        passages[-1][30:],
        passages[1],
        passages[1],
    ]
    for seed in range(60):
        prefix, suffix = (prose(seed, rng.choice([0, 6]), "abc") for _ in range(2))
        texts.append(
            prefix + add_typos(rng.choice(passages), rng.randrange(7), rng) + suffix
        )

    index = PassageIndex(code_points(pa.array(passages)), q, error_rate)
    matches = index.find(code_points(pa.array(texts)))
    edits = np.array(
        [[min_edit_distance(passage, text) for passage in passages] for text in texts]
    )
    assert matches[:, :3].tolist() == [
        [*pair, edits[*pair]] for pair in np.argwhere(edits <= index.budgets)
    ]
    assert all(
        min_edit_distance(passages[i], texts[row][start:end]) == cost
        for row, i, cost, start, end in matches
    )


@pytest.mark.parametrize("index_chars", [10**6, 300])
def test_find_leaks_reports_offsets_in_original_text(spark, index_chars):
    uppercased = SHORT_ITEM.upper().replace(" ", " \n")
    filler = prose(3, 60_000)
    leaked = [
        f"🙂  {uppercased} end",
        f"{filler} {SHORT_ITEM[:50]}##{SHORT_ITEM[53:]}",
        LONG_ITEM[100:420],
    ]
    clean = [*EDGE_CASE_TEXTS, SHORT_ITEM[:80], " ".join(reversed(LONG_ITEM.split()))]
    items = [
        (7, f" {SHORT_ITEM}\n"),
        (7, SHORT_ITEM),
        (None, LONG_ITEM),
        (8, None),
        (9, ""),
        (10, "x"),
    ]
    config = LeakSearchConfig(index_chars=index_chars)
    leaks = find_leaks(
        corpus_table(spark, enumerate([*leaked, *clean])),
        benchmark_table(spark, items),
        config,
    )

    first, second, *excerpts = rows(leaks, "doc_id", "item_id", "edits", "start", "end")
    assert first == (0, 7, 0, 3, 3 + len(uppercased))
    assert second == (1, 7, 3, len(filler) + 1, len(leaked[1]))
    assert {excerpt[:2] for excerpt in excerpts} == {(2, None)}


def excerpt_edit_distances(passage, text, min_length):
    """Yield the length and minimum edit distance of each excerpt, aligned against the whole text."""
    offsets = np.arange(len(text) + 1)
    chars = np.array(list(text), str)
    for start in range(len(passage)):
        row = np.zeros_like(offsets)
        for size, passage_char in enumerate(passage[start:], 1):
            row = np.append(
                size, np.minimum(row[:-1] + (chars != passage_char), row[1:] + 1)
            )
            row = np.minimum.accumulate(row - offsets) + offsets
            if size >= min(min_length, len(passage)):
                yield size, row.min()


@pytest.mark.parametrize(
    "q, chars_per_edit, shortest", [(3, 5, 15), (4, 10, 20), (3, 6, 12)]
)
def test_best_excerpt_matches_brute_force(q, chars_per_edit, shortest):
    rng = random.Random(shortest)
    passages = [
        "ab" * 15,
        *(prose(seed, 20, "abcd")[:size] for seed, size in enumerate([10, 25, 40, 70])),
    ]
    texts = ["", "ab" * 40]
    for seed in range(50):
        passage = rng.choice(passages)
        excerpt = passage[rng.randrange(len(passage) - 9) :][: rng.randrange(10, 60)]
        before, after = (prose(seed + 10, rng.choice([0, 4]), "abcd") for _ in range(2))
        texts.append(before + add_typos(excerpt, rng.randrange(6), rng) + after)

    expected = {}
    for row, passage_id in np.ndindex(len(texts), len(passages)):
        for size, edits in excerpt_edit_distances(
            passages[passage_id], texts[row], shortest
        ):
            if edits <= min(size // chars_per_edit, size // q - 1):
                expected[row, passage_id] = min(
                    expected.get((row, passage_id), 0), edits * chars_per_edit - size
                )

    index = PassageIndex(
        code_points(pa.array(passages)), q, 1 / chars_per_edit, shortest
    )
    matches = sorted(
        index.occurrences(code_points(pa.array(texts))).tolist(), reverse=True
    )
    assert (
        len(expected) > 10
        and {(row, passage_id): cost for row, passage_id, cost, *_ in matches}
        == expected
    )
    for row, passage_id, _, start, before, after, end, edits in matches:
        assert (
            min_edit_distance(
                passages[passage_id][before : -after or None], texts[row][start:end]
            )
            == edits
        )


def test_finds_excerpt_at_every_offset(spark):
    items = [
        prose(seed, 300)[:size].replace(" ", "-")
        for seed, size in enumerate([150, 199, 330, 1_100])
    ]
    excerpts = [
        (item_id, item[pos : pos + 100])
        for item_id, item in enumerate(items)
        for pos in range(len(item) - 99)
    ]
    docs = corpus_table(
        spark, enumerate(f"012345 {excerpt} 6789" for _, excerpt in excerpts)
    )
    leaks = find_leaks(docs, benchmark_table(spark, enumerate(items)))
    matches = set(rows(leaks.where("edits = 0"), "doc_id", "item_id", "start", "end"))
    assert matches == {
        (doc_id, item_id, 7, 107) for doc_id, (item_id, _) in enumerate(excerpts)
    }


def test_longer_excerpt_allows_more_edits_at_every_offset(spark):
    item = prose(4, 200).replace(" ", "-")

    def corrupt(start, edits):
        return f"{item[start : start + 68]}{'#' * edits}{item[start + 68 + edits : start + 150]}"

    records = [
        (edits, corrupt(start, edits))
        for start in range(0, len(item) - 150, 13)
        for edits in (15, 16)
    ]
    clean_df = drop_contaminated(
        corpus_table(spark, records), benchmark_table(spark, [(1, item)])
    )
    assert rows(clean_df, "doc_id") == [(16,)] * (len(records) // 2)


def test_matched_chars_are_not_double_counted(spark, tmp_path):
    item = prose(5, 300).replace(" ", "-")
    docs = literal_table(
        spark, enumerate([item, item[350:700], "clean"]), "doc_id bigint, text string"
    )
    docs.selectExpr(
        "*", "'en' AS lang", "'web' AS source", "bigint(length(text)) AS n_chars"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_table(spark, [(1, item)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert rows(benchmark_leaks(spark, str(tmp_path)), "doc_id", "matched_chars") == [
        (0, len(item)),
        (1, 350),
        (2, 0),
    ]


def test_drops_only_contaminated_rows(spark):
    docs = corpus_table(
        spark,
        [(1, SHORT_ITEM), (1, "clean"), (1, "clean"), (None, SHORT_ITEM), (None, None)],
    )
    clean_df = drop_contaminated(docs, benchmark_table(spark, [(1, SHORT_ITEM)]))
    assert clean_df.dtypes == docs.dtypes
    assert rows(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "clean"),
        (1, "clean"),
    ]


def test_empty_tables_produce_no_leaks(spark):
    assert (
        rows(
            find_leaks(
                corpus_table(spark, []), benchmark_table(spark, [(1, SHORT_ITEM)])
            )
        )
        == []
    )
    assert (
        drop_contaminated(
            corpus_table(spark, [(1, SHORT_ITEM)]), benchmark_table(spark, [])
        ).count()
        == 1
    )


def test_rejects_error_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError):
        LeakSearchConfig(error_rate=0.125, q=8)
