"""Test decontamination against a dynamic-programming edit distance reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm import queries
from marketloom.llm.cgk import closest_match, edited_copy
from marketloom.llm.decontamination import LeakRules, drop_contaminated, find_leaks
from marketloom.llm.leak_index import LeakIndex
from marketloom.llm.rare_grams import RareGramScreen
from tests.compare import sample_data
from tests.llm.corpora import (
    assert_columns_untouched,
    make_documents_df,
    make_text,
    make_words,
)


def min_edit_distance(pattern: list, text: list) -> int:
    positions = np.arange(len(text) + 1)
    text = np.array(text, object)
    row = 0 * positions
    for prefix_len, token in enumerate(pattern, 1):
        without_inserts = np.append(
            prefix_len, np.minimum(row[:-1] + (text != token), row[1:] + 1)
        )
        row = np.minimum.accumulate(without_inserts - positions) + positions
    return int(row.min())


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random deletions, substitutions or insertions."""
    edited = list(words)
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(edited) or 1), rng.choice(
            [(1, 0), (1, 1), (0, 1)]
        )
        edited[position : position + n_deleted] = make_words(
            n_inserted, rng.getrandbits(30)
        )
    return edited


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 4), max_size=90),
)
def test_closest_match_returns_exact_edit_distance(pattern, text):
    assert closest_match(pattern, text)[0] == min_edit_distance(pattern, text)


def test_recall_and_precision_against_brute_force():
    rng, rules = random.Random(3), LeakRules()
    items = [make_words(rng.randint(8, 60), seed) for seed in range(60)]
    index = LeakIndex(
        [*range(60)],
        pa.array(map(" ".join, items)),
        rules.edit_share,
        rules.target_recall,
        rules.seed,
    )
    cases = []
    for seed in range(600):
        item = items[seed % 60]
        passage = apply_random_edits(
            item, len(item) // 5 + rng.choice([0, 0, 0, 1, 3]), rng
        )
        text = (
            make_words(rng.randrange(20), 1000 + seed)
            + passage
            + make_words(rng.randrange(20), 2000 + seed)
        )
        edits = min_edit_distance(item, text)
        cases.append((" ".join(text), [(seed % 60, edits)] * (edits <= len(item) // 5)))
    actual = index.search(pa.array([text for text, _ in cases])).to_pylist()
    actual = [[(leak["item_id"], leak["edits"]) for leak in leaks] for leaks in actual]
    assert all(leaks in ([], expected) for leaks, (_, expected) in zip(actual, cases))
    n_expected = sum(bool(expected) for _, expected in cases)
    assert 300 < n_expected < 550 and sum(map(bool, actual)) >= 0.95 * n_expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 4), min_size=1, max_size=30),
    st.sampled_from([0.2, 0.5]),
    st.integers(0, 99),
)
def test_prefilter_has_no_false_negatives_within_edit_threshold(
    pattern, edit_ratio, seed
):
    pattern, edits = np.array(pattern), int(len(pattern) * edit_ratio)
    prefilter = RareGramScreen(
        pattern, np.array([0]), np.array([len(pattern)]), np.array([edits])
    )
    _, starts = prefilter.likely_starts(
        np.pad(edited_copy(pattern, edits, np.random.default_rng(seed)), 50)
    )
    assert (abs(starts - 50) <= edits).any()


def test_prefilter_has_few_false_positives_with_many_sequences():
    rng = np.random.default_rng(1)
    sequences, text = (
        rng.zipf(1.2, size) % 20_000 + 1 for size in (30 * 20_000, 200_000)
    )
    prefilter = RareGramScreen(
        sequences, np.arange(20_000) * 30, np.full(20_000, 30), np.full(20_000, 6)
    )
    assert len(prefilter.likely_starts(text)[0]) < 20


def test_long_item_matches_exact_and_edited_copies_but_not_excerpts():
    item = make_words(5000, 1)
    texts = [
        item,
        apply_random_edits(item, 1000, random.Random(1)),
        item[700:900],
        make_words(5000, 2),
    ]
    matches = LeakIndex([7], pa.array([" ".join(item)]), 0.2, 0.97, 1).search(
        pa.array(map(" ".join, texts))
    )
    edits = [[leak["edits"] for leak in leaks] for leaks in matches.to_pylist()]
    assert edits == [[0], [min_edit_distance(item, texts[1])], [], []]


def test_edit_threshold_applies_across_item_lengths_and_scripts(spark):
    # The exam questions are synthetic test data.
    rng = random.Random(4)
    instruction = "Choose the best answer to each of the following questions"
    texts = [
        "Zygomatic",
        "Define zygomatic arch",
        *(make_text(size, size) for size in (5, 12, 64, 65, 129, 500)),
    ]
    texts += [
        "下列哪一项不是哺乳动物的特征？请从四个选项中选出最恰当的答案。",
        f"{instruction}\n{make_text(40, 7)}",
    ]
    items = [re.findall(r"[一-鿿]|[^\W一-鿿]+", text.lower()) for text in texts]
    bodies = [
        *items,
        *(item[: len(item) // 2 + 1] for item in items),
        instruction.lower().split(),
    ]
    bodies += [
        apply_random_edits(item, len(item) // 5 + extra_edits, rng)
        for item in items
        for extra_edits in (0, 0, 0, 0, 2, 9)
    ]
    bodies = [
        make_words(9, 900 + doc_id) + body + make_words(9, 2900 + doc_id)
        for doc_id, body in enumerate(bodies)
    ]
    distances = {
        (d, i): min_edit_distance(item, body)
        for d, body in enumerate(bodies)
        for i, item in enumerate(items)
    }
    expected = {
        (*pair, edits)
        for pair, edits in distances.items()
        if edits <= len(items[pair[1]]) // 5
    }

    docs = make_documents_df(
        spark, enumerate(re.sub("(?<=[一-鿿]) ", "", " ".join(body)) for body in bodies)
    )
    rows = sorted(
        find_leaks(docs, make_benchmark_df(spark, list(enumerate(texts)))).collect()
    )
    actual = {
        (row.doc_id, leak.item_id, leak.edits) for row in rows for leak in row.leaks
    }
    print(f"found {len(actual)} of {len(expected)}")
    assert {leak for leak in expected if leak[2] == 0} <= actual <= expected and len(
        actual
    ) >= 0.95 * len(expected)
    instruction_row = rows[2 * len(items)]
    assert (
        instruction_row.contaminated,
        [leak[:3] for leak in instruction_row.partial_leaks],
    ) == (False, [(9, 0, 10)])


def test_partial_leaks_contaminate_only_when_partial_share_is_set_and_met(spark):
    first, second, third, shared = (make_text(12, seed) for seed in range(4))
    items = make_benchmark_df(
        spark,
        [
            (1, f"{first}\n{second}\n{third}"),
            (2, f"{shared}\nx y z w"),
            (3, f"{shared}\np q r s"),
        ],
    )
    docs = make_documents_df(spark, [(1, first), (2, f"{first}\n{third}"), (3, shared)])
    assert drop_contaminated(docs, items).count() == 3
    assert {
        row.doc_id
        for row in drop_contaminated(
            docs, items, LeakRules(partial_share=0.5)
        ).collect()
    } == {1, 3}


def test_reports_first_match_on_edit_distance_tie():
    item = make_text(10, 1)
    (leaks,) = LeakIndex([1], pa.array([item]), 0.2, 0.97, 1).search(
        pa.array([f"x {item} {make_text(500, 2)} {item}"])
    )
    assert [leak["end_word"] for leak in leaks.as_py()] == [11]


def test_finds_all_verbatim_items_in_sample_data(spark):
    data_dir = sample_data("sf0.01")
    items, docs = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("benchmark", "documents")
    )
    report = {
        row.doc_id: row
        for row in queries.contamination_report(spark, data_dir).collect()
    }
    for doc in docs:
        verbatim_ids = [
            item["item_id"]
            for item in items
            if item["text"].lower() in doc["text"].lower()
        ]
        assert (report[doc["doc_id"]].item_ids, report[doc["doc_id"]].contaminated) == (
            verbatim_ids,
            bool(verbatim_ids),
        )
    assert len(report) == len(docs) and any(row.contaminated for row in report.values())


def test_handles_edge_cases_with_single_and_multiple_blocks(spark):
    item = make_text(30, 1)
    question = make_text(12, 2)
    answer = make_text(40, 3)
    short_items = [(3, None), (4, "?!"), (5, "Quo vadis")]
    items = make_benchmark_df(
        spark, [(1, item), (1, item), (None, f"{question}\n{answer}"), *short_items]
    )
    first_half, second_half = (
        " ".join(half) for half in (item.split()[:15], item.split()[15:])
    )
    contaminated_rows = [
        (1, item.upper().replace(" ", "”,\n")),
        (7, "quo vadis?"),
        (2, f"{make_text(150_000, 4)} {item}"),
    ] * 2
    clean_rows = [
        (None, question),
        (None, question),
        (3, None),
        (4, ""),
        (5, first_half),
        (6, second_half),
        (8, "?!"),
    ]
    docs = make_documents_df(spark, contaminated_rows + clean_rows)
    for rules in (LeakRules(), LeakRules(block_bytes=200)):
        rows = find_leaks(docs, items, rules).collect()
        assert len(rows) == 13
        full_leaks = sorted(
            (row.doc_id, *leak[:3]) for row in rows for leak in row.leaks
        )
        assert full_leaks == sorted([(1, 1, 0, 30), (2, 1, 0, 30), (7, 5, 0, 2)] * 2)
        assert [
            (row.doc_id, *leak[:3]) for row in rows for leak in row.partial_leaks
        ] == [(None, None, 0, 12)] * 2
    decontaminated_rows = assert_columns_untouched(
        drop_contaminated(docs.orderBy("doc_id").coalesce(1), items), docs
    )
    assert [(row.doc_id, row.text) for row in decontaminated_rows] == clean_rows


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "ka")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        find_leaks(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, make_text(9, 1))]),
        ).collect()
        == []
    )
    assert (
        find_leaks(
            make_documents_df(spark, [(1, None)]),
            make_benchmark_df(spark, [(1, make_text(9, 1))]),
        )
        .first()
        .leaks
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "ka")]), make_benchmark_df(spark, [(1, "?!")])
        ).count()
        == 1
    )
