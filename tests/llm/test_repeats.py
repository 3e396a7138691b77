"""Test repeated span detection against a brute-force count of every byte window."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopsignal.llm.anchors import Anchoring
from shopsignal.llm.batches import text_bytes
from shopsignal.llm.repeats import (
    remove_repeated_spans,
    find_repeat_groups,
    find_repeated_spans,
)
from shopsignal.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    assert_preserves_columns,
    to_multiset,
    make_documents,
    replace_random_words,
    generate_text,
)


def brute_force_repeated_spans(rows: list[tuple], size: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + size] for text in texts for i in range(len(text) - size + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if window_counts[text[i : i + size]] > 1:
                covered[i : i + size] = True
        spans = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(
            -1, 2
        )
        remaining_bytes = np.frombuffer(text, np.uint8)[~covered].tobytes()
        results[doc_id, len(text), tuple(map(tuple, spans)), remaining_bytes] += 1
    return results


def collect_spans(spans_df) -> Counter:
    rows = spans_df.collect()
    return Counter(
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    )


def test_spans_match_brute_force_on_edge_cases(spark):
    passage = generate_text(1, 200).encode("ascii", "ignore").decode()
    long_text = generate_text(2, 30_000)
    texts = [
        *[
            None,
            "",
            "short",
            "short",
            "a" * 200,
            "b" * 201,
            "ü" * 3000,
            "ab " * 67,
            "cd " * 68,
        ],
        *[f"<{passage[:199]}>", f"({passage[:199]})"],
        *[f"<{passage[300:500]}", f"{passage[300:500]})"],
        *[passage[600:700], passage[700:800], passage[600:800]],
        *[
            f"{generate_text(3, 60)} | {generate_text(4, 9)} {generate_text(3, 60)}",
            long_text,
            replace_random_words(long_text, 1, 500),
        ],
    ]
    rows = [
        *enumerate(texts),
        (70, generate_text(5, 80)),
        (70, generate_text(5, 80)),
        (70, generate_text(6, 80)),
    ]
    rows += [(None, generate_text(7, 80)), (None, generate_text(7, 90))]
    assert collect_spans(
        find_repeated_spans(make_documents(spark, rows))
    ) == brute_force_repeated_spans(rows, 200)


def test_spans_match_brute_force_with_skewed_anchors(spark, as_if_huge):
    shared_line = generate_text(1, 5)
    base_text = generate_text(2, 30)
    texts = [
        f"{generate_text(seed % 50, 3)} {shared_line} {generate_text(seed % 70, 3)}"
        for seed in range(150)
    ]
    rows = list(
        enumerate(
            texts + [replace_random_words(base_text, seed, 3) for seed in range(150)]
        )
    )
    spans_df = find_repeated_spans(
        make_documents(spark, rows), min_bytes=40, task_segments=8
    )
    assert collect_spans(spans_df) == brute_force_repeated_spans(rows, 40)


def test_groups_list_all_occurrences(spark):
    texts = [
        f"{generate_text(n, 6)} {generate_text(99, 12 + n % 3)} {generate_text(-n, 6)}"
        for n in range(1, 9)
    ]
    texts = [text.encode() for text in [*texts, texts[0], "na" * 40]]
    docs_df = make_documents(spark, enumerate(text.decode() for text in texts))
    groups = defaultdict(list)
    for repeat_id, doc_id, start, end in find_repeat_groups(
        docs_df, min_bytes=30
    ).collect():
        groups[repeat_id, texts[doc_id][start:end]].append((doc_id, start))
    assert len({repeat_id for repeat_id, _ in groups}) == len(groups)
    assert any(
        len({doc_id for doc_id, _ in occurrences}) == 9
        for occurrences in groups.values()
    )
    for (_, substring), occurrences in groups.items():
        all_occurrences = [
            (doc_id, offset)
            for doc_id, text in enumerate(texts)
            for offset in range(len(text))
            if text.startswith(substring, offset)
        ]
        assert len(substring) >= 30 and len(occurrences) > 1
        is_periodic = substring in texts[-1]
        assert (
            set(occurrences) <= set(all_occurrences)
            if is_periodic
            else sorted(occurrences) == all_occurrences
        )
    covered = {
        (doc_id, offset)
        for (_, substring), occurrences in groups.items()
        for doc_id, start in occurrences
        for offset in range(start, start + len(substring))
    }
    expected = brute_force_repeated_spans(
        list(enumerate(text.decode() for text in texts)), 30
    )
    assert covered == {
        (row[0], offset)
        for row in expected
        for span in row[2]
        for offset in range(*span)
    }


def test_long_repeated_passage_forms_single_group(spark):
    passage_a = generate_text(1, 2000)
    passage_b = generate_text(2, 300)
    texts = [
        f"a{passage_a}b{passage_b}c",
        f"d{passage_a}e{passage_b}f",
        f"gg{generate_text(3, 90)}h{generate_text(3, 90)}",
        None,
    ]
    docs_df = make_documents(spark, enumerate(texts))
    groups = defaultdict(list)
    for repeat_id, doc_id, start, end in find_repeat_groups(docs_df).collect():
        groups[repeat_id].append((doc_id, texts[doc_id].encode()[start:end].decode()))
    expected = [
        [(0, passage_a), (1, passage_a)],
        [(0, passage_b), (1, passage_b)],
        [(2, generate_text(3, 90))] * 2,
    ]
    assert sorted(map(sorted, groups.values())) == sorted(expected)


def test_span_removal_produces_valid_utf8(spark):
    passage = generate_text(1, 60)
    rows = [
        (1, f"a©{passage}😀b"),
        (2, f"cé{passage}😁d"),
        (3, None),
        (4, passage),
        (None, "clean"),
    ]
    cleaned_df = remove_repeated_spans(make_documents(spark, rows))
    assert to_multiset(cleaned_df, "doc_id", "text") == Counter(
        [(1, "ab"), (2, "cd"), (4, ""), *rows[2::2]]
    )
    assert_preserves_columns(cleaned_df)


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_spans(make_documents(spark, [])).count() == 0
    assert find_repeat_groups(make_documents(spark, [])).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("ab", min_size=3, max_size=14), min_size=1, max_size=4))
def test_suffix_array_maximal_repeats_match_brute_force(texts):
    contexts_by_substring = defaultdict(list)
    for doc_id, text in enumerate(texts):
        padded = f"{doc_id}{text}{doc_id}"
        for start in range(len(text)):
            for end in range(start + 3, len(text) + 1):
                contexts_by_substring[text[start:end]].append(
                    (padded[start], padded[end + 1])
                )
    expected = {
        substring: len(contexts)
        for substring, contexts in contexts_by_substring.items()
        if all(len(set(adjacent_chars)) > 1 for adjacent_chars in zip(*contexts))
    }
    suffix_array = SuffixArray.of(
        *text_bytes(pa.array(texts)), np.zeros(len(texts), bool), 3
    )
    repeats = [
        ("".join(texts)[suffix_array.starts[first] :][:length], end - first)
        for length, first, end in suffix_array.maximal_repeats()
    ]
    assert sorted(repeats) == sorted(expected.items())


@pytest.mark.parametrize("gram", [1, 5, 11, 12])
def test_each_window_maps_to_one_segment_with_content_defined_anchor(gram):
    rng = random.Random(gram)
    texts = [
        "".join(rng.choices("aab", k=length)) for length in (0, 11, 12, 70_000, 13, 500)
    ]
    data, bounds = text_bytes(pa.array([*texts, "a" * 300]))
    segments = Anchoring(12, gram).segments(data, bounds)
    anchor_by_window, window_starts = {}, []
    for start, end, anchor in zip(segments.start, segments.end, segments.anchor):
        assert end - start < 36
        for i in range(start, end - 11):
            window_starts.append(i)
            assert (
                anchor_by_window.setdefault(data[i : i + 12].tobytes(), anchor)
                == anchor
            )
    assert window_starts == [
        i for start, end in zip(bounds, bounds[1:]) for i in range(start, end - 11)
    ]
