import string
from collections import defaultdict
from itertools import combinations
from pathlib import Path
from random import Random
from unittest.mock import Mock
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter, GroupedData

from snapdelta.llm import line_dedup, queries
from snapdelta.llm.edit_bounds import BandedLineMatcher, _next_columns
from snapdelta.llm.edit_distance import (
    _last_column,
    batch_within_distance,
    edit_distance,
    edit_distances,
    pairs_within_distance,
    within_distance,
)
from snapdelta.llm.line_dedup import drop_similar_lines
from snapdelta.llm.line_passages import _hash_passages, passage_keys
from snapdelta.llm.line_sketches import LineHasher, normalise_lines
from snapdelta.llm.line_tiles import (
    assign_cross_component_tiles,
    filter_lines_with_candidates,
    add_bucket_splits,
)
from tests.llm.corpora import (
    documents,
    reference_connected_components,
    edge_case_texts,
    generate_text,
    replace_random_words,
)
from tests.support import bag, collect_tuples


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def candidate_pairs(lines):
    """Yield all pairs of lines whose fingerprints share a block and have a Hamming distance of at most 64."""
    blocks = LineHasher()(lines).view(np.uint32)
    for i, line_blocks in enumerate(blocks):
        for j in np.flatnonzero((blocks[:i] == line_blocks).any(axis=1)):
            if np.bitwise_count(blocks[j] ^ line_blocks).sum() <= 64:
                yield lines[j], lines[i]


def is_similar(left, right):
    left, right = left.decode(), right.decode()
    return 5 * edit_distance(left, right) <= max(len(left), len(right))


def keyed_pairs(lines):
    """Return all pairs of lines that share a fingerprint block or a passage key."""
    buckets = defaultdict(list)
    for line, blocks, keys in zip(
        lines, LineHasher()(lines), passage_keys([line.decode() for line in lines], 80)
    ):
        for bucket in [*enumerate(blocks.view(np.uint32)), *keys.as_py()]:
            buckets[bucket].append(line)
    return {pair for members in buckets.values() for pair in combinations(members, 2)}


def brute_force_dedup(rows, get_candidates=keyed_pairs):
    """Yield the expected (doc_id, text, n_lines, n_removed) per row, keeping first occurrences in `doc_id` order."""
    first_occurrence = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        for i, line in enumerate(normalise_lines((text or "").encode())):
            first_occurrence.setdefault(line, (doc_id, text, i))
    lines = [line for line in first_occurrence if line]
    line_ids = {line: i for i, line in enumerate(lines)}
    edges = (
        (line_ids[left], line_ids[right])
        for left, right in get_candidates(lines)
        if is_similar(left, right)
    )
    representatives = {
        first_occurrence[lines[root]]
        for root in reference_connected_components(line_ids.values(), edges).values()
    }
    for doc_id, text in rows:
        pairs = (
            list(zip(text.split("\n"), normalise_lines(text.encode())))
            if text is not None
            else []
        )
        retained_lines = [
            raw
            for i, (raw, line) in enumerate(pairs)
            if not line or (doc_id, text, i) in representatives
        ]
        yield doc_id, text and "\n".join(retained_lines), len(pairs), len(pairs) - len(
            retained_lines
        )


def run_line_dedup(spark, rows):
    return bag(drop_similar_lines(documents(spark, rows)).drop("removed_lines"))


@given(
    st.text("abé😀", max_size=70),
    st.text("abé😀", max_size=70),
    st.text("ab", max_size=40),
)
@settings(max_examples=300, deadline=None, database=None)
def test_edit_distance_matches_reference(left, right, shared):
    left = left[:9] + shared + left[9:]
    right = right[:5] + shared + right[5:]
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right) == distance
    assert within_distance(left, right, distance) and not within_distance(
        left, right, distance - 1
    )


@given(
    st.text("ab é😀", max_size=40),
    st.lists(st.text("ab é😀", max_size=40), max_size=6),
    st.integers(0, 20),
)
@settings(max_examples=200, deadline=None, database=None)
def test_batched_edit_distances_match_reference(text, candidates, max_distance):
    candidates += [text[1:], text + "ab"]
    distances = [reference_edit_distance(text, candidate) for candidate in candidates]
    assert edit_distances(text, candidates) == distances
    assert batch_within_distance(
        text, candidates, [max_distance] * len(candidates)
    ) == [distance <= max_distance for distance in distances]


@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnopqrstuvwxyz é", "0İа😀"])
def test_pairs_at_distance_threshold_are_not_pruned(letters):
    rng, lines = Random(0), []
    for size in [
        0,
        1,
        63,
        64,
        65,
        128,
        129,
        9000,
        9000,
        *(rng.randrange(700) for _ in range(600)),
    ]:
        line = edited = "".join(rng.choices(letters, k=size))
        for _ in range(rng.randrange(5)):
            start = rng.choice([0, rng.randint(0, size), size])
            edit_length = rng.randint(0, size // 4 + 1)
            num_added, num_removed = rng.choice(
                [(edit_length, 0), (0, edit_length), (edit_length, edit_length)]
            )
            edited = (
                edited[:start]
                + "".join(rng.choices(letters, k=num_added))
                + edited[start + num_removed :]
            )
        lines += [line, edited]
    left = np.arange(len(lines))
    distances = np.array([edit_distance(lines[i], lines[i ^ 1]) for i in left])
    assert pairs_within_distance(lines, left, left ^ 1, distances).all()
    assert not pairs_within_distance(lines, left, left ^ 1, distances - 1).any()


def test_dissimilar_lines_with_shared_passage_skip_full_edit_distance(monkeypatch):
    rng = Random(0)
    shared_passage = generate_text(rng, 10, 10)
    lines = [
        f"{generate_text(rng, size, size)} {shared_passage} {generate_text(rng, 61 - size, 61 - size)}"
        for size in range(1, 61)
    ]
    lines = [
        line.encode()
        for line in [
            *lines,
            *(replace_random_words(rng, line, 1) for line in lines[:10]),
        ]
    ]
    pairs = pa.table(
        dict(zip(["node", "other"], zip(*combinations(range(len(lines)), 2))))
    )
    monkeypatch.setattr(
        "snapdelta.llm.edit_distance._last_column",
        full_distance_spy := Mock(wraps=_last_column),
    )
    edges = line_dedup.LineSimilarity().links(
        pairs, pa.table({"node": range(len(lines)), "text": lines})
    )
    assert edges.to_pydict() == {"node": list(range(10)), "other": list(range(60, 70))}
    assert not full_distance_spy.called


@given(st.text("ab!A é😀\0", max_size=40), st.text("ab!A é😀\0", max_size=40))
@settings(max_examples=300, deadline=None, database=None)
def test_unmatched_character_count_is_lower_bound_on_edit_distance(left, right):
    forward, backward = BandedLineMatcher([left, right]).unmatched(
        np.array([0, 1]), np.array([1, 0])
    )
    assert (
        abs(len(left) - len(right))
        <= forward
        == backward
        <= reference_edit_distance(left, right)
    )


def test_lines_with_different_characters_skip_banded_and_full_edit_distance(
    monkeypatch,
):
    # Synthetic lines that repeat a shared word, followed by a word unique to each line.
    lines = ["the " * 100 + f"{letter * 3} " * 100 for letter in string.ascii_lowercase]
    left, right = np.triu_indices(len(lines), 1)
    monkeypatch.setattr(
        "snapdelta.llm.edit_bounds._next_columns",
        banded_distance_spy := Mock(wraps=_next_columns),
    )
    monkeypatch.setattr(
        "snapdelta.llm.edit_distance._last_column",
        full_distance_spy := Mock(wraps=_last_column),
    )
    assert not pairs_within_distance(lines, left, right, np.full(len(left), 160)).any()
    assert not banded_distance_spy.called and not full_distance_spy.called


def test_repetitive_near_duplicates_skip_full_edit_distance(monkeypatch):
    # A synthetic line, and a copy with a typo in every tenth word.
    line = "the " * 100
    line_with_typos = ("thx " + "the " * 9) * 10
    monkeypatch.setattr(
        "snapdelta.llm.edit_distance._last_column",
        full_distance_spy := Mock(wraps=_last_column),
    )
    assert (
        within_distance(line, line_with_typos, len(line) // 5)
        and not full_distance_spy.called
    )


@given(
    st.lists(
        st.tuples(st.text("abcé😀", min_size=1, max_size=200), st.integers(120, 600)),
        min_size=1,
        max_size=5,
    )
)
@settings(max_examples=200, deadline=None, database=None)
def test_passage_keys_are_first_last_and_smallest_hashes(patterns):
    lines = [(pattern * length)[:length] for pattern, length in patterns]
    for line, keys in zip(lines, passage_keys(lines, 80).to_pylist(), strict=True):
        hashes = _hash_passages(line, 32)[: len(line) - 31].tolist()
        assert keys == sorted({hashes[0], hashes[-1], *sorted(set(hashes))[:16]})


def test_fingerprints_do_not_depend_on_the_batch():
    rng = Random(0)
    lines = [generate_text(rng, rng.randint(1, 9)).encode() for _ in range(1100)]
    assert (LineHasher()(lines) == LineHasher()(lines[::-1])[::-1]).all()


@pytest.mark.parametrize(("num_words", "recall"), [(12, 0.8), (60, 0.98)])
def test_candidate_pairs_include_typos_and_exclude_unrelated_lines(num_words, recall):
    rng = Random(0)
    originals = [generate_text(rng, num_words, num_words).encode() for _ in range(300)]
    lines_with_typos = [line.replace(b" ", b"q ", 1) for line in originals]
    candidates = set(candidate_pairs(originals + lines_with_typos))
    assert candidates <= set(zip(originals, lines_with_typos)) and len(
        candidates
    ) >= recall * len(originals)


@given(st.text("abcdé😀", min_size=5, max_size=150), st.data())
@settings(max_examples=300, deadline=None, database=None)
def test_edits_within_a_third_of_a_line_preserve_a_passage_key(line, data):
    num_replaced = data.draw(st.integers(0, len(line) // 3))
    start = data.draw(st.integers(0, len(line) - num_replaced))
    edited = (
        line[:start]
        + "x" * (num_replaced + data.draw(st.integers(0, len(line) // 4)))
        + line[start + num_replaced :]
    )
    original_keys, edited_keys = (
        passage_keys(batch, 80)[-1].as_py()
        for batch in ([line], ["y" * len(line), edited])
    )
    assert set(original_keys) & set(edited_keys)


def test_dedup_of_single_word_edits_matches_all_pairs_reference(spark):
    rng = Random(0)
    lines = [
        generate_text(rng, size, size)
        for size in (1, 2, 3, 5, 9, 18, 36)
        for _ in range(16)
    ]
    shortened = [
        line.replace(f" {rng.choice(line.split())} ", " ", 1) for line in lines[::2]
    ]
    rows = list(
        enumerate(
            [
                *lines,
                *shortened,
                *(replace_random_words(rng, line, 1) for line in lines[1::2]),
            ]
        )
    )
    expected = list(brute_force_dedup(rows, lambda lines: combinations(lines, 2)))
    assert sum(num_removed for *_, num_removed in expected) > len(lines) / 3
    assert run_line_dedup(spark, rows) == bag(expected)


def test_keeps_first_occurrence(spark):
    rows = [
        (2, "Sign in!\nOwn line\n\n---\nown   LINE."),
        (1, "sign in\n\n---"),
        (3, "SIGN IN"),
        (4, None),
    ]
    assert sorted(collect_tuples(drop_similar_lines(documents(spark, rows)))) == [
        (1, "sign in\n\n---", 3, 0, []),
        (2, "Own line\n\n---", 5, 2, [0, 4]),
        (3, "", 1, 1, [0]),
        (4, None, 0, 0, []),
    ]


def test_handles_edge_cases_clusters_chains_and_hot_keys(spark, without_broadcasts):
    rng = Random(0)
    original = generate_text(rng, 150, 150)
    chain = [generate_text(rng, 150, 150)]
    for _ in range(60):
        chain.append(replace_random_words(rng, chain[-1], 1))
    # Swapping the halves of a line gives a nearly identical fingerprint but a large edit distance.
    swapped = f"{original[400:]} {original[:400]}"
    variants = [
        replace_random_words(rng, line, rng.randint(1, 3))
        for line in [original] * 80 + [swapped] * 20
    ]
    lines = [
        *chain,
        *variants,
        *["A flood."] * 100,
        replace_random_words(rng, edge_case_texts()[20][1], 30),
    ]
    rng.shuffle(lines)
    rows = [
        *edge_case_texts(),
        *[
            (100 + start, "\n".join(lines[start : start + 3]))
            for start in range(0, len(lines), 3)
        ],
    ]

    normalised = [normalise_lines(line.encode())[0] for line in variants]
    assert not all(is_similar(*pair) for pair in candidate_pairs(normalised))
    assert any(is_similar(*pair) for pair in combinations(normalised[:5], 2))
    assert run_line_dedup(spark, rows) == bag(brute_force_dedup(rows))


def test_keys_are_written_once_and_lines_are_not_shuffled_per_pair(spark, monkeypatch):
    rng = Random(0)
    shared_passage = generate_text(rng, 10, 10)
    lines = [f"{shared_passage} {generate_text(rng, 40, 40)}" for _ in range(60)]
    rows = list(
        enumerate(
            [*lines, *(replace_random_words(rng, line, 1) for line in lines[:10])]
        )
    )
    original_parquet = DataFrameWriter.parquet
    original_cogroup = GroupedData.cogroup
    key_table_paths = []
    shuffle_counts = []

    def record_key_writes(writer, path):
        key_table_paths.extend(
            [Path(urlparse(path).path)] * ("passages" in writer._df.columns)
        )
        original_parquet(writer, path)

    def count_cogroup_inputs(assignments, texts):
        assert not any(table_path.exists() for table_path in key_table_paths)
        shuffle_counts.append((assignments._df.count(), texts._df.count()))
        return original_cogroup(assignments, texts)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_key_writes)
    monkeypatch.setattr(GroupedData, "cogroup", count_cogroup_inputs)
    monkeypatch.setattr(line_dedup, "_BATCH_LENGTH", 400_000)
    assert run_line_dedup(spark, rows) == bag(brute_force_dedup(rows))
    num_assignments, num_texts = max(shuffle_counts)
    assert (
        len(key_table_paths) == 1 and num_assignments == 447 and num_texts == len(rows)
    )


def test_shuffled_rows_scale_linearly_with_lines_sharing_a_passage(spark, monkeypatch):
    rng = Random(0)
    shared_passage = generate_text(rng, 10, 10)
    rows = [
        (doc_id, f"{shared_passage} {generate_text(rng, 40, 40)}")
        for doc_id in range(400)
    ]
    original_cogroup = GroupedData.cogroup
    shuffle_counts = []

    def count_cogroup_inputs(left, right):
        shuffle_counts[-1] += left._df.count() + right._df.count()
        return original_cogroup(left, right)

    monkeypatch.setattr(GroupedData, "cogroup", count_cogroup_inputs)
    for size in (80, 400):
        shuffle_counts.append(0)
        assert run_line_dedup(spark, rows[:size]) == bag(
            (*row, 1, 0) for row in rows[:size]
        )
    assert 0 < shuffle_counts[1] < 7 * shuffle_counts[0]


def test_finds_duplicates_across_splits_of_skewed_bucket(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr("snapdelta.llm.line_buckets._LINES_PER_RANGE", 20)
    monkeypatch.setattr("snapdelta.llm.line_tiles._PART_LENGTH", 15_000)
    monkeypatch.setattr(line_dedup, "_BATCH_LENGTH", 400_000)
    rng = Random(0)
    shared_passage = generate_text(rng, 10, 10)
    template = generate_text(rng, 30, 30)
    # With a typo at every eighth character, the only keys two lines have in common come from the shared passage.
    suffixes = [
        generate_text(rng, size, size) for size in rng.choices(range(20, 60), k=60)
    ]
    suffixes_with_typos = [
        "".join(
            "x" + suffix[start + 1 : start + 8] for start in range(0, len(suffix), 8)
        )
        for suffix in suffixes
    ]
    variants = [replace_random_words(rng, template, 1) for _ in range(60)]
    rows = list(
        enumerate(
            f"{shared_passage} {suffix}"
            for suffix in [*suffixes, *suffixes_with_typos, *variants]
        )
    )
    expected = list(brute_force_dedup(rows, lambda lines: combinations(lines, 2)))
    assert (
        sum(num_removed for *_, num_removed in expected)
        == len(suffixes_with_typos) + len(variants) - 1
    )
    assert bag(
        drop_similar_lines(documents(spark, rows).coalesce(1)).drop("removed_lines")
    ) == bag(expected)


def test_tile_assignments_are_pruned_by_line_length(spark, monkeypatch):
    monkeypatch.setattr("snapdelta.llm.line_tiles._PART_LENGTH", 20_000)
    rng = Random(0)
    shared_passage = generate_text(rng, 10, 10)
    sizes = [int(30 * 2 ** rng.uniform(0, 5)) for _ in range(200)]
    rows = [
        (doc_id, f"{shared_passage} {generate_text(rng, size, size)}")
        for doc_id, size in enumerate(sizes)
    ]
    original_cogroup = GroupedData.cogroup
    avg_fanouts = []

    def record_avg_fanout(left, right):
        avg_fanouts.append(
            left._df.groupBy("bucket", "digest_0")
            .count()
            .agg({"count": "avg"})
            .first()[0]
        )
        return original_cogroup(left, right)

    monkeypatch.setattr(GroupedData, "cogroup", record_avg_fanout)
    assert run_line_dedup(spark, rows) == bag((*row, 1, 0) for row in rows)
    num_splits = sum(len(text) for _, text in rows) / 20_000
    assert len(avg_fanouts) == 2 and max(avg_fanouts) < num_splits / 4


@pytest.mark.parametrize("min_percent", [0, 50, 80, 100])
def test_similar_length_pairs_are_compared_in_exactly_one_tile(
    spark, monkeypatch, min_percent
):
    monkeypatch.setattr("snapdelta.llm.line_tiles._PART_LENGTH", 2_000)
    rng = Random(0)
    lengths = [
        1,
        4,
        5,
        *[400, 500, 800, 1000] * 10,
        8000,
        10_000,
        *(rng.randint(1, 1200) for _ in range(80)),
    ]
    members = [
        (7, rng.getrandbits(64) - 2**63, length, rng.random() < 0.6)
        for length in lengths
    ]
    members_df = spark.createDataFrame(
        members, "bucket bigint, digest_0 bigint, length int, outside boolean"
    )
    tile_sides = defaultdict(dict)
    for assignment in assign_cross_component_tiles(
        add_bucket_splits(members_df.coalesce(1)), min_percent
    ).collect():
        tile_sides[assignment.digest_0][assignment.tile] = assignment.side
    for (_, digest, length, outside), (
        _,
        other_digest,
        other_length,
        other_outside,
    ) in combinations(members, 2):
        num_comparisons = sum(
            tile_sides[other_digest].get(tile) == -side
            for tile, side in tile_sides[digest].items()
        )
        if not (outside or other_outside):
            assert num_comparisons == 0
        elif 100 * min(length, other_length) >= min_percent * max(length, other_length):
            assert num_comparisons == 1


def test_unsplit_bucket_assigns_each_member_once(spark):
    members = [(7, digest, 100 + digest, digest > 5) for digest in range(50)]
    members_df = spark.createDataFrame(
        members, "bucket bigint, digest_0 bigint, length int, outside boolean"
    )
    assignments = assign_cross_component_tiles(
        add_bucket_splits(members_df.coalesce(1)), 80
    ).collect()
    assert sorted(
        (assignment.digest_0, assignment.side) for assignment in assignments
    ) == [(digest, 0) for digest in range(50)]
    assert len({assignment.tile for assignment in assignments}) == 1


def test_filters_out_lines_without_similar_length_candidate():
    lines = pa.table({"digest_0": range(6), "length": [100, 80, 63, 126, 100, 79]})
    assignments = pa.table(
        {"tile": [1, 1, 1, 1, 2, 2, 3], "digest_0": [0, 1, 2, 3, 4, 5, 0]}
    )
    assert filter_lines_with_candidates(assignments, lines, 80)[
        "digest_0"
    ].to_pylist() == [0, 1]
    assert filter_lines_with_candidates(assignments, lines, 0) == lines


def test_keeps_same_bucket_lines_with_dissimilar_lengths(spark):
    rng = Random(0)
    prefix = generate_text(rng, 40, 40)
    rows = [(1, prefix), (2, f"{prefix} {generate_text(rng, 40, 40)}")]
    assert run_line_dedup(spark, rows) == bag((*row, 1, 0) for row in rows)


@given(
    st.text("aZΣİé .-\t\r\v\f\n\x1c\xa0", max_size=30).map(str.encode)
    | st.binary(max_size=30)
)
@settings(max_examples=500, deadline=None, database=None)
def test_normalise_lines_lowercases_and_collapses_separators(text):
    cleaned = (
        text.decode(errors="replace")
        .lower()
        .translate(dict.fromkeys(string.punctuation.encode(), " "))
    )
    assert normalise_lines(text) == [
        b" ".join(line.split()) for line in cleaned.encode().split(b"\n")
    ]


def test_empty_table_and_empty_text(spark):
    assert run_line_dedup(spark, []) == bag([])
    assert run_line_dedup(spark, [(1, "")]) == bag([(1, "", 1, 0)])


def test_job_matches_reference_on_sample_corpus(spark, corpus_dir, corpus):
    result_df = queries.deduplicated_lines(spark, corpus_dir).drop("removed_lines")
    assert bag(result_df) == bag(brute_force_dedup(corpus.items()))
