from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from snapdelta.llm import queries
from snapdelta.llm.mixing import compute_source_quotas, mix_sources, schedule_mixture
from tests.llm.corpora import documents, edge_case_texts
from tests.support import bag


def make_documents_by_source(spark, source_counts):
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    return documents(
        spark, [(doc_id, "text", source) for doc_id, source in enumerate(sources)]
    )


def earliest_deadline_first(weights, block_counts):
    """Return the source scheduled in each slot, stopping when the chosen source has no blocks left."""
    period = sum(weights.values())
    scheduled = Counter()
    schedule = []
    while True:
        released = [
            name
            for name, weight in weights.items()
            if scheduled[name] * period // weight <= len(schedule)
        ]
        next_source = min(
            released,
            key=lambda name: -(-(scheduled[name] + 1) * period // weights[name]),
        )
        if scheduled[next_source] == block_counts[next_source]:
            return schedule
        scheduled[next_source] += 1
        schedule.append(next_source)


def max_lag(schedule, target_shares):
    scheduled, max_deviation = Counter(), 0
    for num_slots, source in enumerate(schedule, start=1):
        scheduled[source] += 1
        max_deviation = max(
            max_deviation,
            *(
                abs(scheduled[name] - share * num_slots)
                for name, share in target_shares.items()
            ),
        )
    return max_deviation


def test_schedule_is_earliest_deadline_first_with_lag_below_one_block(
    spark, without_broadcasts
):
    # Sorting by deadline alone would let the heavy source run several blocks ahead.
    weights = {"heavy": 11, **{f"light{i}": 1 for i in range(7)}, "medium": 5}
    docs = make_documents_by_source(
        spark,
        {
            name: 300 if name == "heavy" else 13 * weight
            for name, weight in weights.items()
        },
    )
    rows = schedule_mixture(docs, weights, block_size=2).collect()
    assert len(rows) == docs.count() and all(
        row.release <= row.slot < row.deadline for row in rows
    )
    assert sorted(row.rank for row in rows if row.source == "heavy") == list(range(300))

    source_by_slot = dict(
        sorted((row.slot, row.source) for row in rows if row.selected)
    )
    block_counts = Counter(
        source for source, _ in {(row.source, row.block) for row in rows}
    )
    assert source_by_slot == dict(
        enumerate(earliest_deadline_first(weights, block_counts))
    )
    assert (
        max_lag(
            source_by_slot.values(),
            {name: Fraction(weight, 23) for name, weight in weights.items()},
        )
        < 1
    )


def test_unlisted_sources_share_a_weight_and_zero_weight_sources_are_excluded(spark):
    docs = make_documents_by_source(spark, {"a": 10, "muted": 5, "stray": 2, None: 1})
    mixed_df = mix_sources(docs, {"a": 2, "muted": 0, None: 1}, block_size=1)
    rows = mixed_df.collect()
    assert mixed_df.dtypes == docs.dtypes and bag(rows) <= bag(docs)
    assert [row.source == "a" for row in rows] == [True, True, False] * 3 + [True, True]


def test_mixing_preserves_edge_case_rows(spark):
    docs = documents(spark, edge_case_texts())
    assert bag(mix_sources(docs, compute_source_quotas(docs))) == bag(docs)


def verify_order_and_count_selected(docs):
    """Assert that the schedule is earliest-deadline-first and return the selected document count per source."""
    rows = schedule_mixture(docs, compute_source_quotas(docs)).collect()
    assert len(rows) == docs.count() and all(
        row.release <= row.slot < row.deadline for row in rows
    )
    selected_rows = [row for row in rows if row.selected]
    block_counts = Counter(
        source for source, _ in {(row.source, row.block) for row in selected_rows}
    )
    weights = dict(
        sorted(block_counts.items(), key=lambda item: (-item[1], item[0] or ""))
    )
    assert {(row.slot, row.source) for row in selected_rows} == set(
        enumerate(earliest_deadline_first(weights, block_counts))
    )
    expected_shares = {
        name: weight / block_counts.total() for name, weight in weights.items()
    }
    assert {row.source: row.target_share for row in rows} == expected_shares
    return Counter(row.source for row in selected_rows)


def test_quotas_cap_hot_source_and_preserve_long_tail(spark, without_broadcasts):
    tail_counts = {None: 2, **{f"tiny{i}": 3 for i in range(200)}}
    # 1,212 documents across 202 sources average six per source.
    assert verify_order_and_count_selected(
        make_documents_by_source(spark, {"hot": 610, **tail_counts})
    ) == {"hot": 6, **tail_counts}


def test_below_average_sources_are_not_downsampled_in_large_corpus(spark):
    source_counts = {
        "hot": 40_000,
        "a": 9_999,
        "b": 9_001,
        "c": 9_002,
        "d": 7_013,
        "e": 4_954,
        "f": 16,
        "g": 15,
    }
    assert verify_order_and_count_selected(
        make_documents_by_source(spark, source_counts)
    ) == {**source_counts, "hot": 10_000}


@pytest.mark.parametrize("seed", range(4))
def test_short_spans_match_single_pass_schedule(spark, monkeypatch, seed):
    monkeypatch.setattr("snapdelta.llm.timetable.MIN_SPAN", 1)
    rng = Random(seed)
    weights = {
        f"source{i:02}": rng.choice([1, 2, 3, 7, rng.randint(1, 200)])
        for i in range(25)
    }
    rows = schedule_mixture(
        make_documents_by_source(spark, weights), weights, block_size=1
    ).collect()
    assert sorted((row.slot, row.source) for row in rows) == list(
        enumerate(earliest_deadline_first(weights, weights))
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, compute_source_quotas(docs)).collect() == []


@pytest.mark.parametrize("weights", [{"a": -1}, {"a": 0.5}, {"a": 10_001}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        schedule_mixture(documents(spark, []), weights)


def test_job_schedules_the_corpus(spark, corpus_dir, corpus):
    rows = queries.source_mixture(spark, corpus_dir).collect()
    source_by_slot = dict(
        sorted((row.slot, row.source) for row in rows if row.selected)
    )
    assert sorted(row.doc_id for row in rows) == sorted(corpus) and list(
        source_by_slot
    ) == list(range(len(source_by_slot)))
    assert (
        max_lag(source_by_slot.values(), {row.source: row.target_share for row in rows})
        < 1
    )
