import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from snapdelta.llm import queries
from snapdelta.llm.golay import fuzzy_keys, nearby_codewords
from snapdelta.llm.near_dedup import drop_near_copies, group_near_copies
from tests.llm.corpora import (
    documents,
    reference_connected_components,
    edge_case_texts,
    generate_text,
    replace_random_words,
)
from tests.support import bag, collect_tuples


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force_groups(rows):
    """Return (doc_id, unsigned fingerprint, group's minimum doc_id, group's minimum fingerprint) for each row."""
    fingerprints = [fingerprint(text) for _, text in rows]
    edges = (
        (left, right)
        for left, right in combinations(set(fingerprints), 2)
        if (left ^ right).bit_count() <= 4
    )
    components = reference_connected_components(fingerprints, edges)
    doc_components = sorted(
        (doc_id, components[simhash])
        for (doc_id, _), simhash in zip(rows, fingerprints)
        if doc_id is not None
    )
    min_doc_ids = {root: doc_id for doc_id, root in reversed(doc_components)}
    return [
        (doc_id, simhash, min_doc_ids.get(components[simhash]), components[simhash])
        for (doc_id, _), simhash in zip(rows, fingerprints)
    ]


def assert_groups_match_brute_force(spark, rows):
    actual = collect_tuples(group_near_copies(documents(spark, rows)))
    actual_unsigned = bag(
        (doc_id, simhash % 2**64, component_id)
        for doc_id, simhash, component_id in actual
    )
    assert actual_unsigned == bag(row[:3] for row in brute_force_groups(rows))


def test_nearby_codewords_match_codewords_of_word_and_its_neighbours():
    words = np.random.default_rng(0).integers(1 << 23, size=500)
    for word, codewords in zip(words, nearby_codewords(words)):
        neighbours = word ^ np.array([0, *(1 << bit for bit in range(23))])
        assert set(codewords) - {-1} == set(nearby_codewords(neighbours)[:, 0])


def test_fingerprints_within_hamming_distance_four_share_a_key():
    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in range(5)
        for bits in combinations(range(64), distance)
    ]
    rng = np.random.default_rng(0)
    for mask_batch in np.array_split(
        np.array(flip_masks, np.uint64).view(np.int64), 200
    ):
        originals = rng.integers(-(2**63), 2**63, size=len(mask_batch))
        keys = np.sort(
            np.hstack(
                [fuzzy_keys(originals) * 2, fuzzy_keys(originals ^ mask_batch) * 2 + 1]
            )
        )
        assert (
            ((keys[:, 1:] ^ keys[:, :-1] == 1) & (keys[:, :-1] >= 0)).any(axis=1).all()
        )


def test_edge_case_texts(spark):
    assert_groups_match_brute_force(spark, edge_case_texts())


def test_groups_variants_edit_chains_and_exact_duplicates(spark, without_broadcasts):
    rng = Random(0)
    original = generate_text(rng, 400)
    edit_chain = [generate_text(rng, 400)]
    for _ in range(80):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    texts = [
        *edit_chain,
        *[replace_random_words(rng, original, rng.randint(1, 6)) for _ in range(200)],
        *[original] * 150,
    ]
    rng.shuffle(texts)
    assert_groups_match_brute_force(spark, list(enumerate(texts)))


def test_keeps_exactly_one_unmodified_row_per_group(spark):
    docs = documents(spark, edge_case_texts())
    deduplicated_df = drop_near_copies(docs)
    rows = collect_tuples(deduplicated_df)
    assert deduplicated_df.dtypes == docs.dtypes and bag(rows) <= bag(docs)
    assert bag(row[:1] for row in rows) == bag(
        group[:1]
        for group in {row[2:] for row in brute_force_groups(edge_case_texts())}
    )


def test_empty_table(spark):
    assert drop_near_copies(documents(spark, [])).collect() == []


def test_rejects_max_distance_beyond_recall_guarantee(spark):
    with pytest.raises(ValueError, match="distance"):
        group_near_copies(documents(spark, []), max_distance=5)


def test_job_groups_near_duplicates_in_the_corpus(spark, corpus_dir, corpus):
    result = queries.near_duplicates(spark, corpus_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,fingerprint:string,component_id:bigint>"
    )
    assert bag(result) == bag(
        (doc_id, f"{simhash:016x}", component_id)
        for doc_id, simhash, component_id, _ in brute_force_groups(corpus.items())
    )
