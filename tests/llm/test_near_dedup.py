"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from farehouse.llm import near_dedup
from farehouse.llm.components import connected_components
from farehouse.llm.minhash import MinHash
from farehouse.llm.near_dedup import near_duplicates
from farehouse.llm.workspace import Workspace
from tests.compare import assert_same_rows
from tests.llm.builders import generate_words, make_text_df, split_words


def get_shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(rows, width):
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return [
        (i, len(shingles[i]), min(group), i == min(group))
        for i, group in groups.items()
    ]


def apply_random_edits(original, num_edits, seed):
    rng, edited = random.Random(seed), list(original)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = rng.choice(["x", "y"])
    return edited


def test_groups_match_brute_force_near_threshold_across_tiles(spark):
    original = generate_words(1, 100)
    long_doc = generate_words(2, 400)
    boilerplate = generate_words(3, 40)
    numbers = [str(number) for number in range(13)]
    corpus = [
        *(apply_random_edits(original, seed % 6, seed) for seed in range(120)),
        *(long_doc[start : start + 100] for start in range(0, 300, 9)),
        *(boilerplate + generate_words(100 + seed, seed % 20) for seed in range(60)),
        *(numbers, numbers[:11], numbers[3:]),
        *(["Ab", "É"], ["aB\n", "É"], ["ab", "é"], ["ab"], [], []),
        *(
            apply_random_edits(generate_words(4, 20_000), num_edits, 0)
            for num_edits in (0, 100)
        ),
    ]
    ids = random.Random(0).sample(range(-500, 500), len(corpus))
    rows = [*zip(ids, map(" ".join, corpus)), (2**62, None)]
    docs_df = make_text_df(
        spark, [*rows, rows[0], (ids[1], ""), (None, "ab")], "kept", "bucket", "node"
    )
    result_df = near_duplicates(docs_df, MinHash(shingle_words=4), tile_shingles=8_000)
    assert_same_rows(
        result_df, [*brute_force_near_duplicates(rows, 4), (None, 1, None, True)]
    )


def make_templated_document(doc_id, template, num_unique_words):
    return doc_id, " ".join(
        template + [f"{doc_id}-{n}" for n in range(num_unique_words)]
    )


def test_templated_documents_below_threshold_are_not_paired(spark, monkeypatch):
    original_links = near_dedup._links
    tile_row_counts = []

    def links_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    # Every pair has a Jaccard similarity of 100/128, just below the threshold.
    rows = [
        make_templated_document(doc_id, generate_words(1, 104), 14)
        for doc_id in range(600)
    ]
    result_df = near_duplicates(make_text_df(spark, rows), tile_shingles=8_000)
    assert_same_rows(result_df, [(doc_id, 114, doc_id, True) for doc_id, _ in rows])
    assert tile_row_counts[1:] == [0]


@pytest.mark.parametrize(
    "tile_shingles", [80, 8_000], ids=["split buckets", "whole buckets"]
)
def test_finds_all_links_for_documents_with_many_unique_shingles(
    spark, monkeypatch, tile_shingles
):
    original_bucket_members = near_dedup._bucket_members
    original_leader_groups = near_dedup._leader_groups

    def bucket_members_without_leaders(members_df, workspace):
        return original_bucket_members(members_df, workspace).selectExpr(
            "* EXCEPT (leader)", "-1L AS leader"
        )

    def group_first_five_docs(members_df):
        first_five_df = members_df.filter("doc_id < 5")
        return original_leader_groups(
            first_five_df.selectExpr("* EXCEPT (leader)", "0L AS leader")
        )

    # Limit the first pass to five documents so the second pass must find all other links.
    monkeypatch.setattr(near_dedup, "_bucket_members", bucket_members_without_leaders)
    monkeypatch.setattr(near_dedup, "_leader_groups", group_first_five_docs)
    unique_word_counts = {
        1: [3, 4, 5, 6, 7, 13, 21, 22, 23, 25, 26],
        2: [12, 13, 13, 14, 20],
        3: [13, 13],
    }
    doc_specs = [
        (seed, count) for seed, counts in unique_word_counts.items() for count in counts
    ]
    rows = [
        make_templated_document(i, generate_words(seed, 104), count)
        for i, (seed, count) in enumerate(doc_specs)
    ]
    result_df = near_duplicates(make_text_df(spark, rows), tile_shingles=tile_shingles)
    assert_same_rows(result_df, brute_force_near_duplicates(rows, 5))


def test_signature_filter_prunes_dissimilar_pairs_and_keeps_pairs_at_threshold():
    minhash = MinHash(shingle_words=1)
    base_words = [f"w{n}" for n in range(90)]

    def count_candidates(num_shared):
        samples = (random.Random(n).sample(base_words, num_shared) for n in range(500))
        variants = (
            sample + [f"{n}-{i}" for i in range(90 - num_shared)]
            for n, sample in enumerate(samples)
        )
        shingle_sets = minhash.shingle_sets(
            pa.array(map(" ".join, [base_words, *variants]))
        )
        return len(
            minhash.plausible(minhash.signatures(*shingle_sets), 0, np.arange(1, 501))
        )

    assert (count_candidates(80), count_candidates(50)) == (500, 0)
    assert (1 - 0.8**minhash.band_rows) ** minhash.bands <= minhash.miss_probability


def test_connected_components_merges_long_chains_and_large_stars_across_partitions(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    chain = random.Random(0).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 400)), (5, 5)]
    edges_df = session.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    with Workspace(session, "test") as workspace:
        assert_same_rows(
            connected_components(edges_df, workspace),
            [
                *((n, 0) for n in range(1, 40)),
                *((n, 100) for n in [*range(101, 400), 999]),
            ],
        )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_text_df(spark, [])).isEmpty()
