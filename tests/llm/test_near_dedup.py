import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from formlens.llm import near_dedup
from formlens.llm.near_dedup import MinHash, find_near_duplicates, build_shingle_sets
from formlens.runtime import create_small_dataframe
from tests.llm.support import (
    collect_by_id,
    documents,
    deduplicate_by_id,
    random_text,
    reference_connected_components,
    with_edge_case_rows,
    words,
)


def brute_force_clusters(texts, n_words):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = text.encode().lower().split()
        starts = range(max(1, len(tokens) - n_words + 1))
        shingles[doc_id] = {
            tuple(tokens[start : start + n_words]) for start in starts
        } - {()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]) > 0
    ]
    return {
        node: (len(shingles[node]), root, node == root)
        for node, root in reference_connected_components(shingles, edges).items()
    }


def apply_random_edits(base_words, n_edits, seed):
    edited_words = list(base_words)
    for position in random.Random(seed).sample(range(len(base_words)), n_edits):
        edited_words[position] = f"edit{seed}"
    return " ".join(edited_words)


def make_corpus():
    base_words = words(120, 1_001)
    chain_words = words(600, 1_002)
    long_doc_words = words(20_000, 1_003)
    numbered_words = [f"w{n}" for n in range(101)]
    return [
        *[
            (
                apply_random_edits(base_words, n % 9, n)
                if n % 3 == 0
                else random_text(5 + n % 60, n)
            )
            for n in range(1, 330)
        ],
        *[apply_random_edits(base_words, n % 12, n) for n in range(400, 480)],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 500, 8)],
        *[
            " ".join(numbered_words),
            " ".join(numbered_words[:81]),
            " ".join(numbered_words[21:]),
        ],
        *[
            " ".join(long_doc_words),
            apply_random_edits(long_doc_words, 50, 1),
            "One TWO",
            "one\ttwo ",
            "É",
            "é",
            "x x x x x x",
            "x x",
        ],
    ]


@pytest.mark.parametrize("n_words", [2, 5])
def test_components_match_brute_force(spark, monkeypatch, n_words):
    monkeypatch.setattr(near_dedup, "PART_WEIGHT", 12)
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 25)
    rows = with_edge_case_rows(make_corpus())
    assert collect_by_id(
        find_near_duplicates(documents(spark, rows), n_words)
    ) == brute_force_clusters(deduplicate_by_id(rows), n_words)


def make_templated_page(n_suffix_words, seed, vocab_size=10**9):
    """Return a page made of a shared template followed by random words."""
    rng = random.Random(seed)
    return " ".join(
        [
            *(f"t{n}" for n in range(104)),
            *(f"w{rng.randrange(vocab_size)}" for _ in range(n_suffix_words)),
        ]
    )


def test_templated_page_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "PART_WEIGHT", 8)
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 25)
    distinct_pages = [make_templated_page(20 + n % 9, n) for n in range(200)]
    near_duplicates = [f"{text} and more" for text in distinct_pages[::20]]
    rows = list(
        enumerate(
            [
                *distinct_pages,
                *near_duplicates,
                make_templated_page(4, 0),
                *(make_templated_page(24, n, 9) for n in range(150)),
            ]
        )
    )
    expected = brute_force_clusters(dict(rows), 2)
    assert 50 < len({component for _, component, _ in expected.values()}) < 200
    assert collect_by_id(find_near_duplicates(documents(spark, rows), 2)) == expected


def test_comparison_count_is_bounded_for_templated_pages(spark, monkeypatch):
    n_comparisons = spark.sparkContext.accumulator(0)
    original_exact_test = near_dedup._exact_test
    n_pages = 20_000

    def counting_exact_test(*args):
        make_matcher = original_exact_test(*args)

        def make_counting_matcher(members):
            matcher = make_matcher(members)
            return lambda left, right: n_comparisons.add(len(left)) or matcher(
                left, right
            )

        return make_counting_matcher

    monkeypatch.setattr(near_dedup, "_exact_test", counting_exact_test)
    # Every pair of pages has Jaccard similarity 100 / 136, except for the last ten pages, which extend the first ten.
    pages = [make_templated_page(18, n) for n in range(n_pages)] + [
        make_templated_page(25, n) for n in range(10)
    ]
    duplicates_df = find_near_duplicates(documents(spark, enumerate(pages))).filter(
        "NOT kept"
    )
    assert collect_by_id(duplicates_df) == {
        n_pages + n: (125, n, False) for n in range(10)
    }
    assert n_comparisons.value < near_dedup.PART_WEIGHT * n_pages


def test_handles_tiles_spanning_batches(spark, tiny_batches):
    rows = list(enumerate(make_corpus()[380:440]))
    assert collect_by_id(
        find_near_duplicates(documents(spark, rows))
    ) == brute_force_clusters(dict(rows), 5)


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("n_shared", [0, 100, 160])
def test_corrected_jaccard_estimate_is_unbiased(bits, n_shared):
    minhash = MinHash(0.8, bits=bits)
    size = 100 + n_shared // 2
    spans = range(size), range(200 - size, 200)
    texts_by_side = [
        [" ".join(f"{pair}-{n}" for n in span) for pair in range(100)] for span in spans
    ]
    left, right = (
        minhash.signatures(minhash.minima(build_shingle_sets(pa.array(texts), 1)))
        for texts in texts_by_side
    )
    assert left.nbytes == 100 * 256 * bits // 8
    assert minhash.estimate(left, right).mean() == pytest.approx(
        n_shared / 200, abs=0.02
    )


def test_pairs_at_threshold_become_candidates():
    minhash = MinHash(0.8)
    texts_by_side = [
        [" ".join(f"{pair}-{n}" for n in range(size)) for pair in range(3_000)]
        for size in (8, 10)
    ]
    left, right = (
        minhash.minima(build_shingle_sets(pa.array(texts), 1))
        for texts in texts_by_side
    )
    assert (minhash.band_keys(left) == minhash.band_keys(right)).any(axis=1).all()
    assert (
        minhash.estimate(minhash.signatures(left), minhash.signatures(right))
        >= minhash.min_estimate
    ).all()


def test_fully_connected_tile_needs_one_comparison_per_member():
    comparison_counts = []

    def make_matcher(_):
        return lambda left, right: comparison_counts.append(len(left)) or np.ones(
            len(left), bool
        )

    members = pa.table(
        {
            **{name: [0] * 500 for name in near_dedup.TILE_COLUMNS},
            "component": range(500),
        }
    )
    assert (
        len(near_dedup._spanning_forest(members, make_matcher))
        == sum(comparison_counts)
        == 499
    )


def test_contraction_finds_components_of_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "MAX_EDGES_IN_A_TASK", 20)
    nodes = random.Random(0).sample(range(-500, 500), 400)
    star_edges = [(nodes[200], node) for node in nodes[200:380]]
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *star_edges,
        *zip(nodes[380:390], nodes[390:]),
    ]
    components_df = near_dedup.connected_components(
        create_small_dataframe(spark, edges * 2, near_dedup.EDGE_SCHEMA)
    )
    assert collect_by_id(components_df) == {
        node: (root,)
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    }
