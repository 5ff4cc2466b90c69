import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from formlens.llm import prefix_trie
from formlens.llm.prefix_trie import (
    build_prefix_trie,
    nodes_with_end_digests,
    with_last_turns,
)
from formlens.runtime import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Synthetic chat turns for testing.
SAMPLE_MESSAGES = [
    ("user", "hello there"),
    ("assistant", "hello there"),
    ("user", "one two\tthree"),
    ("use", "rhello there"),
]


def brute_force_trie_nodes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[
                tuple((role or "", text or "") for role, text in turns[:depth])
            ].append(conv_id)
    parents = {node[:-1] for node in ids_by_prefix if node}
    nodes = []
    saved_words = {
        node: (len(ids) - 1) * len(re.findall(r"\S+", node[-1][1], re.A))
        for node, ids in ids_by_prefix.items()
        if node
    }
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        position = ids[0], len(node), ids_by_prefix[node[:-1]][0] if node else None
        child_and_leaf_counts = sum(
            len(other) == len(node) + 1 for other in subtree
        ), sum(other not in parents for other in subtree)
        n_saved = sum(saved_words.get(other, 0) for other in subtree)
        nodes.append(
            (
                *position,
                len(ids),
                *child_and_leaf_counts,
                n_saved,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(nodes)


def make_turns_df(spark, conversations: dict[int, list[tuple]]):
    rows = [
        (conv_id, 3 * n - 4, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    turns = with_conflicting_columns(
        create_small_dataframe(spark, rows, TURNS_SCHEMA).repartition(3)
    )
    return turns.withColumns(
        dict.fromkeys(
            ["path", "depth", "first", "kind", "step", "position"], lit("extra")
        )
    )


def make_trie(spark, conversations: dict[int, list[tuple]]):
    return build_prefix_trie(
        make_turns_df(spark, conversations),
        create_small_dataframe(spark, zip(conversations), "conv_id long"),
    )


def collect_nodes(trie) -> list[tuple]:
    return sorted(map(tuple, nodes_with_end_digests(trie).collect()))


@pytest.fixture
def many_partitions(spark):
    original_conf = {name: spark.conf.get(name) for name in MANY_PARTITIONS_CONF}
    for name, value in MANY_PARTITIONS_CONF.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def test_builds_expected_trie_for_small_example(spark):
    greeting, reply, counting_turn = SAMPLE_MESSAGES[:3]
    trie = make_trie(
        spark,
        {
            5: [greeting, reply],
            3: [greeting, counting_turn],
            9: [greeting],
            7: [greeting, counting_turn],
            8: [reply],
        },
    )
    assert sorted(trie.nodes.collect()) == [
        (3, 0, None, 5, 2, 3, 9),
        (3, 1, 3, 4, 2, 2, 9),
        (3, 2, 3, 2, 0, 1, 3),
        (5, 2, 3, 1, 0, 1, 0),
        (8, 1, 3, 1, 0, 1, 0),
    ]
    assert sorted(trie.ends.collect()) == [
        (3, 1, [9]),
        (3, 2, [3, 7]),
        (5, 2, [5]),
        (8, 1, [8]),
    ]


@pytest.mark.parametrize("merge_bits", [1, 8])
def test_forests_merged_across_batches_and_partitions_match_brute_force(
    spark, many_partitions, tiny_batches, monkeypatch, merge_bits
):
    monkeypatch.setattr(prefix_trie, "MERGE_BITS", merge_bits)
    rng = random.Random(merge_bits)
    ids = [*rng.sample(range(-500, 500), 400), 2**63 - 1, -(2**63)]
    conversations = {
        conv_id: rng.choices(SAMPLE_MESSAGES, [6, 2, 1, 1], k=rng.randint(0, 7))
        for conv_id in ids
    }
    conversations |= dict.fromkeys(ids[::3], SAMPLE_MESSAGES[:3])
    trie = make_trie(spark, conversations)
    assert collect_nodes(trie) == brute_force_trie_nodes(conversations)
    assert max(len(row.conv_ids) for row in trie.ends.collect()) <= 7


def test_handles_edge_case_texts_and_long_turns_and_conversations(spark):
    long_conversation = [("user", f"turn {index}") for index in range(300)]
    conversations = {
        index: [(None, text), ("", "word " * 50_000)]
        for index, text in enumerate(EDGE_CASE_TEXTS * 2)
    }
    conversations |= {
        100: long_conversation,
        101: long_conversation[:200] + SAMPLE_MESSAGES,
        102: [(text, None) for text in EDGE_CASE_TEXTS],
    }
    assert collect_nodes(make_trie(spark, conversations)) == brute_force_trie_nodes(
        conversations
    )


def test_conversations_can_be_reconstructed_from_nodes(spark, many_partitions):
    rng = random.Random(0)
    messages = [*SAMPLE_MESSAGES, (None, None), ("user", EDGE_CASE_TEXTS[-1])]
    conversations = {
        conv_id: rng.choices(messages, k=rng.randint(0, 5)) for conv_id in range(-5, 60)
    }
    conversations[60] = rng.choices(messages, k=150)
    edge_case_df = create_small_dataframe(
        spark,
        [(61, 0, *SAMPLE_MESSAGES[0])] * 2 + [(None, 0, *SAMPLE_MESSAGES[1])],
        TURNS_SCHEMA,
    )
    turns_df = make_turns_df(spark, conversations).unionByName(
        edge_case_df, allowMissingColumns=True
    )
    conversations[61] = [SAMPLE_MESSAGES[0]] * 2
    trie = build_prefix_trie(
        turns_df, create_small_dataframe(spark, zip(conversations), "conv_id long")
    )
    nodes = {
        (node.conv_id, node.depth): node
        for node in with_last_turns(trie.nodes, turns_df).collect()
    }

    def reconstruct_path(conv_id: int, depth: int) -> list[tuple]:
        node = nodes[conv_id, depth]
        return (
            [*reconstruct_path(node.parent_conv_id, depth - 1), (node.role, node.text)]
            if depth
            else []
        )

    reconstructed = {
        member_id: reconstruct_path(end.conv_id, end.depth)
        for end in trie.ends.collect()
        for member_id in end.conv_ids
    }
    assert reconstructed == {
        key: [(role or "", text or "") for role, text in turns]
        for key, turns in conversations.items()
    }
    assert nodes[-5, 0].text is None and len(nodes) < sum(
        map(len, conversations.values())
    )


def test_turn_ordering_puts_nulls_first_keeps_duplicates_and_breaks_ties_deterministically(
    spark,
):
    greeting, reply, counting_turn = SAMPLE_MESSAGES[:3]
    rows = [
        (1, 0, *reply),
        (1, None, *greeting),
        (1, 0, *reply),
        (None, 0, *counting_turn),
    ]
    assert collect_nodes(
        build_prefix_trie(create_small_dataframe(spark, rows, TURNS_SCHEMA))
    ) == brute_force_trie_nodes({1: [greeting, reply, reply]})
    tied_df = create_small_dataframe(
        spark,
        [
            (1, 0, *greeting),
            (1, 0, *counting_turn),
            (2, 5, *counting_turn),
            (2, 5, *greeting),
        ],
        TURNS_SCHEMA,
    )
    assert [row.n_convs for row in build_prefix_trie(tied_df).nodes.collect()] == [
        2,
        2,
        2,
    ]


@pytest.mark.parametrize("conversations", [{}, {4: [], 2: []}])
def test_empty_input_and_empty_conversations(spark, conversations):
    assert collect_nodes(make_trie(spark, conversations)) == brute_force_trie_nodes(
        conversations
    )
