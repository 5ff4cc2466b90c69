import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formlens.llm import tables
from formlens.llm.exact_dedup import CuckooFilter, DigestIndex, find_exact_duplicates
from formlens.operators import joins
from formlens.runtime import create_small_dataframe
from tests.llm.support import (
    collect_by_id,
    documents,
    deduplicate_by_id,
    random_text,
    with_edge_case_rows,
)


def digest(number):
    return hashlib.sha256(str(number).encode()).digest()


def keys(numbers):
    return np.frombuffer(b"".join(map(digest, numbers)), "<u8").reshape(-1, 4).copy()


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.tuples(st.booleans(), st.lists(st.integers(0, 150), max_size=90)), max_size=6
    )
)
def test_filter_behaves_like_a_set(operations):
    cuckoo, reference = CuckooFilter(1), set()
    for is_insert, numbers in operations:
        if is_insert:
            expected = [
                number in reference or number in numbers[:i]
                for i, number in enumerate(numbers)
            ]
            assert cuckoo.insert(keys(numbers)).tolist() == expected
            reference |= set(numbers)
        else:
            assert cuckoo.delete(keys(numbers)).tolist() == [
                number in reference for number in numbers
            ]
            reference -= set(numbers)
        assert set(np.flatnonzero(cuckoo.contains(keys(range(151))))) == reference


def test_filter_resizes_only_when_nearly_full_and_preserves_keys():
    cuckoo = CuckooFilter(1_024)
    cuckoo.insert(keys(range(3_700)))
    assert len(cuckoo.fingerprints) == 1_024
    cuckoo.insert(keys(range(5_000)))
    assert len(cuckoo.fingerprints) == 2_048 and len(cuckoo.live_keys()) == 5_000
    assert (
        cuckoo.contains(keys(range(6_000))).tolist() == [True] * 5_000 + [False] * 1_000
    )


def test_fingerprint_collisions_are_resolved_by_stored_key():
    colliding_keys = keys([1, 1])
    cuckoo = CuckooFilter()
    colliding_keys[1, 3] += 1
    cuckoo.insert(colliding_keys[:1])
    assert not cuckoo.delete(colliding_keys[1:]).any()
    assert cuckoo.contains(colliding_keys).tolist() == [True, False]


def test_index_insert_delete_save_and_load(spark, tmp_path):
    def make_digest_df(numbers):
        return create_small_dataframe(
            spark,
            [(None,), *[(digest(number),) for number in numbers]],
            "digest binary",
        ).repartition(2)

    def assert_hits(hits, numbers):
        assert sorted(bytes(row.digest) for row in hits.collect()) == sorted(
            map(digest, numbers)
        )

    index, hits = DigestIndex.empty(spark, 10).insert(
        make_digest_df([*range(900), *[7] * 400, 8])
    )
    assert_hits(hits, [7, 8])
    index, hits = index.delete(make_digest_df([7, 9, 5_000]))
    assert_hits(hits, [7, 9])
    index.save(str(tmp_path / "index"))
    index = DigestIndex.load(spark, str(tmp_path / "index"))
    assert index.count() == 898
    assert_hits(index.look_up(make_digest_df([7, 8, 5_000])), [8])
    assert_hits(index.insert(make_digest_df([7, 8]))[1], [8])


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_duplicate_groups_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    long_text = random_text(200_000, 0)
    texts = [
        random_text(20, n % 150) if n % 3 else "the hot text" + " " * (n % 7)
        for n in range(600)
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            long_text,
            long_text.replace(" ", "\n"),
            long_text + ".",
            "a\u00a0b",
            "ab",
            "a\vb",
            "AB",
        ]
    )
    texts_by_id = deduplicate_by_id(rows)
    groups = {}
    expected = {}
    for doc_id, text in texts_by_id.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append(doc_id)
    for content, ids in groups.items():
        canonical_id = min(ids, key=lambda doc_id: (-len(texts_by_id[doc_id]), doc_id))
        expected |= {
            member_id: (
                canonical_id,
                len(ids),
                member_id == canonical_id,
                hashlib.sha256(content.encode()).hexdigest(),
            )
            for member_id in ids
        }
    assert collect_by_id(find_exact_duplicates(documents(spark, rows))) == expected


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
