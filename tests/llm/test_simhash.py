import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starsift.llm import queries, vantage
from starsift.llm.simhash import drop_near_duplicates, group_fingerprints, simhash
from starsift.sources.scratch import materialize
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, frame, as_tuples, read_table_records


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3)) if words
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_cluster_labels(ids, fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    labels = np.array(ids, np.int64)
    src, dst = np.nonzero(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
    return labels.tolist()


def flip_random_bits(rng, fingerprint, count, bit_positions=range(64)):
    return int(fingerprint) ^ sum(
        1 << int(bit) for bit in rng.choice(bit_positions, count, replace=False)
    )


def test_near_duplicates_matches_brute_force(spark, any_corpus):
    documents = read_table_records(any_corpus, "documents")
    ids = [row["doc_id"] for row in documents]
    fingerprints = [compute_reference_simhash(row["text"] or "") for row in documents]
    expected = zip(
        ids,
        (f"{fp:016x}" for fp in fingerprints),
        brute_force_cluster_labels(ids, fingerprints, 4),
    )
    assert_same_rows(queries.near_duplicates(spark, any_corpus), list(expected))


def test_bit_counts_do_not_overflow_on_long_text():
    text = "same " * 140_000
    assert simhash(text.encode()) % (1 << 64) == compute_reference_simhash("same " * 4)


@pytest.mark.parametrize("max_distance", [1, 4, 7])
def test_grouping_is_exact_across_shards_and_in_dense_clusters(
    unbroadcast, max_distance
):
    rng = np.random.default_rng(max_distance)
    seeds = rng.integers(0, 1 << 64, 700, np.uint64).tolist()
    fingerprints = seeds + [
        flip_random_bits(rng, seed, max_distance + i % 2)
        for i, seed in enumerate(seeds)
    ]
    fingerprints += [
        flip_random_bits(rng, seeds[0], 7, range(22, 64)) for _ in range(900)
    ] + [seeds[1]] * 300
    for _ in range(40):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], max_distance))
    ids = rng.permutation(len(fingerprints)).tolist()
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = materialize(
        frame(unbroadcast, zip(ids, signed), "doc_id long, fingerprint long"), "prints"
    )
    actual = group_fingerprints(fingerprints_df, max_distance, shard_size=300)
    assert_same_rows(
        actual,
        list(
            zip(
                ids, signed, brute_force_cluster_labels(ids, fingerprints, max_distance)
            )
        ),
    )


def test_vantage_point_trees_find_all_pairs_with_few_comparisons(monkeypatch):
    rng = np.random.default_rng(0)
    seeds = rng.integers(0, 1 << 64, 2 * vantage.SHARD_SIZE, np.uint64)
    fingerprints = np.array(
        [*seeds, *(flip_random_bits(rng, seed, 4) for seed in seeds[:1000])], np.uint64
    )
    comparison_counts = []
    count_bits = np.bitwise_count
    indices = np.arange(len(fingerprints))
    monkeypatch.setattr(
        np,
        "bitwise_count",
        lambda bits: comparison_counts.append(bits.size) or count_bits(bits),
    )
    actual = {
        pair
        for mask in vantage.slice_masks(4)
        for batch in vantage.find_close_pairs(fingerprints, indices, indices, mask, 4)
        for pair in zip(*batch)
        if pair[0] < pair[1]
    }
    assert actual == {(i, i + len(seeds)) for i in range(1000)}
    assert sum(comparison_counts) < 0.1 * len(fingerprints) ** 2


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    long_text = generate_text(0, 5000)
    short_text = generate_text(1, 50)
    rows = [
        (5, long_text),
        (2, long_text + " end"),
        (9, long_text.upper()),
        (3, short_text),
        (3, short_text),
        (None, "no id"),
    ]
    rows += [(7, None), (8, " ")]
    documents_df = frame(
        spark, [(*row, "x") for row in rows], "doc_id long, text string, row string"
    )
    expected = [(2, long_text + " end", "x"), (3, short_text, "x"), (7, None, "x")]
    assert_same_rows(drop_near_duplicates(documents_df), expected)


def test_large_cluster_has_no_isolated_or_high_degree_nodes(spark):
    fingerprints = [(1 << i) | (1 << j) for i in range(63) for j in range(i)]
    fingerprints_df = frame(
        spark, list(enumerate(fingerprints)), "id long, fingerprint long"
    )
    edges = np.array(
        as_tuples(vantage.build_hamming_edges(fingerprints_df, max_distance=4))
    )
    degrees = np.bincount(edges.ravel(), minlength=len(fingerprints))
    assert 0 < degrees.min() and degrees.max() < len(fingerprints) / 10
