"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import families
from riskloom.llm.components import connected_components
from riskloom.llm.near_dedup import LshForestConfig, merge_groups, find_near_duplicates
from riskloom.llm.shingles import JaccardSimilarity, confirm, find_candidate_pairs
from tests.helpers import make_df, to_sorted_tuples
from tests.llm.corpus import (
    BLANK_TEXTS,
    DOCUMENT_SCHEMA,
    make_documents_df,
    apply_random_edits,
    random_text,
    make_templated_texts,
    words,
)

COMPONENT_SCHEMA = "doc_id long, component long, text string"


def shingles(text, width):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width, 0) + 1)
        if tokens
    }


def brute_force_edges(rows, width):
    shingle_sets = [
        (doc_id, shingles(text, width)) for doc_id, text in rows if doc_id is not None
    ]
    return [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x & y and 100 * len(x & y) >= 80 * len(x | y)
    ]


def reference_components(edges):
    components = {}
    for edge in edges:
        merged = set().union(*(components.get(node, {node}) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def make_edge_case_corpus():
    """Build a corpus with a large duplicate cluster, a chain of successive edits, boilerplate-heavy texts and edge cases."""
    rng = random.Random(2)
    cluster_words = words(rng, 150)
    chain_words = words(rng, 100)
    boilerplate = random_text(rng, 60)
    long_text = words(rng, 60_000)
    texts = [
        " ".join(apply_random_edits(rng, cluster_words, rng.randrange(7)))
        for _ in range(150)
    ]
    for _ in range(25):
        texts.append(" ".join(chain_words := apply_random_edits(rng, chain_words, 2)))
    texts += [
        f"{random_text(rng, rng.randrange(2, 40))} {boilerplate}" for _ in range(120)
    ]
    texts += [random_text(rng, rng.randrange(1, 80)) for _ in range(100)]
    texts += [
        " ".join(long_text),
        " ".join(words(rng, 3000) + long_text),
        " ".join(long_text[:40_000]),
    ]
    texts += [
        *BLANK_TEXTS,
        *BLANK_TEXTS,
        "One",
        " one\n",
        "Élan",
        "élan",
        "a\xa0b",
        "a b",
        "a b a b",
        "b a b",
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    return (
        rows
        + rows[:2]
        + [
            (None, texts[0]),
            (5000, "left"),
            (5001, "left"),
            (5001, "right"),
            (5002, "right"),
        ]
    )


@pytest.mark.parametrize("width, broadcast_rows", [(2, 0), (2, 10**6), (5, 10**6)])
def test_groups_match_brute_force(spark, monkeypatch, width, broadcast_rows):
    monkeypatch.setattr("riskloom.llm.shuffles.MAX_BROADCAST_ROWS", broadcast_rows)
    rows = make_edge_case_corpus()
    roots = reference_components(brute_force_edges(rows, width))
    expected = [
        (
            doc_id,
            len(shingles(text, width)),
            root := roots.get(doc_id, doc_id),
            root == doc_id,
        )
        for doc_id, text in rows
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows),
        similarity=JaccardSimilarity(width),
        forest=LshForestConfig(leaf_size=4),
    )
    assert sorted(to_sorted_tuples(result_df), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_similarity_threshold_is_inclusive():
    assert JaccardSimilarity(2).alike(
        b"a b c d e", b"A b c d e f"
    ) and not JaccardSimilarity(2).alike(b"a b c d", b"a b c d e")
    assert not JaccardSimilarity(2).alike(b"", b" ")


def test_lsh_collision_rate_at_threshold_matches_theory():
    rng, forest = random.Random(3), LshForestConfig()
    word_lists = [words(rng, 20, 10**9) for _ in range(2000)]
    texts = pa.array(
        [" ".join(tokens[:size]) for tokens in word_lists for size in (20, 16)]
    )
    regions = (
        forest.labels(*JaccardSimilarity(1).named_sets(texts))
        .flatten()
        .field("region")
        .to_numpy()
    )
    collisions = np.equal(*regions.reshape(-1, 2, forest.trees).transpose(1, 0, 2))
    assert collisions.any(axis=1).all() and collisions.mean() == pytest.approx(
        0.8**5, abs=0.01
    )
    assert collisions.sum(axis=1).var() == pytest.approx(
        forest.trees * 0.8**5 * (1 - 0.8**5), rel=0.15
    )


def test_exact_search_finds_all_edges_and_skips_boilerplate_and_intra_group_pairs(
    spark,
):
    rng = random.Random(4)
    boilerplate = random_text(rng, 80)
    cluster_words = words(rng, 100)
    rows = [
        (doc_id, doc_id, f"{random_text(rng, doc_id // 2)} {boilerplate}")
        for doc_id in range(2, 160)
    ]
    rows += [
        (doc_id, 1000, " ".join(apply_random_edits(rng, cluster_words, 1)))
        for doc_id in range(1000, 1100)
    ]
    pairs = to_sorted_tuples(
        find_candidate_pairs(
            make_df(spark, COMPONENT_SCHEMA, rows), JaccardSimilarity(2)
        )
    )
    edges = {
        (b, a)
        for a, b in brute_force_edges(
            [(doc_id, text) for doc_id, _, text in rows if doc_id < 1000], 2
        )
    }
    assert edges <= set(pairs) and len(pairs) < 1.2 * len(edges)


@pytest.fixture
def tiles_met(monkeypatch):
    """Reduce the block size and record the blocks and tiles (block pairs) of each search."""
    calls, original_tiles = [], families._tiles

    def record_tiles(blocks, percent):
        calls.append(
            (
                {block.block: block for block in blocks.collect()},
                to_sorted_tuples(original_tiles(blocks, percent)),
            )
        )
        return original_tiles(blocks, percent)

    monkeypatch.setattr(families, "BLOCK_WORDS", 512)
    monkeypatch.setattr(families, "_tiles", record_tiles)
    return calls


def test_template_families_compare_block_pairs_once_and_find_all_edges_at_any_length(
    spark, tiles_met
):
    rng = random.Random(6)
    # The first family's shingle set sizes straddle a boundary where the sketch width changes.
    texts = [
        " ".join(text.split()[: rng.randrange(124, 134)])
        for text in make_templated_texts(rng, 250, 133, 22)
    ]
    texts += make_templated_texts(rng, 150, 1200, 20, slot_words=18)
    rows = [*enumerate(texts), (0, texts[1])]
    pairs = to_sorted_tuples(
        find_candidate_pairs(
            make_df(
                spark,
                COMPONENT_SCHEMA,
                [(doc_id, doc_id, text) for doc_id, text in rows],
            ),
            JaccardSimilarity(2),
        )
    )
    edges = {
        (max(edge), min(edge))
        for edge in brute_force_edges(rows, 2)
        if edge[0] != edge[1]
    }
    assert (
        min(edges)[0] < 250 < max(edges)[1]
        and edges <= set(pairs)
        and len(pairs) < 3 * len(edges)
    )

    ((blocks, tiles),) = tiles_met
    assert len({block.place for block in blocks.values()}) == 2 and len(
        set(map(frozenset, tiles))
    ) == len(tiles)
    assert {block.words for block in blocks.values()} == {8, 16, 128}


def test_finds_all_edges_among_millions_of_near_threshold_pairs(spark):
    num_slots = 68
    choices = np.random.default_rng(0).integers(
        4, size=(4000, num_slots), dtype=np.int8
    )
    template_parts = [
        " ".join(f"t{slot}.{position}" for position in range(8))
        for slot in range(num_slots)
    ]
    texts = [
        " ".join(
            f"{template_parts[slot]} v{slot}.{word}"
            for slot, word in enumerate(slot_values)
        )
        + " end"
        for slot_values in choices
    ]
    # Each slot contributes nine bigrams, two of which change when the slot has a different value.
    diff_counts = (
        2 * (choices[:doc_id] != slot_values).sum(axis=1)
        for doc_id, slot_values in enumerate(choices)
    )
    similar_ids = (
        np.flatnonzero(
            100 * (9 * num_slots - num_diffs) >= 80 * (9 * num_slots + num_diffs)
        )
        for num_diffs in diff_counts
    )
    edges = {
        (doc_id, other_id)
        for doc_id, other_ids in enumerate(similar_ids)
        for other_id in other_ids.tolist()
    }

    docs_df = make_df(
        spark,
        COMPONENT_SCHEMA,
        [(doc_id, doc_id, text) for doc_id, text in enumerate(texts)],
    ).repartition(8)
    pairs = to_sorted_tuples(find_candidate_pairs(docs_df, JaccardSimilarity(2)))
    assert len(edges) > 20 and edges <= set(pairs) and len(pairs) < len(texts)


def test_large_group_in_template_family_is_not_compared_with_itself(spark, tiles_met):
    rows = [
        (doc_id, min(doc_id, 150), text)
        for doc_id, text in enumerate(
            make_templated_texts(random.Random(7), 450, 100, 17)
        )
    ]
    pairs = to_sorted_tuples(
        find_candidate_pairs(
            make_df(spark, COMPONENT_SCHEMA, rows), JaccardSimilarity(2)
        )
    )
    edges = {
        (b, a)
        for a, b in brute_force_edges([(doc_id, text) for doc_id, _, text in rows], 2)
        if a < 150
    }
    assert (
        edges and edges <= set(pairs) and all(other_id < 150 for _, other_id in pairs)
    )

    ((blocks, tiles),) = tiles_met
    assert {
        frozenset(blocks[block_id].owner for block_id in tile) for tile in tiles
    } == {
        frozenset([None]),
        frozenset([None, 150]),
    }


def test_template_family_groups_match_brute_force(spark, tiles_met):
    rows = list(enumerate(make_templated_texts(random.Random(8), 300, 200, 44)))
    roots = reference_components(brute_force_edges(rows, 2))
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), similarity=JaccardSimilarity(2)
    )
    assert tiles_met and 10 < len(roots) < len(rows)
    assert to_sorted_tuples(result_df, "doc_id", "component_id") == [
        (doc_id, roots.get(doc_id, doc_id)) for doc_id, _ in rows
    ]


def test_skips_pairs_in_already_merged_groups(spark, monkeypatch):
    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return confirm(pairs_df, *args)

    pair_counts = []
    rows = list(enumerate(make_templated_texts(random.Random(9), 120, 100, 14)))
    edges = brute_force_edges(rows, 2)
    monkeypatch.setattr("riskloom.llm.near_dedup.confirm", count_and_confirm)
    groups_df = make_df(spark, "node long, root long", [])
    pairs_df = make_df(spark, "one long, other long", edges)
    merged_df = merge_groups(
        groups_df, pairs_df, make_df(spark, DOCUMENT_SCHEMA, rows), JaccardSimilarity(2)
    )
    assert to_sorted_tuples(merged_df) == sorted(
        (node, root)
        for node, root in reference_components(edges).items()
        if node != root
    )
    assert sum(pair_counts) < 3 * len(rows) < len(edges) / 3


def test_connected_components_handles_long_path_star_and_cycles(spark):
    path = random.Random(5).sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, node) for node in range(200, 400)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    expected = sorted(
        (node, root)
        for node, root in reference_components(edges).items()
        if node != root
    )
    assert (
        to_sorted_tuples(
            connected_components(make_df(spark, "one long, other long", edges))
        )
        == expected
    )
