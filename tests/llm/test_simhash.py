"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from shelfloom.llm import queries
from shelfloom.llm.simhash import (
    find_hamming_links,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import (
    Rows,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def find_connected_components(fingerprints: set[int], links) -> dict[int, frozenset]:
    components = {fp: frozenset([fp]) for fp in fingerprints}
    for src, dst in links:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(
    fingerprints: set[int], radius: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force(rows: Rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )

    def get_component_id(fp: int) -> int | None:
        ids = [
            doc_id
            for doc_id, other_fp in doc_fingerprints
            if other_fp in components[fp] and doc_id is not None
        ]
        return min(ids, default=None)

    return sort_rows(
        (doc_id, fp, get_component_id(fp)) for doc_id, fp in doc_fingerprints
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_hamming_links_yield_same_components_as_brute_force(spark, radius):
    rng = random.Random(radius)
    bits = [-(2**63), *(1 << bit for bit in range(0, 63, 4))]
    fingerprints = {sum(rng.sample(bits, rng.randint(0, 9))) for _ in range(120)}
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    links = collect_sorted_tuples(find_hamming_links(fingerprints_df, radius))
    expected = find_pairs_within_radius(fingerprints, radius)
    assert set(map(frozenset, links)) <= set(map(frozenset, expected))
    assert find_connected_components(fingerprints, links) == find_connected_components(
        fingerprints, expected
    )


def test_groups_match_brute_force_on_edge_case_rows(spark):
    long_text = generate_text(1, 3000)
    rows = [(n, f"{long_text} {generate_text(n, n)}") for n in range(20)]
    rows += [
        (30, "Two WORDS"),
        (31, "two\twords"),
        (32, "É a b"),
        (33, "é a b"),
        *make_edge_case_rows(),
    ]
    result = near_duplicate_groups(make_documents_df(spark, rows)).collect()
    expected = brute_force(rows)
    assert (
        sort_rows((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in result)
        == expected
    )
    assert len({fp for _, fp, component_id in expected if component_id == 0}) > 1


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 50)
    docs_df = make_documents_df(
        spark,
        [(None, text), (7, text), (3, text.replace("a", "A")), *make_edge_case_rows()],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [3, 900, 903, 904, 905, 906, 906, None, -(2**62)]
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, tables):
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{tables}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in brute_force(rows)
    ]
    assert collect_sorted_tuples(queries.simhash_groups(spark, tables)) == sort_rows(
        expected
    )
