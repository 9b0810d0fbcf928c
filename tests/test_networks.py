"""Test graph operators and queries against in-memory reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations
from pathlib import Path

import numpy as np
import pytest

from rollwatch.operators import diffusion, equations, paths, shares
from rollwatch.operators.components import connected_components
from rollwatch.operators.diffusion import diffuse_scores
from rollwatch.operators.knots import solve_capped_shares
from rollwatch.plans.networks import queries
from rollwatch.sources.workspace import materialize
from tests.building import frame
from tests.comparing import (
    assert_rows,
    get_query_plan,
    get_shuffled_columns,
    fetch_sql_rows,
)

EDGE_SCHEMA = "parent bigint, node bigint, weight double"


def brute_force_components(edges):
    groups = {}
    for a, b in edges:
        first = groups.setdefault(a, {a})
        second = groups.setdefault(b, {b})
        if first is not second:
            smaller, larger = sorted((first, second), key=len)
            larger |= smaller
            groups.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(group)
        for group in {id(group): group for group in groups.values()}.values()
    }


def compute_fixed_point_shares(edges, sources):
    current = {}
    while True:
        sums = defaultdict(float)
        for parent, node, weight in edges:
            if node not in sources and (parent in sources or parent in current):
                sums[node] += weight * current.get(parent, 1.0)
        previous = current
        current = {node: min(1.0, total) for node, total in sums.items()}
        if current == previous:
            return current


def solve_exact_scores(weights, seeds):
    nodes = sorted({node for pair in weights for node in pair})
    matrix = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in weights.items():
        matrix[nodes.index(a), nodes.index(b)] = matrix[
            nodes.index(b), nodes.index(a)
        ] = weight
    is_seed = [node in seeds for node in nodes]
    system = 2 * np.eye(len(nodes)) - matrix / matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(system, np.array(is_seed, float))
    return zip(nodes, is_seed, (matrix > 0).sum(axis=1).tolist(), scores.tolist())


@pytest.fixture
def few_passes(monkeypatch):
    """Fail the test as soon as a path operator materializes its terms more than 15 times."""
    labels = []
    original_materialize = equations.materialize

    def counting_materialize(df, label):
        labels.append(label)
        assert labels.count("terms") <= 15
        return original_materialize(df, label)

    monkeypatch.setattr(equations, "materialize", counting_materialize)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [*pairwise(range(60)), *((999, leaf) for leaf in range(900, 950)), (-1, -1)]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    actual = defaultdict(set)
    components_df = connected_components(frame(spark, "a bigint, b bigint", edges))
    for node, component in components_df.collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == brute_force_components(edges)


def test_nearest_sources_resolve_deep_chain_in_few_iterations(spark, few_passes):
    rng = random.Random(4)
    edges = {*pairwise(range(300)), (299, 150), (5, 0)}
    edges |= {tuple(rng.sample(range(1000, 1060), 2)) for _ in range(170)}
    sources = [0, 1000, 1001, 1002, 5000]
    nearest = {source: (0, source) for source in sources}
    while frontier := [
        (nearest[p][0] + 1, nearest[p][1], n)
        for p, n in edges
        if p in nearest and n not in nearest
    ]:
        for hops, source, node in sorted(frontier):
            nearest.setdefault(node, (hops, source))
    result_df = paths.find_nearest_sources(
        frame(spark, EDGE_SCHEMA, edges), frame(spark, "node bigint", zip(sources))
    )
    assert_rows(
        result_df,
        [(node, *path) for node, path in nearest.items() if node not in sources],
    )


def test_shares_solve_slowly_converging_cycles_in_few_iterations(spark, few_passes):
    rng = random.Random(5)
    edges = [
        *((parent, node, 1.0) for parent, node in pairwise(range(100))),
        *[(0, 200, 0.0001), (200, 201, 1.0), (201, 200, 0.999)],
        *[
            (0, 300, 0.001),
            (300, 301, 1.0),
            (301, 302, 1.0),
            (302, 300, 1.0),
            (301, 303, 0.5),
        ],
        *[
            (0, 400, 0.001),
            *((a, b, 0.499) for a, b in permutations([400, 401, 402], 2)),
        ],
        *[(0, 500, 2.5), (500, 501, 0.2), (501, 502, 9.0), (502, 503, 0.5)],
        *[(600, 601, 1.0), (601, 600, 1.0)],
        *[(0, 700, 0.001), (0, 701, 0.001), (700, 701, 1.0), (701, 700, 1.0)],
        (0, 800, 0.5),
        *(
            (a, b, rng.choice([0.05, 0.2, 0.5]))
            for a, b in rng.sample([*permutations(range(800, 820), 2)], 45)
        ),
    ]
    result_df = shares.compute_source_shares(
        frame(spark, EDGE_SCHEMA, edges), frame(spark, "node bigint", [(0,)])
    )
    assert_rows(result_df, compute_fixed_point_shares(edges, {0}).items())


def make_nearly_closed_component(size: int, leak: float) -> list[tuple]:
    """Build nodes 1..size, each almost fully owned by three others; node 0 owns ``leak`` of node 1."""
    rng = random.Random(size)
    nodes = range(1, size + 1)
    owners = {
        node: rng.sample([other for other in nodes if other != node], 3)
        for node in nodes
    }
    edges = [(owner, node, (1 - leak) / 3) for node in nodes for owner in owners[node]]
    return [(0, 1, leak), *edges]


def solve_exact_shares(edges) -> list[tuple]:
    weights = np.zeros((max(node for _, node, _ in edges) + 1,) * 2)
    for parent, node, weight in edges:
        weights[node, parent] = weight
    solution = np.linalg.solve(np.eye(len(weights)) - weights, np.eye(len(weights))[0])
    return list(enumerate(solution.tolist()))[1:]


def test_large_nearly_closed_component_converges_quickly_and_keeps_one_checkpoint(
    spark, few_passes
):
    def count_checkpoints() -> int:
        return len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("terms_*")))

    edges = make_nearly_closed_component(600, leak=1e-4)
    initial_count = count_checkpoints()
    result_df = shares.compute_source_shares(
        frame(spark, EDGE_SCHEMA, edges), spark.range(1).toDF("node")
    )
    assert dict(result_df.collect()) == pytest.approx(
        dict(solve_exact_shares(edges)), rel=1e-9
    )
    assert count_checkpoints() == initial_count + 1


def test_cyclic_component_is_solved_separately_from_downstream_nodes(spark, few_passes):
    edges = make_nearly_closed_component(6, leak=1e-4) + [
        (1 + node % 6, node, 0.5) for node in range(7, 200)
    ]
    sources_df = spark.range(1).toDF("node")
    result_df = shares.compute_source_shares(
        frame(spark, EDGE_SCHEMA, edges), sources_df, knot_terms=30
    )
    assert dict(result_df.collect()) == pytest.approx(
        dict(solve_exact_shares(edges)), rel=1e-9
    )


def test_solver_handles_long_cycle_with_cap():
    nodes = np.arange(400)
    constants = np.where(nodes == 0, 1e-3, 0)
    weights = np.where(nodes == 200, 0.99, 1.0)
    solution, reached = solve_capped_shares(constants, nodes, nodes - 1, weights)
    assert reached.all() and solution == pytest.approx(
        np.where(nodes < 200, 0.1, 0.099), rel=1e-10
    )
    solution, _ = solve_capped_shares(100 * constants, nodes, nodes - 1, weights)
    assert solution == pytest.approx(np.where(nodes < 200, 1, 0.99), rel=1e-10)


def test_shares_stay_positive_on_double_underflow(spark):
    edges_df = frame(
        spark, EDGE_SCHEMA, [(*pair, 1e-100) for pair in pairwise(range(6))]
    )
    rows = shares.compute_source_shares(
        edges_df, frame(spark, "node bigint", [(0,)])
    ).collect()
    assert sorted(node for node, share in rows if share > 0) == [1, 2, 3, 4, 5]


def test_diffusion_on_paths_stars_and_unseeded_components(spark):
    weights = {pair: 1 + pair[0] % 3 for pair in pairwise(range(60))}
    weights |= {(100, leaf): leaf for leaf in range(101, 130)} | {
        (200, 201): 1,
        (300, 301): 10**9,
    }
    seeds = {0, 7, 101, 200, 999}
    edges_df = frame(
        spark,
        "a bigint, b bigint, weight bigint",
        [(*p, w) for p, w in weights.items()],
    )
    scores_df = diffuse_scores(edges_df, frame(spark, "node bigint", zip(seeds)))
    assert_rows(scores_df, solve_exact_scores(weights, seeds))
    assert {row.score for row in scores_df.filter("node >= 300").collect()} == {0.0}


def test_diffusion_iterations_do_not_shuffle_edges(shuffling_spark, monkeypatch):
    iteration_dfs, shuffles = [], []

    def recording_materialize(df, label):
        if label == "scores":
            iteration_dfs.append(df)
            shuffles.extend(get_shuffled_columns(df))
        return materialize(df, label)

    monkeypatch.setattr(diffusion, "materialize", recording_materialize)
    weights = {(a, b): 1 + a * b % 5 for a, b in combinations(range(20), 2)}
    rows = [(*pair, weight) for pair, weight in weights.items()]
    edges_df = frame(shuffling_spark, "a bigint, b bigint, weight bigint", rows)
    scores_df = diffuse_scores(edges_df, frame(shuffling_spark, "node bigint", [(3,)]))
    assert_rows(scores_df, solve_exact_scores(weights, {3}))
    assert shuffles and not any("weight" in columns for columns in shuffles)
    assert "InMemoryRelation" not in get_query_plan(iteration_dfs[-1].select("score"))


@pytest.fixture(params=["odd", "sample"])
def setting(request, spark, shuffling_spark, odd_dir, sample_data):
    """Return a session and data directory; edge-case data uses the large-graph shuffle joins."""
    if request.param == "odd":
        return shuffling_spark, odd_dir
    return spark, str(sample_data / "sf0.001")


def test_resolve_parties_clusters_records_by_shared_keys(setting):
    spark, data_dir = setting
    record_keys = fetch_sql_rows(
        data_dir,
        """SELECT record_id, [record_id::TEXT], [usable_npi, 'npi'],
               [party[1], party[2], dob_day::TEXT], [party[3], upper(trim(statecode, ' '))]
           FROM records""",
    )
    edges = [(row[0], tuple(key)) for row in record_keys for key in row[1:] if all(key)]
    clusters = [
        [node for node in group if isinstance(node, int)]
        for group in brute_force_components(edges)
    ]
    expected = [
        (record, min(cluster), len(cluster))
        for cluster in clusters
        for record in cluster
    ]
    assert_rows(queries.resolve_parties(spark, data_dir), expected)


def test_excluded_shares_match_least_fixed_point(setting, few_passes):
    spark, data_dir = setting
    ownership_edges = fetch_sql_rows(
        data_dir,
        """SELECT owner_id, owned_id,
               last(share_pct ORDER BY filed_on, filing_id)::DOUBLE / 100 AS share
           FROM ownerships WHERE owner_id <> owned_id GROUP BY ALL HAVING share > 0""",
    )
    excluded = fetch_sql_rows(
        data_dir,
        "SELECT provider_id FROM providers p JOIN listed ON p.npi = usable_npi",
    )
    expected = compute_fixed_point_shares(
        ownership_edges, {provider for (provider,) in excluded}
    )
    assert expected
    assert_rows(queries.excluded_ownership_share(spark, data_dir), expected.items())


def test_proximity_matches_exact_scores_on_shared_claims_graph(
    shuffling_spark, odd_dir
):
    weights = Counter()
    for claim in fetch_sql_rows(
        odd_dir, "SELECT billing_npi, rendering_npi, ordering_npi FROM unique_claims"
    ):
        usable_npis = {
            npi for npi in claim if re.fullmatch("[0-9]{10}", npi or "") and int(npi)
        }
        weights.update(combinations(sorted(usable_npis), 2))
    excluded_npis = {
        npi for (npi,) in fetch_sql_rows(odd_dir, "SELECT npi FROM listed")
    }
    proximity_df = queries.referral_proximity(shuffling_spark, odd_dir)
    assert_rows(proximity_df, solve_exact_scores(weights, excluded_npis))


@pytest.mark.parametrize(
    "query",
    [
        queries.resolve_parties,
        queries.excluded_ownership_share,
        queries.referral_proximity,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
