"""Compare the distributed operators with brute-force implementations on small, skewed inputs."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, lit, rank, row_number

from tallyhouse.analytics.queries import product_copurchase_rank
from tallyhouse.definitions import load_definition
from tallyhouse.ingest.queries import insert_users_if_absent
from tallyhouse.operators.admission import filter_insertable_rows
from tallyhouse.operators.basket_graph import count_neighbours
from tallyhouse.operators.components import find_component_roots
from tallyhouse.operators.cooccurrence import (
    find_frequent_pairs,
    frequent_sets,
    with_basket_size,
)
from tallyhouse.operators.hierarchy import build_closure_table
from tallyhouse.operators.ordered import SlicedOrder
from tests.support import (
    assert_rows,
    make_df,
    item,
    order,
    collect_sorted_rows,
    sql,
    write_dataset,
)


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("groups", [[], ["shelf"]])
def test_sliced_order_matches_window_functions(spark, groups):
    choice = Random(1).choice
    shelves = [None, "a", "b", "b", "b"]
    rows = [
        (n, choice(shelves), choice([None, 0, 0, 0, 5, n]), n % 3 or None)
        for n in range(400)
    ]
    df = make_df(spark, "id long, shelf string, value long, part int", rows)
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(*groups).orderBy(*order_by)
    expected_df = df.select(
        "*",
        rank().over(window.orderBy(order_by[0])),
        rank().over(Window.partitionBy(*groups, "part").orderBy(order_by[0])),
        F.sum("id").over(window),
        row_number().over(window),
    )
    sliced = (
        SlicedOrder.of(df, groups, order_by)
        .rank("rank", by="value")
        .rank("rank_in_part", by="value", within=["part"])
        .running_sum("so_far", "id")
        .running_sum("position", lit(1))
    )
    assert (sliced.row_count, len(sliced.source().inputFiles())) == (400, 8)
    assert_rows(sliced.rows(), expected_df.collect())

    lagged = SlicedOrder.of(df, groups, ["id"]).previous("before", "id")
    assert_rows(
        lagged.rows(), df.select("*", lag("id").over(window.orderBy("id"))).collect()
    )


def reference_insertable_rows(candidates, existing):
    seen_keys = {
        (column, value) for row in existing for column, value in enumerate(row)
    }
    for payload, *values in candidates:
        row_keys = {
            (column, value) for column, value in enumerate(values) if value is not None
        }
        if not row_keys & seen_keys:
            seen_keys |= row_keys
            yield (payload, *values)


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    "claims",
    [
        [(1, 1), (2, 1), (2, 2)],
        [(n // 2, (n + 1) // 2) for n in range(300)],
        [
            (Random(n).choice([None, 1, n % 23]), Random(-n * n).randrange(30))
            for n in range(120)
        ],
    ],
    ids=["skipped row blocks nothing", "one long chain", "tangle with nulls"],
)
def test_insertable_rows_match_sequential_inserts(spark, claims):
    candidates = [(position, *values) for position, values in enumerate(claims)]
    existing = [(20, 21)]
    insertable_df = filter_insertable_rows(
        make_df(spark, "place int, a long, b long", candidates),
        make_df(spark, "a long, b long", existing),
        ["a", "b"],
        ["place"],
    )
    assert_rows(insertable_df, reference_insertable_rows(candidates, existing))


@pytest.mark.parametrize("dataset", ["awkward", "medium"])
def test_historical_user_insert_matches_sequential_inserts(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    _, users = sql(folder, "FROM shop_users")
    records = [
        row[3:] for row in sorted(sql(folder, load_definition("user_records"))[1])
    ]
    candidates = [(user, user[0], user[2]) for user in records if None not in user[:3]]
    inserted = reference_insertable_rows(
        candidates, [(user[0], user[2]) for user in users]
    )
    expected = [(*user, False) for user in users] + [
        (*user, True) for user, *_ in inserted
    ]
    assert_rows(insert_users_if_absent(spark, folder), expected)


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    shuffled_nodes = Random(2).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(range(-100, 200)),
        *pairwise(shuffled_nodes),
        *((5000, leaf) for leaf in range(4900, 5100)),
        *[(7001, 7002), (7002, 7000), (7000, 7001), (7001, 7000), (9000, 9000)],
    ]
    component_ranges = [(-100, 200), (1000, 1200), (4900, 5100), (7000, 7003)]
    expected = [
        (node, root) for root, end in component_ranges for node in range(root + 1, end)
    ]
    assert (
        collect_sorted_rows(
            find_component_roots(make_df(spark, "a long, b long", edges))
        )
        == expected
    )


def test_closure_table_handles_deep_hierarchies_and_cycles(spark):
    parents = {n: n - 1 for n in range(1, 40)} | {
        50: 51,
        51: 52,
        52: 50,
        53: 50,
        60: 60,
        70: None,
    }
    expected = []
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents.keys() - path:
            path.append(parents[path[-1]])
        expected += [(node, ancestor, depth) for depth, ancestor in enumerate(path)]
    assert_rows(
        build_closure_table(
            make_df(spark, "id long, up long", parents.items()), "id", "up"
        ),
        expected,
    )


@pytest.fixture(scope="module")
def baskets():
    rng = Random(3)
    members = [*range(-5, 10), *range(60, 70), 2**40, 2**63 - 1, -(2**63)]
    small_baskets = [set(rng.sample(members, rng.randint(1, 4))) for _ in range(60)]
    large_baskets = [
        set(rng.sample(members, size)) for size in (28, 14, 14, 9, 8, 7, 7)
    ]
    return [*small_baskets, *large_baskets, *[{0, 1, 2, 64}] * 4, {999}]


@pytest.fixture
def memberships(spark, baskets):
    rows = [
        (basket_id, member)
        for basket_id, basket in enumerate(baskets)
        for member in basket
    ]
    return make_df(spark, "basket long, member long", rows)


@pytest.mark.parametrize(("least", "tile"), [(3, 256), (3, 3), (1, 5), (6, 2)])
def test_frequent_pairs_are_exact_for_any_support_and_tile_size(
    baskets, memberships, least, tile
):
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [(*pair, count) for pair, count in counts.items() if count >= least]
    assert_rows(find_frequent_pairs(memberships, least, tile), expected)


def test_finds_frequent_itemsets_of_every_size(baskets, memberships):
    all_members, frequent = set().union(*baskets), {}
    level = {frozenset([member]) for member in all_members}
    while level:
        candidates = {
            itemset | {member} for itemset in level for member in all_members - itemset
        }
        counts = {
            itemset: sum(itemset <= basket for basket in baskets)
            for itemset in candidates
        }
        level = {itemset: count for itemset, count in counts.items() if count >= 4}
        frequent |= level
    expected = [
        (sorted(s), n, not any(s < other for other in frequent))
        for s, n in frequent.items()
    ]
    assert max(map(len, frequent)) >= 4
    assert_rows(frequent_sets(memberships, 4, tile=6), expected)


@pytest.mark.parametrize("tile", [256, 3])
def test_neighbour_counts_match_explicit_edge_list(baskets, memberships, tile):
    edges = {pair for basket in baskets for pair in permutations(basket, 2)}
    expected = Counter(member for member, _ in edges).items()
    assert_rows(count_neighbours(with_basket_size(memberships), tile), expected)


def test_page_rank_matches_power_iteration_over_edge_list(spark, baskets, tmp_path):
    edges = Counter(pair for basket in baskets for pair in permutations(basket, 2))
    degrees = Counter(member for member, _ in edges)
    weights = Counter(member for member, _ in edges.elements())
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(20):
        contributions = defaultdict(float)
        for (src, dst), weight in edges.items():
            contributions[dst] += scores[src] * weight / weights[src]
        scores = {
            member: 0.15 / len(weights) + 0.85 * contributions[member]
            for member in weights
        }

    # Duplicate order lines and cancelled orders must not affect the result.
    lines = [
        (n, p) for n, basket in [*enumerate(baskets), (-1, {0, 999})] for p in basket
    ]
    statuses = {n: "cancelled" if n < 0 else "pending" for n, _ in lines}
    folder = write_dataset(
        tmp_path,
        shop_orders=[order(n, None, status)[:-1] for n, status in statuses.items()],
        shop_order_items=[
            item(i, n, None, p)[:-1] for i, (n, p) in enumerate(lines * 2)
        ],
    )
    expected = [
        (member, degrees[member], weights[member], s) for member, s in scores.items()
    ]
    assert_rows(product_copurchase_rank(spark, folder), expected)
