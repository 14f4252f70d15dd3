"""Check connected components, hop distances and PageRank against pure-Python implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from clicktide.operators.graph import connected_components, find_nearest_sources
from clicktide.queries import logins, pages, sql
from tests.support import make_df, collect_sorted_rows, fetch_sql_rows

MEMBERSHIPS_SQL = """
    SELECT DISTINCT user_id, ip FROM login_log
    WHERE event_type = 'success' AND user_id IS NOT NULL AND ip <> ''"""


def build_adjacency_list(memberships):
    members_by_group = defaultdict(set)
    adjacency = defaultdict(set)
    for member, group in memberships:
        members_by_group[group].add(member)
    for member, group in memberships:
        adjacency[member] |= members_by_group[group]
    return adjacency


def compute_hop_distances(adjacency, source):
    hops, queue = {source: 0}, [source]
    for member in queue:
        for neighbor in adjacency[member] - hops.keys():
            hops[neighbor] = hops[member] + 1
            queue.append(neighbor)
    return hops


def expected_components(memberships):
    adjacency = build_adjacency_list(memberships)
    component_by_member = {}
    for member in adjacency:
        if member not in component_by_member:
            component = compute_hop_distances(adjacency, member)
            component_by_member.update(dict.fromkeys(component, component))
    return sorted(
        (member, min(component), len(component))
        for member, component in component_by_member.items()
    )


def expected_distances(memberships, sources):
    adjacency = build_adjacency_list(memberships)
    candidates_by_member = defaultdict(list)
    for source in sources:
        for member, hops in compute_hop_distances(adjacency, source).items():
            candidates_by_member[member].append((hops, source))
    return sorted(
        (member, *min(candidates))
        for member, candidates in candidates_by_member.items()
    )


def test_connected_components_handles_long_chain_hub_and_isolated_vertices(spark):
    chain = random.Random(0).sample(range(-5000, 5000), 1000)
    memberships = [
        (member, f"link {pair}") for pair in pairwise(chain) for member in pair
    ]
    memberships += [(member, "gateway") for member in range(10_000, 11_000)]
    memberships += [(2**63 - 1, "home"), (-(2**63), "flat"), (-(2**63), "office")]
    result_df = connected_components(
        make_df(spark, "member long, group string", memberships)
    )
    assert collect_sorted_rows(result_df) == expected_components(memberships)


def test_nearest_sources_breaks_ties_by_lowest_source_id(spark):
    memberships = [
        (member + step, f"link {member}") for member in range(8) for step in (0, 1)
    ]
    memberships += [(member, "link 3") for member in range(100, 140)] + [
        (77, "elsewhere")
    ]
    sources = [0, 8, 999]
    result_df = find_nearest_sources(
        make_df(spark, "member long, group string", memberships),
        make_df(spark, "member long", [(source,) for source in sources]),
    )
    assert collect_sorted_rows(result_df) == expected_distances(memberships, sources)
    assert {(4, 4, 0), (999, 0, 999)} <= set(collect_sorted_rows(result_df))


@pytest.mark.parametrize("tables", ["shop_dir", "odd_dir"])
def test_account_components_and_distances_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    memberships = fetch_sql_rows(data_dir, MEMBERSHIPS_SQL)
    assert collect_sorted_rows(
        logins.login_account_rings(spark, data_dir)
    ) == expected_components(memberships)

    clicks_sql = sql.rows("ad_click_log", "true", "user_id", "ad_id")
    floods_sql = f"SELECT user_id FROM {clicks_sql} GROUP BY user_id, ad_id, ts::DATE HAVING count(*) > 100"
    flooder_ids = {user_id for (user_id,) in fetch_sql_rows(data_dir, floods_sql)}
    assert flooder_ids
    result_df = logins.flooder_link_distance(spark, data_dir)
    assert collect_sorted_rows(result_df) == expected_distances(
        memberships, flooder_ids
    )


@pytest.mark.parametrize("tables", ["shop_dir", "odd_dir"])
def test_url_importance_matches_twenty_pagerank_iterations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    requests_sql = sql.rows("access_log", sql.IS_PAGE_REQUEST, "ip")
    visits = fetch_sql_rows(
        data_dir, f"SELECT ip, url, ts FROM {requests_sql} ORDER BY ip, ts, seq"
    )
    transitions = defaultdict(Counter)
    for (ip, url, ts), (next_ip, next_url, next_ts) in pairwise(visits):
        if ip == next_ip and url != next_url and (next_ts - ts).total_seconds() <= 1800:
            transitions[url][next_url] += 1

    urls = {url for _, url, _ in visits}
    scores = dict.fromkeys(urls, 1 / len(urls))
    for _ in range(20):
        dangling_mass = sum(
            score for url, score in scores.items() if url not in transitions
        )
        contributions = dict.fromkeys(urls, dangling_mass / len(urls))
        for url, targets in transitions.items():
            for target, count in targets.items():
                contributions[target] += scores[url] * count / targets.total()
        scores = {
            url: 0.15 / len(urls) + 0.85 * contribution
            for url, contribution in contributions.items()
        }
    assert dict(
        collect_sorted_rows(pages.url_importance(spark, data_dir))
    ) == pytest.approx(scores, rel=1e-9)
