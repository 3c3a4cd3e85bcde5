"""Brute-force reference implementations for jobs whose results cannot be expressed in SQL."""

import math
import re
import statistics
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_buyer_groups(order_customer_pairs, max_degree=20):
    customers_by_order, graph = defaultdict(set), {}
    for order_id, customer_id in order_customer_pairs:
        if customer_id is not None:
            graph[customer_id] = set()
            customers_by_order[order_id].add(customer_id)
    customers_by_order.pop(None, None)
    for customer_ids in customers_by_order.values():
        for customer_id in customer_ids:
            graph[customer_id] |= customer_ids - {customer_id}
    hubs = {
        customer_id
        for customer_id, neighbors in graph.items()
        if len(neighbors) > max_degree
    }
    components = find_connected_components(
        graph, [(a, b) for a in graph.keys() - hubs for b in graph[a] - hubs]
    )
    return [
        (member, min(components[member]), len(components[member]), member in hubs)
        for member in graph
    ]


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(
        a == b[:index] + b[index + 1 :] for index in range(len(b))
    )


def spelling_groups(cities):
    counts = Counter(city for city in cities if city is not None)
    lowered = {city: unicodedata.normalize("NFC", city).lower() for city in counts}
    keys = {
        city: re.sub("[ \t\r\n\N{NO-BREAK SPACE}]+", " ", text).strip(" ")
        for city, text in lowered.items()
    }
    non_blank_cities = [city for city in counts if keys[city]]
    edges = [
        (a, b)
        for a, b in combinations(non_blank_cities, 2)
        if keys[a] == keys[b]
        or (
            min(len(keys[a]), len(keys[b])) >= 5 and is_one_edit_apart(keys[a], keys[b])
        )
    ]
    components = find_connected_components(non_blank_cities, edges)
    return [
        (
            city,
            counts[city],
            min(components[city], key=lambda name: (-counts[name], name)),
            len(components[city]),
        )
        for city in non_blank_cities
    ]


def plausible_ranges(city_amount_pairs):
    amounts_by_city = defaultdict(list)
    for city, amount in city_amount_pairs:
        if amount is not None and amount > 0:
            amounts_by_city[city].append(amount)
    return [
        (city, *_compute_clipped_stats(amounts))
        for city, amounts in amounts_by_city.items()
    ]


def _compute_clipped_stats(amounts):
    inliers, n_iter = amounts, 0
    while len(set(inliers)) > 1:
        logs = [math.log(amount) for amount in inliers]
        mean, max_deviation = statistics.fmean(logs), 3 * statistics.stdev(logs)
        within_bounds = [
            amount
            for amount, log in zip(inliers, logs)
            if abs(log - mean) <= max_deviation
        ]
        if within_bounds == inliers:
            break
        inliers, n_iter = within_bounds, n_iter + 1
    return (
        len(inliers),
        len(amounts) - len(inliers),
        n_iter,
        min(inliers),
        max(inliers),
        statistics.geometric_mean(inliers),
    )
