"""Brute-force reference implementations for verifying the distributed graph algorithms."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

Pairs = Sequence[tuple[int, int]]


def _index(pairs: Pairs) -> tuple[dict[int, set], dict[int, set]]:
    links_by_member = defaultdict(set)
    members_by_link = defaultdict(set)
    for member, link in pairs:
        links_by_member[member].add(link)
        members_by_link[link].add(member)
    return links_by_member, members_by_link


def _hops_from(
    source: int, links_by_member: dict[int, set], members_by_link: dict[int, set]
) -> dict[int, int]:
    hops, queue = {source: 0}, [source]
    for member in queue:
        for link in links_by_member[member]:
            for neighbour in members_by_link[link] - hops.keys():
                hops[neighbour] = hops[member] + 1
                queue.append(neighbour)
    return hops


def connected_components(pairs: Pairs) -> Iterator[tuple[set, set]]:
    """Yield the members and links of each connected component."""
    links_by_member, members_by_link = _index(pairs)
    unvisited = set(links_by_member)
    while unvisited:
        members = set(_hops_from(unvisited.pop(), links_by_member, members_by_link))
        unvisited -= members
        yield members, set().union(*[links_by_member[member] for member in members])


def breadth_first_search(pairs: Pairs, sources: set[int]) -> list[tuple[int, int, int]]:
    """Return (member, hops, nearest source) per reachable member. Ties use the lowest source ID."""
    adjacency = _index(pairs)
    routes = defaultdict(list)
    for source in sources:
        for member, hops in _hops_from(source, *adjacency).items():
            routes[member].append((hops, source))
    return [(member, *min(candidates)) for member, candidates in routes.items()]
