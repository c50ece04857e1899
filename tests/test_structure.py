"""The structure of small graphs against plain searches."""

from __future__ import annotations

import random

import pytest
from crawlrank.plans import graph


def reach(start, links):
    seen, todo = {start}, [start]
    while todo:
        for n in links.get(todo.pop(), ()):
            if n not in seen:
                seen.add(n)
                todo.append(n)
    return seen


def plain_bow_tie(edges):
    on, off, nodes = {}, {}, set()
    for a, b in edges:
        if a != b:
            on.setdefault(a, set()).add(b)
            off.setdefault(b, set()).add(a)
            nodes |= {a, b}
    core, left = set(), set(nodes)
    while left:
        n = min(left)
        found = reach(n, on) & reach(n, off)
        left -= found
        if len(found) > len(core):
            core = found
    if not nodes:
        return {}
    ahead, back = reach(min(core), on), reach(min(core), off)
    return {n: "core" if n in core else "in" if n in back else "out" if n in ahead else "other" for n in nodes}


def ring(name, n):
    return [(f"{name}{i}", f"{name}{(i + 1) % n}") for i in range(n)]


def chain(name, n):
    return [(f"{name}{i:03}", f"{name}{i + 1:03}") for i in range(n)]


def made_graph(seed, nodes, links):
    rng = random.Random(seed)
    return [(str(rng.randrange(nodes)), str(rng.randrange(nodes))) for _ in range(links)]


GRAPHS = {
    "random": made_graph(1, 60, 90),
    "sparse": made_graph(2, 80, 70) * 2,
    "several cores": made_graph(3, 40, 50) + [(f"x{a}", f"x{b}") for a, b in made_graph(4, 40, 50)],
    "long chain to a ring and on": chain("a", 300) + [("a300", "r5")] + ring("r", 200) + [("r9", "z000")] + chain("z", 150),
    "equal rings": ring("b", 7) + ring("a", 7) + [("b1", "a2"), ("", "b3")],
    "no ring": [("b", "a"), ("c", "b"), ("a", ""), ("d", "d"), ("e", "a")],
    "nothing": [("a", "a")],
}


def test_bow_tie_of_the_sample(spark, data_dir):
    base = str(data_dir / "sf0.001")
    edges = [(r["src"], r["dst"]) for r in graph.drop_self_loops(spark, base).collect()]
    assert {r["node"]: r["region"] for r in graph.page_bow_tie(spark, base).collect()} == plain_bow_tie(edges)
