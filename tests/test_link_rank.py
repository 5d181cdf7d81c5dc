"""Link ranks against the exact solution of their equations."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest

from tallyframe.operators.graph import link_rank
from tallyframe.plans import videos


def _exact(nodes, links, damping=0.85):
    """Scores by solving all equations at once."""
    place = {node: k for k, node in enumerate(nodes)}
    passed = np.zeros((len(nodes), len(nodes)))
    for source in nodes:
        targets = [place[b] for a, b in links if a == source]
        passed[targets or slice(None), place[source]] = 1 / (len(targets) or len(nodes))
    scores = np.linalg.solve(np.eye(len(nodes)) - damping * passed, np.full(len(nodes), (1 - damping) / len(nodes)))
    return dict(zip(nodes, scores))


def _compare(found, nodes, links):
    exact = _exact(nodes, links)
    assert {r.node for r in found} == set(nodes) and len(found) == len(nodes)
    assert all(abs(r.score / exact[r.node] - 1) < 1e-3 for r in found)
    assert abs(sum(r.score for r in found) - 1) < 1e-9
    assert {r.node: r.links_in for r in found} == {node: sum(b == node for _, b in links) for node in nodes}


@pytest.mark.parametrize("shape", ["random", "chain", "ring", "star", "none"])
def test_scores_equal_the_exact_solution(spark, shape):
    rng, nodes = random.Random(9), [f"v{k}" for k in range(60)]
    links = {
        "random": {(rng.choice(nodes[:40]), rng.choice(nodes)) for _ in range(150)},
        "chain": set(zip(nodes, nodes[1:])),
        "ring": {*zip(nodes, nodes[1:]), (nodes[-1], nodes[0]), (nodes[5], nodes[5])},
        "star": {(node, nodes[0]) for node in nodes} | {(nodes[0], nodes[1])},
        "none": set(),
    }[shape]
    table = spark.createDataFrame([(node,) for node in nodes], "node string"), spark.createDataFrame(list(links), "source string, target string")
    _compare(link_rank(*table).collect(), nodes, links)


def test_video_links(spark, data_dir):
    # Made-up lines: too short for links, an empty link, a trailing '|', a link to itself, a repeated line, no video.
    lines = ["a|u|1|c|5|6|b||b|3|4.0", "a|u|1|c|5|6|c|3|4.0|", "b|u|1|c|5|6|3|4.0", "c|u|1|c|5|6|c|x|3|4", "c|u|1|c|5|6|c|x|3|4", "|u|1|c|5|6|z|3|4", ""]
    nodes, links = videos.related_videos(spark.createDataFrame([(line,) for line in lines], "line string"))
    assert {r.node for r in nodes.collect()} == {"a", "b", "c", "x"}
    assert sorted(tuple(r) for r in links.collect()) == [("a", "b"), ("a", "c"), ("c", "c"), ("c", "x")]

    found = videos.video_link_rank(spark, f"{data_dir}/sf0.001").withColumnRenamed("video", "node").collect()
    fields = duckdb.sql(f"SELECT string_split(rtrim(line, '|'), '|') FROM '{data_dir}/sf0.001/video_lines.parquet' WHERE line <> ''").fetchall()
    named = [(f[0], [x for x in f[6:-2] if x] if len(f) >= 9 else []) for (f,) in fields if f[0]]
    links = {(a, b) for a, targets in named for b in targets}
    _compare(found, sorted({a for a, _ in named} | {b for _, b in links}), links)
