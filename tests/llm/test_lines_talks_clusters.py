"""Shared lines, conversation repair and clusters on small tables built here, against plain versions."""

import hashlib
import heapq
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import centroids, dialogue, linededup
from tessera.llm.corpus_sql import LINES_DROPPED_SQL
from tessera.llm.queries import shared_lines_dropped
from tests.oracle import assert_same_rows, duckdb_frame

BLANKS = " \t\n\x0b\x0c\r"
LOWER = {k: k + 32 for k in range(65, 91)}


def _line_key(line):
    return line.strip(BLANKS).translate(LOWER)


@pytest.mark.parametrize("batches", [1, 5])
def test_shared_lines_are_dropped(spark, batches):
    """Invented lines, some in several spellings; repeated rows and ids, nulls, blank lines, a document of many lines."""
    rnd = random.Random(7)
    shared = ["Read more", "READ MORE ", "\tread more\x0b", "Été", "été", "Ünder ", "a ", "\x85", "", "  "]
    texts = ["\n".join(rnd.choice([*shared, f"own {k} {n}"]) for n in range(rnd.randint(1, 9))) for k in range(40)]
    texts += [texts[0], texts[0], None, "", "\n", "\n".join(["Read more"] * 500 + ["end"] * 3)]
    rows = [(k % 42 or None, text, 1, "x") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int, line string")
    n_docs = {}
    for _, text, *_ in rows:
        for key in {_line_key(line) for line in (text or "").split("\n")} - {""}:
            n_docs[key] = n_docs.get(key, 0) + 1
    want = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if n_docs.get(_line_key(line), 0) < 6]
        want.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    found = [tuple(r) for r in linededup.without_common_lines(docs, 6, batches).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert any(r[2] for r in want) and linededup.without_common_lines(docs.limit(0), 6).count() == 0
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def test_shared_lines_match_sql(spark, sf001):
    assert_same_rows(shared_lines_dropped(spark, sf001), duckdb_frame(sf001, LINES_DROPPED_SQL))


def _cheapest(initials, faults):
    """Least (cost, letters) over all edits, by searching them in that order."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, letters, row, last = heapq.heappop(queue)
        if (row, last) in done:
            continue
        done.add((row, last))
        if row == len(initials) and last in ("", "a"):
            return cost, letters
        role = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, letters + "I", row, role))
        if row < len(initials):
            heapq.heappush(queue, (cost + 2, letters + "D", row + 1, last))
            if faults[row] in ".t":
                cost += 5 * (faults[row] == "t")
                heapq.heappush(queue, (cost + 1, letters + "R", row + 1, role))
                if initials[row] == role or (initials[row], last) == ("s", ""):
                    heapq.heappush(queue, (cost, letters + "K", row + 1, initials[row]))


def test_edits_are_the_cheapest():
    rnd = random.Random(3)
    for _ in range(1500):
        n = rnd.randint(0, 14)
        initials = "".join(rnd.choice("suuaa?") for _ in range(n))
        faults = "".join(rnd.choice("....tbd") for _ in range(n))
        assert dialogue.cheapest_edits(initials, faults) == _cheapest(initials, faults)


def test_conversations_are_mended(spark):
    """Chat turns made up for this test."""
    rows = [(1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 5, "user", "What is"),
            (2, None, "user", "Why?"), (2, 3, "user", "So."), (3, 0, None, None), (None, 0, "system", "Be kind."),
            (None, 1, "user", "Ok?"), (None, 2, "assistant", "\tOk. \n")]
    talks = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn int, role string, text string, at int, fault string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (4,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in dialogue.repair_report(talks, ids).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (3, 0, 1, 1, 1, 4, "KKDD", sha("user:Hi there.\nassistant:Hello!")),
        2: (0, 0, 0, 0, 1, 1, "KR", sha("user:Why?\nassistant:So.")),
        3: (0, 1, 0, 0, 0, 2, "D", sha("")),
        4: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Ok?\nassistant:\tOk. \n")),
    }
    assert dialogue.repair_report(talks.limit(0), ids.limit(0)).count() == 0


def _plain_clusters(vectors, centres, rounds):
    centres = centres.copy()
    for left in range(rounds, -1, -1):
        squared = ((vectors[:, None] - centres) ** 2).sum(axis=2)
        cluster = squared.argmin(axis=1)
        if left:
            for k in np.unique(cluster):
                mine = vectors[cluster == k]
                centres[k] = [int(total) // len(mine) for total in mine.sum(axis=0)]
    return cluster, squared.min(axis=1), centres


def test_clusters_match_plain_rounds(spark):
    """Invented points around five places; copies, ties, a null id and unusable vectors."""
    rnd = np.random.default_rng(2)
    points = np.concatenate([rnd.normal(place, 0.3, (60, 6)) for place in rnd.normal(0, 4, (5, 6))])
    rows = [(k, [float(x) for x in p], 1) for k, p in enumerate(points)] + [(1, [0.5] * 6, 1), (None, [0.5] * 6, 1)]
    bad = [(900, None, 1), (901, [1.0], 1), (902, [None] * 6, 1), (903, [float("nan")] * 6, 1), (904, [float("inf")] * 6, 1), (905, [], 1)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, cluster int")
    vectors = centroids.whole_vectors(table, 6, 64)
    first = centroids.first_centroids(vectors, 7, F.sha2(F.col("vec_id").cast("string"), 256))
    units = np.floor(np.array([r[1] for r in rows]) * 64).astype(np.int64)
    cluster, distance, last = _plain_clusters(units, first, 4)
    found = centroids.clusters(vectors, first, 4).collect()
    want = [(rows[k][0], int(cluster[k]), int(distance[k]), int(distance[cluster == cluster[k]].sum()), int(distance.sum()),
             last[cluster[k]].tolist()) for k in range(len(rows))]
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
    nothing = centroids.whole_vectors(table.limit(0), 6, 64)
    assert centroids.clusters(nothing, centroids.first_centroids(nothing, 7, F.col("vec_id")), 4).count() == 0


def test_bounds_loosen_by_less_than_the_drift_but_enough():
    rnd = np.random.default_rng(4)
    saved = 0
    for _ in range(300):
        before = rnd.normal(0, 100, (4, 3))
        after, radii = before + rnd.normal(0, 15, before.shape), rnd.uniform(1, 60, 4)
        loose = centroids.loosening(before, after, radii)
        away = rnd.normal(0, 1, (4, 400, 3))
        inside = before[:, None] + away / np.linalg.norm(away, axis=2, keepdims=True) * radii[:, None, None]
        for k in range(4):
            nearer = [np.linalg.norm(inside[k] - before[j], axis=1) - np.linalg.norm(inside[k] - after[j], axis=1) for j in range(4) if j != k]
            assert loose[k] >= np.max(nearer)
            saved += loose[k] < 0.9 * max(np.linalg.norm(after[j] - before[j]) for j in range(4) if j != k)
    assert saved > 300
