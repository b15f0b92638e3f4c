"""Where every sink of the terrain would overflow, and how deep it is until then.

Cells of a zoom rank by height, then gy, then gx. Of all ways from a sink to a cell
where water can leave the terrain, the outlet is the highest-ranked cell of the way
that climbs least. Such ways run along a minimum spanning forest of the graph whose
nodes are basins and whose edges are the lowest passes between them, built in
Boruvka's rounds: every basin is joined to the one behind its lowest pass.

A basin that touches no other tile knows all of its passes, so each tile joins those
itself. Only basins along tile borders are left as a table of edges. Its rounds at
least halve them, and the results are then handed back down, round by round.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.elevation import TILE_CELLS, TILE_SIZE
from tessera.operators.forest import tree_roots
from tessera.operators.rims import padded, with_elevation_rims
from tessera.operators.sinks import STEPS, WIDTH, downhill
from tessera.operators.tilepass import Arrays, clamped, per_tile
from tessera.operators.workdir import stored

OUTSIDE = -1  # the node that every open cell leads to
JOINED, PASS, CONTACT, SINK = range(4)
FIELDS = "kind int, a long, b long, facing long, height double, cell long"


def _lowest_passes(a: np.ndarray, b: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lowest-ranked pass between any two different basins, in ascending order of rank."""
    low, high = np.minimum(a, b), np.maximum(a, b)
    order = np.argsort(rank, kind="stable")
    order = order[low[order] != high[order]]
    first = np.sort(np.unique(low[order] * (TILE_CELLS + 1) + high[order], return_index=True)[1])
    return low[order][first], high[order][first], rank[order][first]


def _joined(n: int, is_final: np.ndarray, passes: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Join basins over ascending passes wherever one of both is not final.

    Returns the final basin that each one ends in and the highest pass on the way there, -1 if it is final.
    """
    leader, final, into, over = list(range(n)), is_final.tolist(), {}, [-1] * n

    def find(k: int) -> int:
        while leader[k] != k:
            leader[k] = leader[leader[k]]
            k = leader[k]
        return k

    for a, b, rank in zip(*(part.tolist() for part in passes)):
        a, b = find(a), find(b)
        if a != b and not (final[a] and final[b]):
            if final[a]:
                a, b = b, a
            leader[a], into[a], over[a] = b, b, rank
    end = list(range(n))
    for k in reversed(into):  # later joins first: their passes are higher
        end[k] = end[into[k]]
        over[k] = max(over[k], over[into[k]])
    return np.array(end), np.array(over)


def _basins(elevation: np.ndarray, x: int, y: int, rim: list[dict] | None) -> Arrays:
    """Rows of FIELDS about a tile's basins, each named by its lowest cell; (height, cell) is a pass.

    JOINED: basin `a` reaches `b` over the pass. PASS: the lowest one between `a` and
    `b`. CONTACT: cell `b` of basin `a` touches the cell `facing` of another tile.
    SINK: `a` is a sink of that height.
    """
    height = clamped(padded(elevation[None], rim)[0])
    flat = height.ravel()
    order = np.argsort(flat, kind="stable")  # NaN last; the places ascend with gy, then gx
    rank = np.empty(len(flat), np.int64)
    rank[order] = np.arange(len(flat))
    grid = np.arange(WIDTH * WIDTH).reshape(WIDTH, WIDTH)
    inner = grid[1:-1, 1:-1]
    is_inner = np.zeros(len(flat), bool)
    is_inner[inner] = True
    py, px = np.divmod(np.arange(len(flat)), WIDTH)
    name = (py - 1 + np.int64(y) * TILE_SIZE << 32) + px - 1 + np.int64(x) * TILE_SIZE

    target = inner + np.array([dy * WIDTH + dx for dy, dx in STEPS])[downhill(height)]
    down = np.arange(len(flat))
    down[inner] = np.where(is_inner[target], target, inner)  # a cell that drains to another tile is a basin's lowest here
    sinks = inner[target == inner]
    while not np.array_equal(further := down[down], down):
        down = further
    lowest = np.unique(down[inner])
    basin = np.full(len(flat), -1)
    basin[lowest] = np.arange(len(lowest))
    basin[inner] = basin[down[inner]]
    n = len(lowest)

    known = ~np.isnan(flat)
    is_open, is_final = np.zeros(len(flat), bool), np.zeros(n + 1, bool)
    is_final[n] = True  # the outside
    found, contacts = [], []
    for dy, dx in STEPS:
        here, there = inner.ravel(), (inner + dy * WIDTH + dx).ravel()
        is_open[here[~known[there]]] = True
        across = known[there] & ~is_inner[there]
        contacts.append((here[across], there[across]))
        if (dy, dx) > (0, 0):
            both = is_inner[there] & (basin[here] != basin[there])
            found.append((basin[here[both]], basin[there[both]], np.maximum(rank[here[both]], rank[there[both]])))
    opened = np.flatnonzero(is_open)
    found.append((basin[opened], np.full(len(opened), n), rank[opened]))
    here, there = (np.concatenate(part) for part in zip(*contacts))
    is_final[basin[here]] = True
    passes = _lowest_passes(*(np.concatenate(part) for part in zip(*found)))
    end, over = _joined(n + 1, is_final, passes)

    names = np.append(name[lowest], OUTSIDE)
    joined = np.flatnonzero(over >= 0)
    low, high, between = _lowest_passes(end[passes[0]], end[passes[1]], passes[2])
    lift, crossing = order[np.concatenate([over[joined], between])], np.where(rank[here] > rank[there], here, there)
    parts = [
        (JOINED, names[joined], names[end[joined]], 0, flat[lift[:len(joined)]], name[lift[:len(joined)]]),
        (PASS, names[low], names[high], 0, flat[lift[len(joined):]], name[lift[len(joined):]]),
        (CONTACT, names[end[basin[here]]], name[here], name[there], flat[crossing], name[crossing]),
        (SINK, name[sinks], OUTSIDE, 0, flat[sinks], name[sinks]),
    ]
    columns = zip(*(np.broadcast_arrays(*part) for part in parts))
    kinds = [field.split()[0] for field in FIELDS.split(", ")]
    arrays = dict(zip(kinds, map(np.concatenate, columns)))
    return arrays | {"kind": arrays["kind"].astype(np.int32)}


def _least(edges: DataFrame) -> DataFrame:
    """The lowest pass between any two nodes: z, a < b and pass."""
    ends = edges.where("a <> b").select("z", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "pass")
    return ends.groupBy("z", "a", "b").agg(F.min("pass").alias("pass"))


def _chosen(edges: DataFrame) -> DataFrame:
    """z, node, up and pass: every node's lowest pass. Where two nodes choose the same one, the lesser is a root."""
    edge = F.struct("pass", "a", "b")  # a strict order of edges, so that no longer rings can form
    ends = edges.select("z", F.explode(F.array("a", "b")).alias("node"), edge.alias("edge")).where(F.col("node") != OUTSIDE)
    best = ends.groupBy("z", "node").agg(F.min("edge").alias("edge"))
    both = best.groupBy("z", "edge").agg(F.max("node").alias("node"))
    return both.select("z", "node", (F.col("edge.a") + F.col("edge.b") - F.col("node")).alias("up"), F.col("edge.pass").alias("pass"))


def _renamed(edges: DataFrame, roots: DataFrame) -> DataFrame:
    for end in ("a", "b"):
        edges = edges.join(roots.withColumnsRenamed({"node": end, "root": "r"}), ["z", end], "left").withColumn(
            end, F.coalesce("r", end)).drop("r")
    return edges


def lowest_ways_out(edges: DataFrame) -> DataFrame:
    """(z, node, way): the highest pass on the way from each node to OUTSIDE that climbs least.

    `edges` has z, the nodes a and b, and pass, of any ordered type.
    """
    edges, rounds = stored(_least(edges), "passes"), []
    while not edges.isEmpty():
        chosen = stored(_chosen(edges), "chosen-passes")
        roots = tree_roots(chosen, by=("z",))
        rounds.append(chosen.select("z", "node", "pass").join(roots, ["z", "node"]))
        edges = stored(_least(_renamed(edges, roots)), "passes")
    found = edges.select("z", F.col("a").alias("node"), F.col("pass").alias("way"))  # none are left
    for joined in reversed(rounds):
        beyond = found.select("z", F.col("node").alias("root"), "way")
        ways = joined.join(beyond, ["z", "root"], "left").select("z", "node", F.greatest("pass", "way").alias("way"))
        found = stored(found.unionByName(ways), "ways-out")
    return found


def sink_outlets(tiles: DataFrame) -> DataFrame:
    """z, gx, gy and height of every sink, its outlet_gx and outlet_gy, and depth, the climb from the sink to there."""
    local = stored(per_tile(with_elevation_rims(tiles), ["z"], FIELDS, _basins, given=["rim"]), "tile-basins")
    local = local.withColumn("pass", F.struct("height", "cell"))
    inside = local.where(F.col("kind") == PASS).select("z", "a", "b", "pass")
    # both tiles at a border report each contact, with their own basin
    across = local.where(F.col("kind") == CONTACT).groupBy(
        "z", F.least("b", "facing").alias("one"), F.greatest("b", "facing").alias("other")).agg(
        F.min("a").alias("a"), F.max("a").alias("b"), F.min("pass").alias("pass")).drop("one", "other")
    joined = local.where(F.col("kind") == JOINED).select("z", F.col("a").alias("node"), F.col("b").alias("up"), F.col("pass").alias("lift"))
    edges = inside.unionByName(across)
    sinks = local.where(F.col("kind") == SINK).select("z", F.col("a").alias("node"), F.col("height").alias("bottom"))
    sinks = sinks.join(joined, ["z", "node"], "left").withColumn("up", F.coalesce("up", "node"))
    ways = lowest_ways_out(edges).withColumnRenamed("node", "up")
    found = sinks.join(ways, ["z", "up"], "left").withColumn("outlet", F.greatest("lift", "way"))
    low = F.lit((1 << 32) - 1)
    return found.select(
        F.col("z").cast("int"), F.col("node").bitwiseAND(low).alias("gx"), F.shiftright("node", 32).alias("gy"),
        F.col("bottom").alias("height"), F.col("outlet.cell").bitwiseAND(low).alias("outlet_gx"),
        F.shiftright("outlet.cell", 32).alias("outlet_gy"), (F.col("outlet.height") - F.col("bottom")).alias("depth"))
