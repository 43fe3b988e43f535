"""Near-duplicate embeddings found on a robust-pruned neighbour graph.

Vectors of a label are dealt to overlapping shards around sampled centres. Each
shard builds a flat graph whose edges are pruned to point in different
directions; a vector's edges from all its shards are united. Then every vector
searches greedily from the shard's medoids and its own edges, and widens its range from each hit
until no neighbour is similar enough. Similarities are exact throughout. Equal
vectors enter the graph once, with the number of their copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .graphs import components, smallest_reachable
from .storage import stored

SIMILARITY = 0.93
#: Vectors per shard aimed at, the most one task takes, shards per vector, and vectors sampled for the centres.
SHARD, MOST, OVERLAP, SAMPLE = 1000, 4000, 3, 20_000
CANDIDATES, DEGREE, LOOSENESS, BEAM = 40, 16, 1.2, 24
#: Hits whose neighbours are looked at together while a range widens; this bounds a task's memory.
STEP = 8192


def pruned_neighbours(v: np.ndarray) -> np.ndarray:
    """Each vector's edges (padded with -1): near ones that no kept edge already leads towards."""
    n, k = len(v), min(CANDIDATES, len(v) - 1)
    out = np.full((n, DEGREE + 2), -1)
    if k < 1:
        return out
    for a in range(0, n, 256):
        rows = np.arange(a, min(n, a + 256))
        sims = v[rows] @ v.T
        sims[np.arange(len(rows)), rows] = -9
        near = np.argpartition(-sims, k - 1, 1)[:, :k]
        order = np.argsort(-np.take_along_axis(sims, near, 1), 1)
        near = np.take_along_axis(near, order, 1)
        away = 1 - np.take_along_axis(sims, near, 1)
        between = 1 - np.einsum("nid,njd->nij", v[near], v[near])
        alive, kept = np.ones(near.shape, bool), np.zeros(len(rows), int)
        for j in range(k):
            take = np.flatnonzero(alive[:, j] & (kept < DEGREE))
            out[rows[take], kept[take]] = near[take, j]
            kept[take] += 1
            alive[take] &= LOOSENESS * between[take, j] > away[take]
    # Two edges to anywhere keep the graph in one piece.
    out[:, DEGREE:] = np.random.default_rng(n).integers(0, n, (n, 2))
    return out


def search(v: np.ndarray, edges: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a similarity of at least ``least``."""
    n, found = len(v), []
    medoids = np.unique(np.append(np.argsort(-(v @ v.mean(0)))[:2], np.linspace(0, n - 1, 6).astype(int)))
    for a in range(0, len(queries), 128):
        q = queries[a : a + 128]
        each = np.arange(len(q))[:, None]
        seen = np.zeros((len(q), n), bool)
        hit = np.zeros((len(q), n), bool)
        beam = np.full((len(q), BEAM), -1)
        near = np.full((len(q), BEAM), -9.0)
        spent = np.ones((len(q), BEAM), bool)
        # A tight group may have no path from the medoids, so a vector's own edges are ways in, too.
        new = np.concatenate([np.tile(medoids, (len(q), 1)), edges[q]], 1)
        while True:
            new = np.sort(new, 1)
            fresh = (new >= 0) & ~seen[each, new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            sims = np.where(fresh, np.einsum("nkd,nd->nk", v[new], v[q]), -9.0)
            seen[np.nonzero(fresh)[0], new[fresh]] = True
            good = sims >= least
            hit[np.nonzero(good)[0], new[good]] = True
            beam, near, spent = (np.concatenate(x, 1) for x in ((beam, new), (near, sims), (spent, ~fresh)))
            top = np.argpartition(-near, BEAM - 1, 1)[:, :BEAM]
            beam, near, spent = (np.take_along_axis(x, top, 1) for x in (beam, near, spent))
            best = np.where(spent, -99.0, near).argmax(1)
            if spent.all():
                break
            go = ~spent[each[:, 0], best]
            new = np.where(go[:, None], edges[beam[each[:, 0], best]], -1)
            spent[each[:, 0], best] = True
        # Widen: the neighbours of hits, as long as they are hits themselves.
        ahead = [np.nonzero(hit)]
        while ahead:
            who, what = ahead.pop()
            if len(who) > STEP:
                ahead.append((who[STEP:], what[STEP:]))
                who, what = who[:STEP], what[:STEP]
            to = edges[what]
            who, to = np.broadcast_to(who[:, None], to.shape)[to >= 0], to[to >= 0]
            new = ~seen[who, to]
            fresh = np.unique(who[new] * n + to[new])
            who, to = fresh // n, fresh % n
            seen[who, to] = True
            good = np.concatenate([np.einsum("nd,nd->n", v[to[i : i + STEP]], v[q[who[i : i + STEP]]]) for i in range(0, len(to), STEP)] or [np.zeros(0)]) >= least
            who, to = who[good], to[good]
            hit[who, to] = True
            if len(who):
                ahead.append((who, to))
        who, what = np.nonzero(hit)
        found.append((q[who], what))
    a, b = (np.concatenate(x) for x in zip(*found))
    return a[a != b], b[a != b]


def comparable_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(vec_id, label, vector, digest) of rows that can be compared; vector holds 32-bit floats where the input does, else 64-bit ones."""
    kind = "float" if df.schema[vector_col].dataType.simpleString() == "array<float>" else "double"
    df = df.select(df[id_col].cast("long").alias("vec_id"), df[label_col].cast("string").alias("label"), df[vector_col].cast(f"array<{kind}>").alias("v"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    df = df.where(F.col("label").isNotNull() & usable)

    def run(batches):
        for batch in batches:
            vectors = [(b"f" if kind == "float" else b"d") + x.values.to_numpy().tobytes() for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(vectors, pa.binary())], ["vec_id", "label", "vector"])

    out = df.mapInArrow(run, "vec_id long, label string, vector binary")
    return out.withColumn("digest", F.unhex(F.sha2(F.concat(F.encode(F.concat("label", F.lit("\n")), "UTF-8"), "vector"), 256)))


def unit_rows(vectors: list[bytes]) -> np.ndarray:
    """One row of length 1, in 64-bit floats, for each stored vector; all have as many parts."""
    v = np.array([np.frombuffer(x, "f4" if x[:1] == b"f" else "f8", offset=1) for x in vectors], float)
    v /= np.abs(v).max(1, keepdims=True)
    return v / np.sqrt(np.einsum("nd,nd->n", v, v))[:, None]


def _centres(units: DataFrame) -> dict[tuple[str, int], np.ndarray]:
    """Centres for each label and vector length, from a sample of bounded size."""
    size = F.length("vector")
    sizes = units.groupBy("label", size.alias("size")).agg(F.count("*").alias("n"))
    ids = [r[0] for r in units.select("vec_id").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).collect()]
    threshold = max((r[0] for r in units.where(F.col("vec_id").isin(ids[-1:])).select(F.xxhash64("vec_id")).collect()), default=0)
    sample: dict[tuple[str, int], list] = {}
    for r in units.where(F.xxhash64("vec_id") <= threshold).limit(SAMPLE).collect():
        sample.setdefault((r["label"], len(r["vector"])), []).append(r["vector"])
    out = {}
    for r in sizes.orderBy(F.desc("n")).limit(SAMPLE).collect():
        some = sample.get((r["label"], r["size"]), [])
        k = min(-(-r["n"] // SHARD), len(some) // 8, 1024)
        if k < 2:
            continue
        some = unit_rows(some)
        centres = some[:k]
        for _ in range(8):
            nearest = (some @ centres.T).argmax(1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, some)
            norm = np.sqrt((sums**2).sum(1, keepdims=True))
            centres = np.where(norm > 0, sums / np.where(norm > 0, norm, 1), centres)
        out[r["label"], r["size"]] = centres
    return out


def _sharded(units: DataFrame) -> DataFrame:
    """One row per vector and shard, with all ``shards`` of the vector."""
    centres = units.sparkSession.sparkContext.broadcast(_centres(units))

    def assign(batches):
        for batch in batches:
            near = []
            for label, vector in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                c = centres.value.get((label, len(vector)))
                near.append([0] if c is None else np.argsort(-(c @ unit_rows([vector])[0]))[:OVERLAP].tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.list_(pa.int32()))], [*batch.schema.names, "near"])

    near = units.mapInArrow(assign, "vec_id long, label string, vector binary, copies long, near array<int>")
    rows = stored(near.withColumn("shard", F.explode("near")).withColumn("shard", F.xxhash64("label", F.length("vector"), "shard")).drop("near", "label"), "near-centres")
    # A shard with too many vectors becomes one for every two of its parts.
    sizes = rows.groupBy("shard").agg(F.ceil(2 * F.count("*") / MOST).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.col("parts"))
    others = F.when(F.col("parts") <= 2, F.array(F.lit(0))).otherwise(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.least(j, part) * 1_000_003 + F.greatest(j, part)))
    rows = rows.join(sizes, "shard").withColumn("part", F.explode(others)).select("vec_id", "vector", "copies", F.xxhash64("shard", "part").alias("shard"))
    return stored(rows.withColumn("shards", F.sort_array(F.collect_set("shard").over(Window.partitionBy("vec_id")))), "shards")


def _build(table: pa.Table) -> pa.Table:
    v = unit_rows(table["vector"].to_pylist())
    ids, edges = table["vec_id"].to_numpy(), pruned_neighbours(v)
    # Two of a vector's edges lead back to it, so that none is out of reach.
    towards: list[list[int]] = [[i] for i in range(len(ids))]
    kept = np.maximum(1, (edges[:, :DEGREE] >= 0).sum(1))
    for turn in (0, 1):
        for i, j in enumerate(edges[np.arange(len(ids)), (np.arange(len(ids)) * 7 + turn * (kept // 2 + 1)) % kept].tolist()):
            if j >= 0:
                towards[j].append(i)
    # A hub reaches its many as a tree, so that no vector has many edges.
    back: list[list[int]] = [[] for _ in ids]
    for many in towards:
        for place in range(-(-(len(many) - 1) // DEGREE)):
            back[many[place]] += many[place * DEGREE + 1 : (place + 1) * DEGREE + 1]
    lists = [ids[np.append(e[e >= 0], np.array(b, np.int64))] for e, b in zip(edges, back)]
    return pa.table([table["vec_id"], pa.array(lists, pa.list_(pa.int64()))], ["vec_id", "edges"])


def _link(least: float):
    def run(table: pa.Table) -> pa.Table:
        order = np.argsort(table["vec_id"].to_numpy())
        table = table.take(pa.array(order))
        ids, n = table["vec_id"].to_numpy(), table.num_rows
        v, copies = unit_rows(table["vector"].to_pylist()), table["copies"].to_numpy()
        lists = table["edges"].combine_chunks()
        per, flat = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
        at = np.minimum(np.searchsorted(ids, flat), n - 1)
        here, row = ids[at] == flat, np.repeat(np.arange(n), per)
        at, row = at[here], row[here]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        edges = np.full((n, max(1, int(place.max(initial=0)) + 1)), -1)
        edges[row, place] = at
        a, b = search(v, edges, np.arange(n), least)
        pairs = np.unique(np.minimum(a, b) * n + np.maximum(a, b))
        a, b = pairs // n, pairs % n
        # A pair that meets in several shards counts in the first of them.
        shards = table["shards"].to_pylist()
        wide = max(map(len, shards))
        keys = np.array([s + [s[-1]] * (wide - len(s)) for s in shards])
        first, mine = np.full(len(a), np.iinfo(np.int64).max), table["shard"][0].as_py()
        for k in range(wide):
            common = (keys[b] == keys[a, k][:, None]).any(1)
            first = np.where(common, np.minimum(first, keys[a, k]), first)
        own = first == mine
        links = (np.bincount(a[own], copies[b[own]], n) + np.bincount(b[own], copies[a[own]], n)).astype(int)
        return pa.table([table["vec_id"], pa.array(links, pa.int64()), pa.array(ids[smallest_reachable(n, a, b)])], ["vec_id", "links", "root"])

    return run


def near_duplicate_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", similarity: float = SIMILARITY
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``similarity``.

    Returns (vec_id, n_links, component_id, kept): links to other vectors, the
    smallest id reachable over links, and whether that is the vector itself.
    Vectors with a null label, without length, or with null or non-finite parts
    have no links; neither do vectors of different lengths. Ids must be unique.
    """
    vectors = stored(comparable_vectors(df, id_col, vector_col, label_col), "vectors")
    different = stored(vectors.groupBy("digest").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "different-vectors")
    units = vectors.drop("digest").join(different.select(F.col("first").alias("vec_id"), "copies"), "vec_id").dropDuplicates(["vec_id"])
    shards = _sharded(stored(units, "compared-vectors"))
    built = shards.groupBy("shard").applyInArrow(_build, "vec_id long, edges array<long>")
    graph = built.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges"))
    schema = "vec_id long, links long, root long"
    linked = stored(shards.join(graph, "vec_id").groupBy("shard").applyInArrow(_link(similarity), schema), "links")
    groups = components(linked.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = linked.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    found = different.join(counts, "first", "left").join(groups.withColumnRenamed("id", "first"), "first", "left")
    found = found.select("digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component"))
    found = vectors.select("vec_id", "digest").join(found, "digest").drop("digest").dropDuplicates(["vec_id"])
    every = df.select(df[id_col].cast("long").alias("vec_id")).join(found, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return every.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def recall(df: DataFrame, linked: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", similarity: float = SIMILARITY, every: int = 20) -> float:
    """Share of true links that were found, for the vectors whose id ``every`` divides.

    These are compared with all vectors of their label, block by block.
    """
    vectors = comparable_vectors(df, id_col, vector_col, label_col)
    queries = vectors.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query"), "label", F.col("vector").alias("asked"))
    cosine = F.udf(lambda a, b: float(np.dot(*unit_rows([a, b]))) if len(a) == len(b) else -1.0, "double", useArrow=True)
    true = queries.join(vectors, "label").where(F.col("query") != F.col("vec_id")).where(cosine("asked", "vector") >= similarity)
    wanted = true.groupBy(F.col("query").alias("vec_id")).agg(F.count("*").alias("n"))
    n, found = wanted.join(linked, "vec_id").agg(F.sum("n"), F.sum(F.least("n", "n_links"))).first()
    return found / n if n else 1.0
