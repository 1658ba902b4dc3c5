"""Mixes the sources of a corpus to target weights and deals the mix out to shards.

Every source gets a target number of words.  Its documents fall into random
blocks, and whole blocks are drawn until the target is reached; only the last
block is cut, at a document.  A splitting tree then shares the drawn blocks out:
at each node the exact number of blocks per source is split between the left and
the right half of the shards by a multivariate hypergeometric draw, so every shard
holds a random mix with exact totals.  Blocks are dealt in permuted order and the
documents of a shard are shuffled where they land.  A mix of very many shards deals
its blocks to bundles of shards, whose documents then spread over the bundle's shards,
so shards keep their size however large the blocks are.

All choices follow from hashes and a seed, so a second run gives the same mix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_self

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
SHARD_WORDS = 20_000_000
#: Sources and blocks are lists of bounded length; the corpus may grow, its blocks then grow with it.
MOST_SOURCES = 100_000
MOST_BLOCKS = 50_000
BLOCK_DOCS = 100
#: Blocks are dealt out to at most so many bundles; a bundle's documents fall into one or more shards by hash.
MOST_BUNDLES = 1_000
_ORDERS = 32


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sizes: list[int], weights: list[float], share: float = SHARE, most_repeats: float = MOST_REPEATS) -> list[float]:
    """Words to take from each source: ``share`` of all words by weight, none above ``most_repeats`` times its size.

    What a full source cannot take is shared out again by weight among the others.
    """
    result = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), [i for i, size in enumerate(sizes) if size]
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most_repeats * sizes[i]]
        for i in full or open_:
            result[i] = float(most_repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(result[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return result


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> list[np.ndarray]:
    """Blocks of each source for every shard; rows add up to ``quotas`` and shards differ by about one block."""
    if shards == 1:
        return [quotas]
    half = shards // 2
    left = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return split_quotas(left, half, random) + split_quotas(quotas - left, shards - half, random)


@dataclass
class _Source:
    number: int
    name: str | None
    size: int
    target: float
    blocks: int
    words: np.ndarray | None = None   # by block
    drawn: np.ndarray | None = None   # blocks taken once more than the whole repeats, in permuted order
    cut: int = -1                     # the last block, taken in part
    rest: float = 0.0                 # words still to take from it

    @property
    def repeats(self) -> int:
        return int(self.target // self.size) if self.size else 0

    def draw(self, random: np.random.Generator) -> None:
        order = random.permutation(self.blocks)
        total = np.cumsum(self.words[order])
        missing = self.target - self.repeats * self.size
        whole = int(np.searchsorted(total, missing, "right"))
        self.drawn = order[:whole]
        self.rest = missing - (total[whole - 1] if whole else 0)
        if whole < self.blocks and self.rest > 0:
            self.cut = int(order[whole])


def _best_cut(rows: pd.DataFrame) -> pd.DataFrame:
    """Of several random orders of the last block's documents, the one with a cut nearest to the missing words."""
    rest, size = float(rows["rest"].iloc[0]), rows["size"].to_numpy()
    places = np.stack(rows["places"].to_numpy())
    best = (rest, 0, None)
    for order in range(places.shape[1]):
        at = np.argsort(places[:, order], kind="stable")
        total = np.cumsum(size[at])
        place = places[at, order]
        last = np.append(place[1:] != place[:-1], True)  # equal rows stay together
        miss = np.where(last, np.abs(total - rest), np.inf)
        nearest = int(np.argmin(miss))
        if miss[nearest] < best[0]:
            best = (float(miss[nearest]), order, int(place[nearest]))
    return pd.DataFrame({"number": [rows["number"].iloc[0]], "order": [best[1]], "stop": pd.array([best[2]], "Int64")})


def with_mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_repeats: float = MOST_REPEATS,
                 shard_words: int = SHARD_WORDS, seed: int = 1, text: str = "text", source: str = "source",
                 key: str = "doc_id", most_bundles: int = MOST_BUNDLES) -> DataFrame:
    """``docs`` with ``_mix``: ``size``, ``source_size``, ``target`` and ``shards``, one entry for each time the mix takes the document.

    Sources come in code point order, null last as a source of its own, and take the weights in turn.
    A document without words is taken as its block is.  Equal rows are taken alike.  Other columns pass through.
    """
    spark = docs.sparkSession
    ship_self(spark)
    place = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    rows = docs.select(F.col(source).cast("string").alias("name"), word_count(F.col(text)).alias("size"), place.alias("place"))
    known = rows.groupBy("name").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).limit(MOST_SOURCES + 1).collect()
    if len(known) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; mix by a coarser column")
    known.sort(key=lambda row: (row["name"] is None, row["name"] or ""))
    goal = targets([row["size"] for row in known], [weights[i % len(weights)] for i in range(len(known))], share, most_repeats)
    every = sum(row["docs"] for row in known)
    sources = [_Source(i, row["name"], row["size"], goal[i], max(1, min(row["docs"] // BLOCK_DOCS, MOST_BLOCKS * row["docs"] // every)))
               for i, row in enumerate(known)]
    source_table = spark.createDataFrame([(s.number, s.name, s.size, s.target, s.blocks) for s in sources],
                                         "number int, name string, source_size bigint, target double, blocks int")

    def in_blocks(frame: DataFrame, name: Column) -> DataFrame:
        joined = frame.join(F.broadcast(source_table), name.eqNullSafe(source_table["name"]), "left").drop(source_table["name"])
        return joined.withColumn("block", F.pmod("place", F.col("blocks").cast("bigint")).cast("int"))

    blocked = in_blocks(rows, rows["name"])
    for s in sources:
        s.words = np.zeros(s.blocks, np.int64)
    for row in blocked.groupBy("number", "block").agg(F.sum("size").alias("words")).collect():
        sources[row["number"]].words[row["block"]] = row["words"]
    random = np.random.default_rng(seed)
    for s in sources:
        s.draw(random)

    last = spark.createDataFrame([(s.number, s.cut, float(s.rest)) for s in sources if s.cut >= 0], "number int, block int, rest double")
    orders = F.array(*[F.xxhash64("place", F.lit(order)) for order in range(_ORDERS)])
    cuts = {row["number"]: row for row in blocked.join(F.broadcast(last), ["number", "block"])
            .select("number", "size", "rest", orders.alias("places"))
            .groupBy("number").applyInPandas(_best_cut, "number int, order int, stop bigint").collect()}

    shards = max(1, round(sum(goal) / shard_words))
    in_bundle = -(-shards // most_bundles)
    deals = _deal(sources, max(1, round(shards / in_bundle)), random)
    table = spark.createDataFrame(
        [(number, block, shards, *((cuts[number]["order"], cuts[number]["stop"]) if part is not None else (None, None)), part)
         for (number, block), (shards, part) in deals.items()],
        "number int, block int, shards array<int>, order int, stop bigint, part int")
    named = docs.withColumns({"_place": place, "_size": word_count(F.col(text))})
    rich = named.join(F.broadcast(source_table.select(
        F.col("number").alias("_number"), F.col("name").alias("_name"), F.col("source_size").alias("_source_size"),
        F.col("target").alias("_target"), F.col("blocks").alias("_blocks"))), F.col(source).cast("string").eqNullSafe(F.col("_name")), "left")
    rich = rich.withColumn("_block", F.pmod("_place", F.col("_blocks").cast("bigint")).cast("int"))
    rich = rich.join(F.broadcast(table.select(*[F.col(c).alias(f"_deal_{c}") for c in table.columns])),
                     (F.col("_number") == F.col("_deal_number")) & (F.col("_block") == F.col("_deal_block")), "left")
    whole = F.coalesce("_deal_shards", F.array().cast("array<int>"))
    extra = F.when(F.xxhash64("_place", "_deal_order") <= F.col("_deal_stop"), F.array("_deal_part")).otherwise(F.array().cast("array<int>"))
    spread = F.transform(F.concat(whole, extra), lambda bundle, copy: (
        bundle * in_bundle + F.pmod(F.xxhash64("_place", copy), F.lit(in_bundle))).cast("int"))
    mix = F.struct(F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), spread.alias("shards"))
    return rich.withColumn("_mix", mix).select(*docs.columns, "_mix")


def _deal(sources: list[_Source], shards: int, random: np.random.Generator) -> dict[tuple[int, int], tuple[list[int], int | None]]:
    """(source, block) to the shards of its whole copies and, for a block taken in part, the shard of that part."""
    queues = []
    for s in sources:
        rounds = [[(int(block), False) for block in random.permutation(s.blocks)] for _ in range(s.repeats)]
        queues.append([draw for one in rounds for draw in one] + [(int(block), False) for block in s.drawn] + ([(s.cut, True)] if s.cut >= 0 else []))
    quotas = np.array([len(queue) for queue in queues], np.int64)
    deals: dict[tuple[int, int], tuple[list[int], int | None]] = {}
    taken = np.zeros(len(sources), np.int64)
    for shard, quota in enumerate(split_quotas(quotas, shards, random)):
        for s, queue, begin, count in zip(sources, queues, taken, quota, strict=True):
            for block, part in queue[begin:begin + count]:
                whole, rest = deals.get((s.number, block), ([], None))
                deals[s.number, block] = (whole, shard) if part else ([*whole, shard], rest)
        taken += quota
    return deals


def mixed(docs: DataFrame, key: str = "doc_id", seed: int = 1, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as taken, with ``shard`` and ``place``, its order within the shard.

    Rows come clustered by shard, in up to eight parts, and sorted by place.  Earlier columns of these two names are replaced.
    """
    kept = [name for name in docs.columns if name not in ("shard", "place")]
    taken = with_mixture(docs, key=key, seed=seed, **options).select(*kept, F.posexplode("_mix.shards").alias("_copy", "shard"))
    order = F.xxhash64(F.lit(seed), "shard", "_copy", key)
    # places are evenly spread numbers, so their leading bits cut a shard into parts in order; a task holds one part, not a whole shard
    part = F.shiftright("place", 61)
    return taken.withColumn("place", order).drop("_copy").repartition("shard", part).sortWithinPartitions("shard", "place")
