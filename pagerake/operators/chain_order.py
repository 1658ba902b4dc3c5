"""Page order of chains recovered from paging links alone.

Rows arrive clustered by chain (hash-partitioned on ``chain_id`` and sorted
within each partition), so every chain is handled whole, one after another,
without building a frame per chain.  A chain's pages are bounded by the chain
length; chains of a partition are processed as a stream of Arrow batches.
"""

from __future__ import annotations

from typing import Iterator

import pyarrow as pa

OUTPUT_SCHEMA = "chain_id bigint, run_id bigint, page_index bigint, fetched_at timestamp_ntz, hop bigint"
_NULL = ("null",)


def _key(value):
    return _NULL if value is None else ("v", value)


def hops_for_chain(rows: list[dict]) -> list[int | None]:
    """Breadth-first hops over one chain's value graph.

    Nodes are paging values; a good page with ``has_next`` links its
    ``request_value`` to its ``next_value``.  A page's hop is the distance of
    its request value from the chain's first paging value (``start_value``;
    null matches null), or None when unreachable.
    """
    edges: dict = {}
    for row in rows:
        if row["has_next"]:
            edges.setdefault(_key(row["request_value"]), set()).add(_key(row["next_value"]))
    start = _key(rows[0]["start_value"])
    dist = {start: 0}
    frontier = [start]
    while frontier:
        reached = []
        for node in frontier:
            for target in edges.get(node, ()):
                if target not in dist:
                    dist[target] = dist[node] + 1
                    reached.append(target)
        frontier = reached
    return [dist.get(_key(row["request_value"])) for row in rows]


def hops_by_partition(batches: Iterator[pa.RecordBatch], arrow_schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Hops of every row of a partition whose rows are sorted by chain_id."""
    chain: list[dict] = []
    out: list[dict] = []

    def flush():
        for row, hop in zip(chain, hops_for_chain(chain)):
            out.append({"chain_id": row["chain_id"], "run_id": row["run_id"], "page_index": row["page_index"],
                        "fetched_at": row["fetched_at"], "hop": hop})

    for batch in batches:
        for row in batch.to_pylist():
            if chain and row["chain_id"] != chain[0]["chain_id"]:
                flush()
                chain = []
                if len(out) >= 4096:
                    yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
                    out = []
            chain.append(row)
    if chain:
        flush()
    if out:
        yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
