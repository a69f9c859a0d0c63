"""Group tickers into families connected by shared company names.

Connected components are found by alternating the large-star and small-star steps of Kiveris et
al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows
logarithmically with path length, and no step increases the edge count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barcube.functions.columns import summarize
from barcube.functions.text import trim_to_null
from barcube.operators.bars import with_clean_tickers
from barcube.operators.joins import lookup
from barcube.sources.scratch import materialize, materialize_with_metrics


def find_company_families(company_names: DataFrame) -> DataFrame:
    """Given (`ticker`, `company_name`) rows, return each ticker with its family's minimum ticker and size."""
    listings = with_clean_tickers(company_names).filter("ticker IS NOT NULL")
    listings = listings.selectExpr(
        "ticker", f"{trim_to_null('company_name')} AS name"
    ).distinct()
    named_listings = listings.filter("name IS NOT NULL")
    # Linking each ticker to the minimum ticker with the same name connects them without generating all pairs.
    min_tickers = summarize(named_listings, ["name"], other="min(ticker)")
    edges = lookup(named_listings, min_tickers, ["name"], "inner").filter(
        "ticker > other"
    )
    roots = find_connected_components(edges.selectExpr("ticker AS node", "other"))

    members = (
        listings.selectExpr("ticker AS node").distinct().join(roots, "node", "left")
    )
    members = members.selectExpr(
        "node AS ticker", "coalesce(other, node) AS family_ticker"
    )
    family_sizes = summarize(members, ["family_ticker"], family_size="count(*)")
    members_with_size = lookup(members, family_sizes, ["family_ticker"], "inner")
    return members_with_size.selectExpr("ticker", "family_ticker", "family_size")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges with `node` > `other`, return one edge from each non-root node to its component's minimum node."""
    edges = materialize(edges)
    previous_fingerprint = None
    while True:
        edges, fingerprint = materialize_with_metrics(
            _small_star(_large_star(edges)),
            edges="count(*)",
            forwards="bit_xor(xxhash64(node, other))",
            backwards="bit_xor(xxhash64(other, node))",
        )
        if fingerprint == previous_fingerprint:
            return edges
        previous_fingerprint = fingerprint


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = summarize(edges, ["node AS other"], least="min(other)")
    edges_with_min = lookup(edges, min_neighbours, ["other"])
    return edges_with_min.selectExpr("node", "coalesce(least, other) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = summarize(edges, ["node"], least="min(other)")
    edges_with_min = lookup(edges, min_neighbours, ["node"], "inner")
    return edges_with_min.selectExpr(
        "IF(other = least, node, other) AS node", "least AS other"
    ).distinct()
