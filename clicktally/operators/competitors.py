"""Grouping of sellers whose ads are clicked on the same product pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.formats import page_path
from clicktally.operators.blocked import min_fold, with_group_aggregates, sum_fold
from clicktally.sources.workspace import iterate_until, materialize


def group_linked_sellers(
    clicks: DataFrame, product_prefix: str = "/goods/"
) -> DataFrame:
    """Link sellers by shared product pages and return each seller's connected component ``group_id`` and ``group_size``.

    The group ID is the component's minimum seller ID. Each seller on a page is linked only to that page's
    minimum seller ID, which yields the same components as linking all pairs.
    """
    product_page = F.when(
        F.col("page_url").startswith(product_prefix), page_path("page_url")
    ).alias("page")
    seller_pages = materialize(clicks.select("seller_id", product_page).distinct())
    links = with_group_aggregates(
        seller_pages.dropna(), ["page"], "seller_id", low=min_fold("seller_id")
    )
    roots = connected_components(
        links.select(F.col("seller_id").alias("high"), "low")
    ).toDF("seller_id", "root")
    members = (
        seller_pages.select("seller_id")
        .distinct()
        .join(roots, "seller_id", "left")
        .select("seller_id", F.coalesce("root", "seller_id").alias("group_id"))
    )
    return with_group_aggregates(
        members, ["group_id"], "seller_id", group_size=sum_fold(F.lit(1))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root node to the minimum node in its component, given edges from a ``high`` to a ``low`` node.

    Large-star and small-star steps alternate until the graph is a star forest (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). Path lengths shrink geometrically, the edge count never
    grows, and the neighbours of a high-degree node are distributed across many tasks.
    """
    links = links.filter(F.col("high") != F.col("low")).select("high", "low").distinct()
    return iterate_until(
        links, lambda current: _small_star(_large_star(current)), until=_is_star_forest
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional = links.union(links.select("low", "high")).toDF("node", "neighbour")
    with_min = with_group_aggregates(
        bidirectional,
        ["node"],
        "neighbour",
        least=min_fold(F.least("node", "neighbour")),
    )
    return (
        with_min.filter(F.col("neighbour") > F.col("node"))
        .select("neighbour", "least")
        .toDF("high", "low")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return (
        with_group_aggregates(links, ["high"], "low", least=min_fold("low"))
        .select(node, "least")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("has_lesser", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("has_lesser").alias("has_lesser"), F.count("*").alias("links")
    )
    return nodes.filter((F.col("has_lesser") == 1) & (F.col("links") > 1)).isEmpty()
