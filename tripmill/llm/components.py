"""Connected components for graphs of any size, using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.rows import salted_shuffle_join
from tripmill.sources.workspace import materialize_as_parquet


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges with integer columns ``a`` and ``b``.

    Each round merges every node into the lowest-ranked of itself and its neighbours. The ordering
    changes between rounds, so even a long chain shrinks by a constant factor (Bögeholz, Brand and
    Todor, 2020). Neighbours are only aggregated, so there is no limit on node degree.
    """
    mappings = []
    remaining_df = edges_df.select("a", "b")
    while not mappings or not remaining_df.isEmpty():
        mappings.append(
            materialize_as_parquet(
                _assign_components(remaining_df, len(mappings)), "contraction"
            )
        )
        contracted_df = _relabel_nodes(
            _relabel_nodes(remaining_df, "a", mappings[-1]), "b", mappings[-1]
        )
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        remaining_df = materialize_as_parquet(
            contracted_df.filter("a != b").select(*endpoints).distinct(), "edges"
        )

    components_df = mappings.pop()
    for mapping_df in reversed(mappings):
        components_df = _relabel_nodes(mapping_df, "component", components_df)
    return components_df.select("node", "component")


def _assign_components(edges_df: DataFrame, round_number: int) -> DataFrame:
    """Assign each ``node`` a ``component`` and compute its ``degree`` to detect skewed join keys."""

    def sort_key(col_name: str):
        # Ordering by node ID contracts a star centred on its smallest node in a single round.
        return (
            F.xxhash64(col_name, F.lit(round_number))
            if round_number % 2
            else F.col(col_name)
        )

    min_endpoint = F.when(sort_key("a") <= sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges_df.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
        )
        .groupBy("node")
        .agg(
            F.min_by("offer", sort_key("offer")).alias("component"),
            F.count("*").alias("degree"),
        )
    )


def _relabel_nodes(df: DataFrame, col_name: str, mapping_df: DataFrame) -> DataFrame:
    labels_df = mapping_df.select(
        F.col("node").alias(col_name),
        F.col("component").alias("name"),
        F.col("degree").alias("uses"),
    )
    joined_df = salted_shuffle_join(df, labels_df, [col_name], size="uses", how="left")
    return joined_df.withColumn(col_name, F.coalesce("name", col_name)).select(
        *df.columns
    )
