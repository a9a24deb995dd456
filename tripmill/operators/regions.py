"""Demand regions: connected components of busy grid cells."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.geo import Grid
from tripmill.sources.workspace import materialize

REGION_GRID = Grid(500)
BUSY_FACTOR = 2


def demand_regions(trips: DataFrame, grid: Grid = REGION_GRID) -> DataFrame:
    """Return one row per busy pickup cell, with its region and that region's size.

    A cell is busy if it has at least twice the mean pickup count of non-empty cells. Busy cells
    that share a side or a corner belong to the same region, identified by its minimum (y, x) cell.
    """
    cells = trips.groupBy(*grid.cell("pickup")).agg(F.count("*").alias("trip_count"))
    mean_pickups = cells.agg(F.avg("trip_count")).scalar()
    return label_regions(
        cells.filter(F.col("trip_count") >= mean_pickups * BUSY_FACTOR)
    )


def label_regions(cells: DataFrame) -> DataFrame:
    """Add the region columns to a DataFrame with ``cell_y``, ``cell_x`` and ``trip_count``."""
    cells = materialize(_with_strips(cells))
    roots = _component_roots(_adjacent_strips(cells)).toDF("strip", "root")
    labelled = cells.join(roots, "strip", "left").withColumn(
        "region", F.coalesce("root", "strip")
    )
    # As with every window in this module, the row count is bounded by the number of grid cells.
    region_window = Window.partitionBy("region")
    return labelled.select(
        "cell_y",
        "cell_x",
        "trip_count",
        F.col("region.y").alias("region_y"),
        F.col("region.x").alias("region_x"),
        F.count("*").over(region_window).alias("region_cells"),
        F.sum("trip_count").over(region_window).alias("region_trips"),
    )


def _with_strips(cells: DataFrame) -> DataFrame:
    """Label each contiguous west-to-east ``strip`` with its first cell to reduce the graph size."""
    grid_row_window = Window.partitionBy("cell_y").orderBy("cell_x")
    x = F.col("cell_x")
    is_strip_start = ~F.lag(x).over(grid_row_window).eqNullSafe(x - 1)
    strip_id = F.struct(
        F.col("cell_y").alias("y"), F.max("opening").over(grid_row_window).alias("x")
    )
    return cells.withColumn("opening", F.when(is_strip_start, x)).select(
        *cells.columns, strip_id.alias("strip")
    )


def _adjacent_strips(cells: DataFrame) -> DataFrame:
    neighbour_x = F.explode(F.sequence(F.col("cell_x") - 1, F.col("cell_x") + 1))
    south_neighbours = cells.select(F.col("cell_y") - 1, neighbour_x, "strip").toDF(
        "y", "x", "high"
    )
    strip_lookup = cells.select("cell_y", "cell_x", "strip").toDF("y", "x", "low")
    return (
        south_neighbours.join(strip_lookup, ["y", "x"]).select("high", "low").distinct()
    )


def _component_roots(edges: DataFrame) -> DataFrame:
    """Rewrite ``high`` to ``low`` edges until each node points to its component's minimum node.

    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The number of iterations grows logarithmically with path length.
    """
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges


def _edge(
    src_col: str, dst_col: str, field_names: tuple[str, str] = ("high", "low")
) -> Column:
    return F.struct(
        F.col(src_col).alias(field_names[0]), F.col(dst_col).alias(field_names[1])
    )


def _neighbours(edges: DataFrame) -> DataFrame:
    field_names = ("node", "neighbour")
    return edges.select(
        F.inline(
            F.array(
                _edge("high", "low", field_names), _edge("low", "high", field_names)
            )
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_node = F.least(
        F.col("node"), F.min("neighbour").over(Window.partitionBy("node"))
    )
    edges_with_min = _neighbours(edges).withColumn("low", min_node)
    return edges_with_min.filter(F.col("neighbour") > F.col("node")).select(
        F.col("neighbour").alias("high"), "low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = edges.withColumn(
        "least", F.min("low").over(Window.partitionBy("high"))
    )
    new_edges = edges_with_min.select(
        F.inline(F.array(_edge("high", "least"), _edge("low", "least")))
    )
    return new_edges.filter(F.col("high") != F.col("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has no other neighbour."""
    edges_by_node = _neighbours(edges).groupBy("node")
    is_unconverged = (F.count("*") > 1) & (F.min("neighbour") < F.col("node"))
    return (
        edges_by_node.agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
