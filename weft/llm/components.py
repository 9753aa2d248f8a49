"""Connected components of an undirected graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from weft.session import fresh_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, which cuts its lineage."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge.

    ``edges`` has long columns a and b. Returns node and component, the smallest
    node that can be reached; self-loops and repeated edges change nothing, and
    rows with a null end are no edges. No edges give an empty result.

    In each step every node moves to the neighbour that comes first in an order
    drawn anew for the step, and edges are rewritten to the places moved to, so a
    constant share of the nodes disappears whatever the graph's shape. Neighbours
    are reduced by a pre-aggregated minimum, so a node with very many edges costs
    no more than its share. Nothing but one row count per step reaches the driver.
    """
    edges = stored(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b"), "edges")
    places = stored(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                    .withColumn("place", F.col("node")), "places")
    step = 0
    while not edges.isEmpty():
        step += 1
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(step)).alias("h"), F.col(c).alias("id"))
        moves = stored(both.groupBy("node").agg(F.min(order("other")).alias("first"))
                       .select("node", F.least("first", order("node"))["id"].alias("to"))
                       .where("node <> to"), "moves")
        goes = lambda df, c: (df.join(moves.toDF(c, "to"), c, "left")
                              .withColumn(c, F.coalesce("to", c)).drop("to"))
        places = stored(goes(places, "place").select("node", "place"), "places")
        edges = stored(goes(goes(edges, "a"), "b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .where("a <> b").distinct(), "edges")
    smallest = places.groupBy("place").agg(F.min("node").alias("component"))
    return places.join(smallest, "place").select("node", "component")
