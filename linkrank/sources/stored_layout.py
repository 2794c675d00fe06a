"""Link graphs stored the way rank updates read them.

`prepare_graph` deals the edges of a graph over partitions by their source
page, which moves every edge once. These functions keep that work: the edges
become a bucketed table, whose files are the partitions, so a ranking that
stops can go on in another session without moving an edge again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.rank import RankGraph
from linkrank.sources.sinks import write_table


def _layout(graph: RankGraph) -> list[str]:
    return [*graph.keys, "src", "bucket"] if graph.salted else [*graph.keys, "src"]


def write_rank_graph(graph: RankGraph, path: str) -> str:
    """Stores a prepared graph in the new folder `path`: bucketed edges, pages and settings."""
    by = _layout(graph)
    table = f"rank_edges_{uuid.uuid4().hex}"
    spark = graph.edges.sparkSession
    (graph.edges.write.mode("errorifexists").format("parquet").bucketBy(graph.partitions, *by).sortBy(*by)
     .option("path", f"{path}/edges").saveAsTable(table))
    # The files stay; sessions name them anew when they open the graph.
    spark.sql(f"DROP TABLE {table}")
    write_table(graph.pages, f"{path}/pages")
    settings = [(graph.keys, graph.partitions, graph.salted, graph.damping)]
    write_table(spark.createDataFrame(settings, "keys array<string>, partitions int, salted boolean, damping double"),
                f"{path}/settings")
    return path


def open_rank_graph(spark: SparkSession, path: str) -> RankGraph:
    """A graph that `write_rank_graph` stored, ready for updates; `release` it like a prepared one."""
    settings = spark.read.parquet(f"{path}/settings").first()
    graph = RankGraph(settings["keys"], spark.read.parquet(f"{path}/edges"), f"rank_edges_{uuid.uuid4().hex}",
                      spark.read.parquet(f"{path}/pages"), settings["partitions"], settings["salted"], settings["damping"])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in graph.edges.schema)
    by = ", ".join(f"`{c}`" for c in _layout(graph))
    table = f"{graph.view}_files"
    location = f"{path}/edges".replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) "
              f"INTO {graph.partitions} BUCKETS LOCATION '{location}'")
    graph.edges = spark.table(table)
    graph.edges.createTempView(graph.view)
    return graph


def ranks_so_far(graph: RankGraph, ranks: DataFrame, path: str) -> DataFrame:
    """Stores the ranks that a stage ended with (keys, title, rank) and returns them as read back."""
    write_table(ranks.select(*graph.keys, "title", "rank"), path)
    return ranks.sparkSession.read.parquet(path)
