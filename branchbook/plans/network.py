"""Networks of locations linked by open stock transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.operators.graph import connected_components, with_component_size
from branchbook.plans.transfers import open_transfer_headers
from branchbook.sources.loader import open_source


def transfer_network_components(transfer_hdr: DataFrame) -> DataFrame:
    """Each location in an open transfer, with its network's smallest id and size.

    Every open transfer links its two locations, direction ignored; a
    transfer from a location to itself only makes the location present.
    """
    routes = open_transfer_headers(transfer_hdr).select(
        F.col("from_location_id").alias("src"), F.col("to_location_id").alias("dst")
    ).distinct()
    vertices = routes.select(F.col("src").alias("id")).unionByName(routes.select(F.col("dst").alias("id")))
    components = with_component_size(connected_components(vertices, routes))
    return components.select(
        F.col("id").alias("location_id"), F.col("component").alias("component_id"), "component_size"
    )


def run_transfer_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return transfer_network_components(open_source(spark, source_dir).transfer_hdr)
