"""Route network reports derived from stored flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    posexplode,
    sort_array,
    when,
)

from tarmac.operators.flights import with_airports, with_child_count
from tarmac.operators.graph import compute_hop_counts
from tarmac.operators.joins import broadcast_if_small, flag_matches
from tarmac.sources.store import read_table, read_tables
from tarmac.tables import AIRPORTS, FLIGHTS, PASSENGERS


def route_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights, airport pairs and airports in each run's network."""
    flights, airports = read_tables(spark, data_dir, FLIGHTS, AIRPORTS)
    pairs = flights.groupBy("source_run_id", "origin", "dest").count()
    endpoints = pairs.select(
        "*", posexplode(array("origin", "dest")).alias("side", "code")
    )
    # Count flights at the origin only, so one aggregation covers both endpoints.
    outbound_count = when(col("side") == 0, col("count"))
    per_airport = endpoints.groupBy("source_run_id", "code").agg(
        F.sum(outbound_count).alias("routes"), count(outbound_count).alias("pairs")
    )
    return (
        flag_matches(per_airport, broadcast_if_small(airports), ["code"], "is_known")
        .groupBy("source_run_id")
        .agg(
            F.sum("routes").alias("route_count"),
            F.sum("pairs").alias("pair_count"),
            count("*").alias("airport_count"),
            count_if(~col("is_known")).alias("unknown_airports"),
            sort_array(collect_list("code")).alias("airport_codes"),
        )
    )


def route_map_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin-destination pair with its traffic counts, cities and coordinates."""
    flights, passengers, airports = read_tables(
        spark, data_dir, FLIGHTS, PASSENGERS, AIRPORTS
    )
    pairs = (
        with_child_count(flights, passengers, "passenger_count")
        .groupBy("origin", "dest")
        .agg(
            count("*").alias("flight_count"),
            count_if(col("status") == "departed").alias("departed_count"),
            F.sum("passenger_count").alias("passenger_count"),
        )
    )
    return with_airports(pairs, airports, ["city", "lon", "lat"])


def route_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs from each airport to every other reachable airport."""
    edges = (
        read_table(spark, data_dir, FLIGHTS)
        .select("origin", "dest")
        .toDF("source", "target")
    )
    return compute_hop_counts(edges).toDF("from_code", "to_code", "min_legs")
