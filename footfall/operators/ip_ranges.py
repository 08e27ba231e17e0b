"""Look up addresses in a table of IPv4 ranges that may be nested, overlapping or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.addresses import ipv4_to_long

# Number of addresses in a /32, /28, ... /4 network.
_FAN_OUT = 16
_NETWORK_SIZES = [_FAN_OUT**level for level in range(8)]
_MAX_IPV4_ADDRESS = 2**32 - 1


def find_narrowest_block(
    addresses: DataFrame, blocks: DataFrame, address_col: str = "client_ip"
) -> DataFrame:
    """Return the narrowest block containing each distinct address, breaking ties by lowest ``block_id``.

    Unmatched addresses are dropped. ``blocks`` has ``block_id`` and the inclusive bounds ``first_ip`` and
    ``last_ip``. As in a routing table, each range is split into aligned networks and each network keeps only its
    best block. An address then probes one join key per network size, so this is an equi-join without fan-out
    however much the ranges overlap.
    """
    size = F.explode(F.lit(_NETWORK_SIZES)).alias("size")
    probes = (
        addresses.select(address_col, ipv4_to_long(F.col(address_col)).alias("number"))
        .select(address_col, "number", size)
        .select(address_col, "size", F.expr("number div size").alias("network"))
    )
    return (
        probes.join(_best_block_per_network(blocks), ["size", "network"])
        .groupBy(address_col)
        .agg(F.min("block").alias("block"))
        .select(
            address_col, *(F.col("block")[name].alias(name) for name in blocks.columns)
        )
    )


def _best_block_per_network(blocks: DataFrame) -> DataFrame:
    width = (F.col("last_ip").cast("decimal(20,0)") - F.col("first_ip")).alias("width")
    block = F.struct(
        width, "block_id", *(name for name in blocks.columns if name != "block_id")
    )
    first_ip = F.greatest("first_ip", F.lit(0))
    last_ip = F.least("last_ip", F.lit(_MAX_IPV4_ADDRESS))
    size = F.col("size")
    low = F.col("low")
    high = F.col("high")
    # Networks further than this from both ends of the range are covered by the next larger network size.
    margin = _FAN_OUT - 1
    boundary_networks = F.array_union(
        F.sequence(low, F.least(high, low + margin)),
        F.sequence(F.greatest(low, high - margin), high),
    )
    return (
        blocks.withColumn("size", F.explode(F.lit(_NETWORK_SIZES)))
        .withColumns(
            {"low": F.ceil(first_ip / size), "high": F.floor((last_ip + 1) / size) - 1}
        )
        .filter(low <= high)
        .select(
            "size", F.explode(boundary_networks).alias("network"), block.alias("block")
        )
        .groupBy("size", "network")
        .agg(F.min("block").alias("block"))
    )
