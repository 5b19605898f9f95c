"""Networks of hosts that share listing texts.

Hosts and texts form a graph in which a text is a node of its own, so a text
shared by many hosts costs one row per host and not one per pair of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.sources.sinks import stored


def _smallest_reached(shared: DataFrame) -> DataFrame:
    """``(host_id, network_id)``: the smallest host that each host of ``(host_id, text)`` reaches.

    Each round takes the smallest label along every text, and then the label of
    that host itself, which doubles the distance that labels have come.  Every round
    is stored, so a lost executor costs one round at most.
    """
    labels = shared.select("host_id", F.col("host_id").alias("network_id")).distinct()
    before = None
    while True:
        per_text = shared.join(labels, "host_id").groupBy("text").agg(F.min("network_id").alias("network_id"))
        near = stored(
            shared.join(per_text, "text").groupBy("host_id").agg(F.min("network_id").alias("network_id")),
            "host_networks",
        )
        theirs = near.select(F.col("host_id").alias("network_id"), F.col("network_id").alias("further"))
        labels = stored(
            near.join(theirs, "network_id").select("host_id", F.col("further").alias("network_id")), "host_networks"
        )
        # Labels only ever fall, so an equal sum means that none has changed.
        total = labels.agg(F.sum(F.col("network_id").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        before = total


def host_networks(listings: DataFrame) -> DataFrame:
    """``(host_id, network_id, n_hosts, n_listings)`` of every host.

    Hosts with a listing of the same description, byte for byte, are linked, and a
    network is all that links reach; ``network_id`` is its smallest host.  Texts
    that are NULL or hold no letter or digit link nobody.
    """
    text = F.sha2("description", 256).alias("text")
    texts = listings.filter(F.col("description").rlike(r"[\p{L}\p{Nd}]")).select("host_id", text).distinct()
    several = texts.groupBy("text").agg(F.count("*").alias("n")).filter("n > 1").select("text")
    shared = stored(texts.join(several, "text", "left_semi"), "host_networks")
    hosts = listings.groupBy("host_id").agg(F.count("*").alias("n_listings"))
    named = hosts.join(_smallest_reached(shared), "host_id", "left").withColumn(
        "network_id", F.coalesce("network_id", "host_id")
    )
    sizes = named.groupBy("network_id").agg(
        F.count("*").alias("n_hosts"), F.sum("n_listings").alias("n_listings")
    )
    return named.select("host_id", "network_id").join(sizes, "network_id").select(
        "host_id", "network_id", "n_hosts", "n_listings"
    )
