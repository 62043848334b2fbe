"""Which artist and track names denote the same song."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.graph import connected_components
from playlog.sources.tables import checkpoint_root


def song_identities(p: DataFrame) -> DataFrame:
    """``(artist_name, track_name, plays, main_artist_name, main_track_name)`` for every pair of names in ``p``.

    Names that share a ``track_uri``, directly or through other names, are one
    song; its main name is the most played one, of equally played ones the
    first in code point order. NULL and empty identifiers link nothing.

    Most identifiers have one name, so only the few names that share one
    enter the graph.
    """
    checkpoint_root(p.sparkSession)
    name = F.struct("artist_name", "track_name")
    counted = p.groupBy("artist_name", "track_name", "track_uri").agg(F.count(F.lit(1)).alias("plays")).checkpoint()
    songs = counted.groupBy(name.alias("name")).agg(F.sum("plays").alias("plays"))

    named = counted.where("track_uri <> ''").select("track_uri", name.alias("name"))
    first = named.groupBy("track_uri").agg(F.min("name").alias("first"), F.max("name").alias("last")).where("first <> last")
    links = named.join(first, "track_uri").where("name <> first").select(F.col("name").alias("src"), F.col("first").alias("dst"))

    groups = connected_components(links).withColumnRenamed("node", "name")
    rank = F.struct((-F.col("plays")).alias("order"), F.col("name"))
    main = songs.join(groups, "name").groupBy("component").agg(F.min(rank)["name"].alias("main"))
    mains = groups.join(main, "component").select("name", "main")
    chosen = songs.join(mains, "name", "left").withColumn("main", F.coalesce("main", "name"))
    return chosen.select(
        "name.artist_name", "name.track_name", "plays",
        F.col("main.artist_name").alias("main_artist_name"), F.col("main.track_name").alias("main_track_name"),
    )
