"""Top songs per listener, listener community detection and song co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import all_not_null
from tidemill.graph import bipartite
from tidemill.graph.communities import propagate_labels
from tidemill.graph.structure import VERTEX, symmetrize_edges
from tidemill.operators.ranking import descending_sort_key, top_n_per_key
from tidemill.plans.lineage import materialize
from tidemill.sources.formats import delimited_format
from tidemill.sources.lines import read_lines
from tidemill.sources.tables import read_table

# A line of the mismatch log starts with "ERROR: <SONG TRACK>".
_MISMATCH_PATTERN = r"\AERROR: <([^ <>]+) [^ <>]+>"
_TAB_DELIMITED = delimited_format("\t")


def _read_plays(
    spark: SparkSession, data_dir: str, plays: str | None = None
) -> DataFrame:
    return read_table(spark, data_dir, "song_plays", plays).where(
        all_not_null("listener", "song", "play_count")
    )


def _read_valid_plays(
    spark: SparkSession, data_dir: str, plays: str | None, mismatches: str | None
) -> DataFrame:
    """Read plays, excluding rows with null required fields and songs listed in the mismatch log."""
    mismatch_log = read_lines(spark, data_dir, "music/mismatches", mismatches)
    mismatched_songs = (
        mismatch_log.select(
            F.regexp_extract("line_text", _MISMATCH_PATTERN, 1).alias("song")
        )
        .where(F.col("song") != "")
        .distinct()
    )
    return _read_plays(spark, data_dir, plays).join(
        materialize(mismatched_songs), "song", "anti"
    )


def _sum_play_counts(plays: DataFrame) -> DataFrame:
    return plays.groupBy("listener", "song").agg(F.sum("play_count").alias("plays"))


def music_top_songs(
    spark: SparkSession,
    data_dir: str,
    *,
    plays: str | None = None,
    mismatches: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write each listener's most played song as tab-delimited text, excluding mismatched songs."""
    play_totals = _sum_play_counts(
        _read_valid_plays(spark, data_dir, plays, mismatches)
    ).where(F.col("plays") > 0)
    top_songs = top_n_per_key(
        play_totals,
        ["listener"],
        [descending_sort_key(play_totals, "plays"), F.col("song")],
        1,
        "rank",
    )
    return _TAB_DELIMITED.store(top_songs.drop("rank"), output)


def music_communities(
    spark: SparkSession,
    data_dir: str,
    *,
    plays: str | None = None,
    mismatches: str | None = None,
    plays_above: int = 0,
    iterations: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Detect communities of listeners who share songs using label propagation, and write them as tab-delimited text.

    Each song's listeners are chained in name order, so a popular song adds one edge per listener, not one per pair.
    """
    filtered_plays = _read_valid_plays(spark, data_dir, plays, mismatches).where(
        F.col("play_count") > plays_above
    )
    song_listeners = materialize(filtered_plays.select("song", "listener").distinct())
    edges = symmetrize_edges(
        bipartite.chain_neighbours(song_listeners, "song", "listener").distinct()
    )
    labels = propagate_labels(
        edges,
        iterations,
        song_listeners.select(F.col("listener").alias(VERTEX)),
        own_vote=True,
    )
    return _TAB_DELIMITED.store(labels.toDF("listener", "community"), output)


def song_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return song pairs with shared listeners: their count, the first by name, and their total plays of each song."""
    song_pairs = bipartite.project(
        _sum_play_counts(_read_plays(spark, data_dir)), via="listener", onto="song"
    )
    return song_pairs.groupBy(
        F.col("a.song").alias("song_a"), F.col("b.song").alias("song_b")
    ).agg(
        F.count("*").alias("shared_listeners"),
        F.min("listener").alias("first_listener"),
        F.sum("a.plays").alias("plays_a"),
        F.sum("b.plays").alias("plays_b"),
    )
