"""Genre prediction for imputing missing track genres and validating existing labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode_outer,
    isnotnull,
    lit,
    map_from_entries,
    map_keys,
    min_by,
    nullif,
    nullifzero,
    struct,
    trim,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tracktill.operators.joins import join_summary
from tracktill.scratch import materialize
from tracktill.sources.store import Source, Store

# Ordered from least to most predictive of a track's genre.
FEATURE_COLUMNS = ("composer", "artist_id", "album_id")

# Pseudo-count, in tracks, given to the estimate from all weaker features when applying the next.
PRIOR_WEIGHT = 1.5


def _genre_counts(labelled_tracks: DataFrame, *group_columns: str) -> DataFrame:
    """Return each group's ``total`` track count and a ``tracks`` map of counts by genre."""
    counts = labelled_tracks.groupBy(*group_columns, "known_genre_id").count()
    counts_by_genre = map_from_entries(collect_list(struct("known_genre_id", "count")))
    summary = struct(counts_by_genre.alias("tracks"), F.sum("count").alias("total"))
    return counts.groupBy(*group_columns).agg(summary)


def _candidate_genre_count(level: str) -> Column:
    """Count tracks with the ``candidate`` genre at this level, excluding the current track."""
    self_count = col("candidate").eqNullSafe(col("known_genre_id")).cast("int")
    return zeroifnull(try_element_at(f"by_{level}.tracks", "candidate") - self_count)


def _labelled_track_count(level: str) -> Column:
    """Count labelled tracks at this level, excluding the current track."""
    return zeroifnull(
        col(f"by_{level}.total") - isnotnull("known_genre_id").cast("int")
    )


def track_genre_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each track's genre from other tracks with the same album, artist or composer.

    The catalogue's genre distribution is the prior, and each feature updates it with its genre
    counts. Counts are leave-one-out, so a confident prediction that differs from
    ``known_genre_id`` flags a suspect label, and agreement measures accuracy without label leakage.
    """
    store = Store.open(spark, source)
    genres = store.genres().withColumn("known_genre_id", col("genre_id"))
    tracks = materialize(
        store.tracks("album_id", "genre_id", "composer")
        .join(store.albums("artist_id"), "album_id", "left")
        .join(genres, "genre_id", "left")
        .withColumn("composer", nullif(trim("composer"), lit("")))
    )
    labelled_tracks = tracks.filter(isnotnull("known_genre_id"))
    tracks_with_counts = tracks
    for feature in FEATURE_COLUMNS:
        counts = _genre_counts(labelled_tracks, feature).toDF(feature, f"by_{feature}")
        tracks_with_counts = join_summary(tracks_with_counts, counts, feature, "left")

    # Among genres absent from a track's feature groups, only the most frequent overall can rank
    # first, or the second most frequent once the track's own label is excluded.
    top_genres = (
        labelled_tracks.groupBy("genre_id")
        .count()
        .orderBy(desc("count"), "genre_id")
        .limit(2)
    )
    feature_genres = [
        coalesce(map_keys(f"by_{feature}.tracks"), array())
        for feature in FEATURE_COLUMNS
    ]
    candidates = tracks_with_counts.withColumns(
        {
            "by_catalogue": _genre_counts(labelled_tracks).scalar(),
            "commonest": top_genres.agg(collect_list("genre_id")).scalar(),
        }
    ).withColumn(
        "candidate", explode_outer(array_distinct(concat("commonest", *feature_genres)))
    )

    probability = try_divide(
        nullifzero(_candidate_genre_count("catalogue")),
        _labelled_track_count("catalogue"),
    )
    for feature in FEATURE_COLUMNS:
        probability = (_candidate_genre_count(feature) + PRIOR_WEIGHT * probability) / (
            _labelled_track_count(feature) + PRIOR_WEIGHT
        )
    sort_key = when(isnotnull("chance"), struct(-col("chance"), "candidate"))
    return (
        candidates.withColumn("chance", probability)
        .groupBy("track_id", "known_genre_id")
        .agg(
            min_by("candidate", sort_key).alias("predicted_genre_id"),
            F.max("chance").alias("confidence"),
        )
    )
