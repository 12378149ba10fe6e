"""Exploratory statistics on activity, top movies and top genres, computed in one pass over the ratings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    inline,
    lit,
    posexplode,
    struct,
)

from matinee.frames import USER_MOVIE_KEYS, union_all
from matinee.operators import catalog
from matinee.operators.activity import (
    SIDES,
    activity_histograms,
    activity_summary,
    select_side,
)
from matinee.operators.ranking import top_rows
from matinee.sources.scratch import materialize

N_TOP_ENTRIES = 10
# Maps each summary statistic's label to its column in `activity_summary`.
STATISTICS = {
    "min": "min_ratings",
    "p25": "p25",
    "p50": "p50",
    "p75": "p75",
    "max": "max_ratings",
    "mean": "mean_ratings",
}


def _format_report(
    df: DataFrame,
    report_name: Column,
    pos: Column,
    count_col: str,
    metric_col: str,
    *extra_cols: Column
) -> DataFrame:
    report = df.select(
        report_name.alias("report_name"),
        pos.alias("pos"),
        count_col,
        metric_col,
        *extra_cols
    )
    return report.withColumnsRenamed({count_col: "n_counted", metric_col: "figure"})


@dataclass(frozen=True)
class Trends:
    """The `activity_distribution`, the top-rated movies and the most-rated genres."""

    distribution: DataFrame
    top_movies: DataFrame
    top_genres: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame, movies: DataFrame) -> "Trends":
        """Compute trends from the clean ratings and movies."""
        ids = ratings.select(
            posexplode(array(*USER_MOVIE_KEYS)).alias("side_no", "original_id"),
            "rating",
        )
        totals = ids.groupBy("side_no", "original_id").agg(
            count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
        )
        totals = materialize(
            totals.withColumn("side", lit(list(SIDES))[col("side_no")])
        )
        movie_totals = select_side(totals, "movie")
        genre_stats = catalog.aggregate_votes_by_genre(movie_totals, movies).select(
            "genre", "n_ratings", catalog.mean_rating()
        )
        return cls(
            materialize(
                totals.groupBy("side", "n_ratings").agg(count("*").alias("n_ids"))
            ),
            catalog.top_rated_movies(movie_totals, movies, N_TOP_ENTRIES),
            top_rows(genre_stats, [desc("n_ratings"), "genre"], N_TOP_ENTRIES),
        )

    def figures(self) -> DataFrame:
        """Union six reports into one schema: user and movie summaries and histograms, top movies and top genres.

        `figure` holds a statistic, a bin's lower bound or a mean rating. `n_counted` is the underlying id or rating count.
        """
        statistics = [
            struct(
                lit(label).alias("label"),
                col(column).cast("double").alias("value"),
                lit(pos).alias("pos"),
            )
            for pos, (label, column) in enumerate(STATISTICS.items(), 1)
        ]
        activity_stats = activity_summary(self.distribution).filter(col("n_ids") > 0)
        summaries = activity_stats.select("side", "n_ids", inline(array(statistics)))
        bins = activity_histograms(self.distribution)
        pos = col("pos")
        title, genre = (col(name).alias("label") for name in ("title", "genre"))
        reports = [
            _format_report(
                summaries,
                concat("side", lit("_summary")),
                pos,
                "n_ids",
                "value",
                col("label"),
            ),
            _format_report(
                bins,
                concat("side", lit("_histogram")),
                col("bin_no") + 1,
                "n_ids",
                "bin_start",
            ),
            _format_report(
                self.top_movies,
                lit("top_movies"),
                pos,
                "n_ratings",
                "mean_rating",
                title,
                col("movie_id"),
            ),
            _format_report(
                self.top_genres,
                lit("top_genres"),
                pos,
                "n_ratings",
                "mean_rating",
                genre,
            ),
        ]
        return union_all(reports).select(
            "report_name", "pos", "label", "movie_id", "n_counted", "figure"
        )
