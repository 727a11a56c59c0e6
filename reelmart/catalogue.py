"""Catalogue metadata: content types, feeds, schemas and business rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql.types import (
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Business rule defaults.
LOCALE = "fr-FR"
MIN_VOTES = 10
MIN_RATING = 7.0
MAX_TEXT_CHARS = 2000
RETENTION_DAYS = 90
RATING_SCALE = (0.0, 10.0)

# Title columns and their data types, in schema order.
TITLE_COLUMNS: Mapping[str, DataType] = {
    "id": LongType(),
    "title": StringType(),
    "original_title": StringType(),
    "overview": StringType(),
    "release_date": DateType(),
    "vote_average": FloatType(),
    "vote_count": IntegerType(),
    "popularity": FloatType(),
    "adult": IntegerType(),
    "original_language": StringType(),
}


@dataclass(frozen=True)
class Thresholds:
    """Thresholds applied when building silver and the ranking."""

    min_votes: int = MIN_VOTES
    min_rating: float = MIN_RATING
    max_chars: int = MAX_TEXT_CHARS


@dataclass(frozen=True)
class ContentType:
    """Naming configuration for films or series, which otherwise share the same processing."""

    name: str
    folder: str
    table: str
    view_key: str
    feed_names: Mapping[str, str] = field(default_factory=dict, compare=False)
    lacks: tuple[str, ...] = ()

    @property
    def fields(self) -> dict[str, str]:
        """Mapping from this content type's title columns to their field names in the feeds."""
        return {
            column: self.feed_names.get(column, column)
            for column in TITLE_COLUMNS
            if column not in self.lacks
        }

    @property
    def silver_schema(self) -> StructType:
        """The declared schema of this content type's silver table."""
        schema = StructType(
            [StructField(name, TITLE_COLUMNS[name]) for name in self.fields]
        )
        return schema.add("content_type", StringType()).add("ingested_at", DateType())


MOVIE = ContentType(
    name="movie", folder="movies", table="stg_movies", view_key="movie_id"
)
SERIES = ContentType(
    name="series",
    folder="series",
    table="stg_series",
    view_key="series_id",
    feed_names={
        "title": "name",
        "original_title": "original_name",
        "release_date": "first_air_date",
    },
    lacks=("adult",),
)
CONTENT_TYPES = (MOVIE, SERIES)


@dataclass(frozen=True)
class Feed:
    """A paginated API feed and its storage location in bronze."""

    feed_key: str
    content_type: str
    feed: str
    endpoint: str
    prefix: str

    def folder(self, snapshot_date: date) -> str:
        """Return this feed's bronze directory for ``snapshot_date``."""
        return f"{self.prefix}/{snapshot_date.isoformat()}"


POPULAR, TOP_RATED = "popular", "top_rated"

# The four API feeds, with their endpoints and bronze prefixes.
FEEDS = (
    Feed("movies_popular", "movie", "popular", "/movie/popular", "raw/movies/popular"),
    Feed(
        "movies_top_rated",
        "movie",
        "top_rated",
        "/movie/top_rated",
        "raw/movies/top_rated",
    ),
    Feed("series_popular", "series", "popular", "/tv/popular", "raw/series/popular"),
    Feed(
        "series_top_rated",
        "series",
        "top_rated",
        "/tv/top_rated",
        "raw/series/top_rated",
    ),
)
