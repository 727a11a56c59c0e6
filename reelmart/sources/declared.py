"""Single source of truth for silver table descriptions and data quality rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from reelmart.catalogue import MOVIE, RATING_SCALE, SERIES

NOT_NULL, UNIQUE = "not_null", "unique"


class ColumnSpec(NamedTuple):
    """A column's description and the data quality rule types that apply to it."""

    description: str
    rules: tuple[str, ...] = ()


class TableSpec(NamedTuple):
    """A table's description and specs for the columns that need documentation."""

    description: str
    columns: Mapping[str, ColumnSpec]


@dataclass(frozen=True, eq=False)
class NamespaceSpec:
    """A namespace's description and its table specs, keyed by table name."""

    description: str = ""
    tables: Mapping[str, TableSpec] = field(default_factory=dict)

    def columns(self, table: str) -> Mapping[str, ColumnSpec]:
        """Return a table's column specs, or an empty mapping if the table is not declared."""
        return self.tables[table].columns if table in self.tables else {}


def _silver_table_spec(entity: str, release_event: str) -> TableSpec:
    min_rating, max_rating = RATING_SCALE
    columns = {
        "id": ColumnSpec(f"The service's number for the {entity}.", (NOT_NULL, UNIQUE)),
        "title": ColumnSpec(
            f"The name of the {entity} in the feeds' locale.", (NOT_NULL,)
        ),
        "original_title": ColumnSpec("The name in its own language and script."),
        "overview": ColumnSpec("The synopsis, which may be empty."),
        "release_date": ColumnSpec(
            f"The day of the {release_event}; null if unreadable."
        ),
        "vote_average": ColumnSpec(
            f"The viewers' mean rating, {min_rating:g} to {max_rating:g}."
        ),
        "vote_count": ColumnSpec("The number of votes behind the rating."),
        "popularity": ColumnSpec(
            "The service's score of attention on the day of the load."
        ),
        "original_language": ColumnSpec("The code of the original language, as sent."),
        "ingested_at": ColumnSpec("The UTC run date of the load that wrote the row."),
    }
    return TableSpec(f"One cleaned row per {entity} that the feeds list.", columns)


SILVER = NamespaceSpec(
    "The clean tables of films and series, from which all models are built.",
    {
        MOVIE.table: _silver_table_spec("film", "release"),
        SERIES.table: _silver_table_spec("series", "first broadcast"),
    },
)
