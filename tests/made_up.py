"""Builders for small test captures. All titles and malformed pages are synthetic."""

from __future__ import annotations

import json
import random
from dataclasses import asdict
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelmart.catalogue import CONTENT_TYPES, FEEDS, MOVIE, SERIES, ContentType
from reelmart.sources.capture import RUN_DATE, record_schema

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
SCHEMAS = {
    "feeds": pa.schema(dict.fromkeys(asdict(FEEDS[0]), pa.string())),
    "genres": pa.schema({"genre_id": pa.int64(), "name": pa.string()}),
    "feed_responses": pa.schema(
        {
            "response_id": pa.int64(),
            "endpoint": pa.string(),
            "locale": pa.string(),
            "run_date": pa.date32(),
            "page": pa.int32(),
            "fetched_at": _UTC_TIMESTAMP,
            "http_status": pa.int32(),
            "body": pa.string(),
        }
    ),
    "bronze_pages": pa.schema(
        {"object_key": pa.string(), "written_at": _UTC_TIMESTAMP, "body": pa.string()}
    ),
    "movie_records": to_arrow_schema(record_schema(MOVIE)),
    "series_records": to_arrow_schema(record_schema(SERIES)),
    "warehouse_movies": to_arrow_schema(MOVIE.silver_schema),
    "warehouse_series": to_arrow_schema(SERIES.silver_schema),
}


def at(day: date, minutes: float = 0) -> datetime:
    return datetime.combine(day, time(), timezone.utc) + timedelta(minutes=minutes)


def write_capture(folder: Path, **tables: list[dict]) -> str:
    """Write a capture with the given rows, filling missing fields with null.

    Omitted tables are empty, except ``feeds``, which defaults to ``FEEDS``.
    """
    tables.setdefault("feeds", [asdict(feed) for feed in FEEDS])
    for name in SCHEMAS:
        append_rows(folder, name, tables.get(name, []))
    return str(folder)


def append_rows(folder: Path, table: str, rows: list[dict]) -> None:
    """Append rows to a capture table as a new Parquet part file."""
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), table_dir / file_name)


def title(id: int | None, **overrides: object) -> dict:
    """Build a title with defaults that pass every filter, then apply ``overrides``."""
    defaults = {
        "title": f"Titre {id}",
        "vote_average": 8.0,
        "vote_count": 50,
        "popularity": 1.0,
    }
    return {"id": id, **defaults, "original_language": "fr", **overrides}


def to_source_fields(values: dict, content: ContentType) -> dict:
    """Rename title columns to the content type's source field names, dropping unsupported ones."""
    supported = {
        name: value for name, value in values.items() if name not in content.lacks
    }
    return {
        content.feed_names.get(name, name): value for name, value in supported.items()
    }


def record(
    record_id: int, id: int | None, day: date = RUN_DATE, **overrides: object
) -> dict:
    metadata = {
        "feed": "popular",
        "ingest_date": day,
        "page": 1,
        "pos": 0,
        "landed_at": at(day),
    }
    return {"record_id": record_id, **metadata, **title(id, **overrides)}


def page(*results: object) -> str:
    return json.dumps(
        {"page": 1, "results": list(results)}, ensure_ascii=False, indent=2
    )


def make_response(
    response_id: int, endpoint: str, body: str | None, **overrides: object
) -> dict:
    request = {"endpoint": endpoint, "locale": "fr-FR", "run_date": RUN_DATE, "page": 1}
    response = {
        "fetched_at": at(RUN_DATE, response_id),
        "http_status": 200,
        "body": body,
    }
    return {"response_id": response_id, **request, **response, **overrides}


def make_single_page_responses(day: date = RUN_DATE, first_id: int = 1) -> list[dict]:
    """Build a response log with one page per feed, each containing one distinct title."""
    content_by_name = {content.name: content for content in CONTENT_TYPES}
    responses = []
    for response_id, feed in enumerate(FEEDS, start=first_id):
        body = page(
            to_source_fields(title(response_id), content_by_name[feed.content_type])
        )
        responses.append(make_response(response_id, feed.endpoint, body, run_date=day))
    return responses


_LONG_TEXT = "é🎬" * 1100
_EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "\t",
    "Aube",
    " aube ",
    "ÉTÉ",
    "été",
    "été",
    'a"\\\n',
    _LONG_TEXT,
]
_COLUMN_VALUE_CHOICES = {
    "id": [None, 0, -7, 2**63 - 1, 2**53 + 1, 2**53, 1, 1, 1, 1, *range(2, 14)],
    "title": [*_EDGE_CASE_TEXTS, _LONG_TEXT + "bis", *["Brume"] * 8],
    "original_title": _EDGE_CASE_TEXTS,
    "overview": [
        None,
        "",
        _LONG_TEXT * 2,
        "Une lettre jamais postée",
        "Une lettre brûlée",
        "Un phare",
    ],
    "release_date": [
        *[
            None,
            "",
            "2024-02-30",
            "2024-2-3",
            " 2020-01-31",
            "2020-01-31\n",
            "0000-01-01",
        ],
        *["2024-02-29", "1500-03-01", *["2026-04-22", "2026-04-17"] * 4],
    ],
    "vote_average": [None, -1.0, 0.0, 6.9, 6.9999999, 7.0, 7.0, 8.5, 8.5, 10.0, 78.0],
    "vote_count": [None, -1, 9, 10, 10, 11, 50, 50, 500, 2**31 - 1],
    "popularity": [None, -1.0, 0.0, 1.0, 1.0, 2.0, 2.5, 900.25],
    "adult": [None, True, False, False],
    "original_language": [
        None,
        "",
        "en",
        "en",
        "en",
        "en ",
        "EN",
        "en\n",
        "fr",
        "indéterminée",
    ],
}
_EDGE_CASE_JSON_VALUES = {
    "id": ["2", "3.9", 4.0, "x123", 1e30, True, [1], " 5 ", "1e1"],
    "vote_average": ["7.5", "n/a", 8, "NaN", 1e60, "1d", {"value": 8}],
    "vote_count": ["12", 12.0, 9.99, 2**31, -(2**31), "", False],
    "popularity": ["n/a", "Infinity", "-2.5"],
    "adult": [0, 1, 2, "oui"],
    "genre_ids": [[1], [1, 2, 2], [2, "3", None, "x"], [], None, 7],
    "artwork": [{"poster": None}],
    "ID": [99],
    "a.b": [[]],
}
_EDGE_CASE_BODIES = [
    *["", " ", "null", "[]", "{}", "<html>pause</html>", '{"ok": false}'],
    *[
        '{"results": null}',
        '{"results": []}',
        '{"results": "[{}]"}',
        '{"results": {"id": 1}}',
    ],
    *[
        page(title(1))[:-9],
        page(title(1)) + " x",
        page(title(1)) * 2,
        f"[{page(title(1))}]",
    ],
    page(title(1)).replace('"', "'"),
    *[
        '{"total_pages": 40, "total_results": 790}',
        '{"total_pages": "0", "total_results": 8e2}',
    ],
]
_EDGE_CASE_OBJECT_KEYS = [
    "loose.json",
    "raw",
    "raw/notes.txt",
    "Raw/movies/popular/2026-05-06/page_1.json",
    "backup/raw/movies/popular/2026-05-06/page_1.json",
    "raw/movies/upcoming/2026-05-06/page_1.json",
    "raw/movies/popular/2026-02-30/page_1.json",
    "raw/movies/popular/2026-05-06/page_01.json",
    "raw/movies/popular/2026-05-06/page_1234567890.json",
    "raw/movies/popular/2026-05-06/page_1.json.tmp",
    "raw/movies/popular/2026-05-06/page_1.json\n",
    "raw/movies/popular/2026-05-06/old/page_1.json",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables from a few edge-case values per column to force ties and duplicates."""
    rng = random.Random(seed)
    tables = {
        "feed_responses": _generate_responses(rng),
        "bronze_pages": _generate_objects(rng),
    }
    for content in CONTENT_TYPES:
        tables[f"{content.name}_records"] = _records(rng, content)
        tables[f"warehouse_{content.folder}"] = _generate_silver_rows(rng, content)
    return tables


def generate_skewed_tables(n_rows: int = 30_000) -> dict[str, list[dict]]:
    """Generate the edge-case tables with heavy skew on title ID, page, record ID and title text."""
    tables = generate_edge_case_tables()
    hot_key_rows = (
        record(1000 + n, 1, pos=n % 20, vote_count=n % 40) for n in range(n_rows)
    )
    null_id_rows = (record(-n, None, page=3) for n in range(1, n_rows))
    tables["movie_records"] += [
        *hot_key_rows,
        *null_id_rows,
        *[record(999, 2, page=7)] * n_rows,
    ]
    same_title_rows = (
        title(1000 + n, title="Brume", release_date=date(2000, 1, 1))
        for n in range(n_rows)
    )
    tables["warehouse_movies"] += [*same_title_rows, *[title(1)] * n_rows]
    return tables


def _sample_column_values(rng: random.Random) -> dict:
    return {
        name: rng.choice(choices) for name, choices in _COLUMN_VALUE_CHOICES.items()
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_response_body(rng: random.Random, content_type: str) -> str:
    def generate_element() -> object:
        if rng.random() < 0.06:
            return rng.choice([None, 3, "texte", "", [1], {}])
        overrides = {
            name: rng.choice(values)
            for name, values in _EDGE_CASE_JSON_VALUES.items()
            if rng.random() < 0.2
        }
        fields = {
            name: value
            for name, value in _sample_column_values(rng).items()
            if rng.random() < 0.95
        }
        return to_source_fields(
            fields | overrides, MOVIE if content_type == MOVIE.name else SERIES
        )

    if rng.random() < 0.3:
        return rng.choice(_EDGE_CASE_BODIES)
    return page(*(generate_element() for _ in range(rng.randint(1, 9))))


def _generate_responses(rng: random.Random) -> list[dict]:
    rows = make_single_page_responses()
    for response_id in range(10, 220):
        feed = rng.choice(FEEDS)
        day = RUN_DATE - timedelta(days=rng.choice([0, 0, 0, 1]))
        rows.append(
            make_response(
                response_id,
                rng.choice([feed.endpoint] * 9 + [feed.endpoint + "/"]),
                rng.choice(
                    [_generate_response_body(rng, feed.content_type)] * 9 + [None]
                ),
                locale=rng.choice(["fr-FR"] * 9 + ["fr-fr"]),
                run_date=day,
                page=rng.choice([1, 2, 3, 4, 5, 9, 10, 11, 100]),
                fetched_at=at(
                    day, 5 * rng.randrange(50) + rng.choice([0, 0, 0.001, 2.5])
                ),
                http_status=rng.choice([200] * 5 + [429, None]),
            )
        )
    return _add_duplicates(rng, rows)


def _generate_objects(rng: random.Random) -> list[dict]:
    rows = [
        {
            "object_key": key,
            "written_at": at(date(2026, 1, 1)),
            "body": page(title(777)),
        }
        for key in _EDGE_CASE_OBJECT_KEYS
    ]
    for feed in FEEDS:
        for age in (0, *rng.sample([1, 3, 89, 90, 91], 3)):
            day = RUN_DATE - timedelta(days=age)
            page_sets = (
                [[1], [1, 2, 3], [2, 3], [1, 2, 5]]
                if age
                else [[*range(1, 12), 999_999_999]]
            )
            rows += [
                {
                    "object_key": f"{feed.folder(day)}/page_{page_number}.json",
                    "written_at": at(day, rng.choice([0, 600, 1439.99, 1440])),
                    "body": (
                        ""
                        if page_number == 7
                        else _generate_response_body(rng, feed.content_type)
                    ),
                }
                for page_number in rng.choice(page_sets)
            ]
    return rows


def _records(rng: random.Random, content: ContentType) -> list[dict]:
    rows, latest_by_id = [], {}
    for record_id in range(1, 600):
        feed = rng.choice(["popular", "top_rated"])
        ages = [
            0,
            0,
            1,
            2,
            3,
            5,
            6,
            7,
            8,
            9,
            10,
            17,
            18,
            *([4] if feed == "popular" else []),
        ]
        day = RUN_DATE - timedelta(days=rng.choice(ages))
        values = _sample_column_values(rng)
        if rng.random() < 0.6:
            values = latest_by_id.get(values["id"], values)
        latest_by_id[values["id"]] = values
        metadata = {
            "feed": feed,
            "page": rng.choice([1, 2, 10]),
            "pos": rng.randrange(4),
            "landed_at": at(day, rng.choice([-10, 0, 14.99, 15, 60, 1439, 1440, 4000])),
        }
        rows.append(
            to_source_fields(record(record_id, day=day, **values, **metadata), content)
        )
    return _add_duplicates(rng, rows)


def _generate_silver_rows(rng: random.Random, content: ContentType) -> list[dict]:
    dates = [
        None,
        date(1500, 3, 1),
        date(1999, 12, 31),
        date(2000, 1, 1),
        date(2099, 12, 31),
    ]
    rows = []
    for row_index in range(250):
        values = _sample_column_values(rng)
        overrides = {
            "id": values["id"] if row_index < 25 else rng.randrange(20, 700),
            "release_date": rng.choice(
                [*dates, *[date(1980 + rng.randrange(40), 1, 1)] * 20]
            ),
            "adult": rng.choice([None, 0, 0, 1, 2]),
            "content_type": rng.choice([None, "movie", "series", "Movie"]),
            "ingested_at": rng.choice(
                [None, date(2026, 4, 8), RUN_DATE, date(2026, 6, 1)]
            ),
        }
        rows.append(
            {k: v for k, v in (values | overrides).items() if k not in content.lacks}
        )
    return _add_duplicates(rng, rows)
