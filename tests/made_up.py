"""Builders for small test tables. All names, ids, messages and malformed files are synthetic."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tracklake.schemas import (
    AUDIO_FEATURES_SCHEMA,
    CATALOG_SCHEMA,
    FEATURE_COLUMNS,
    LIBRARY_HEADER,
    TABLE_SCHEMAS,
)

NAN = float("nan")
EDGE_CASE_TITLES = [
    'say "hi", twice',
    "back\\slash\\",
    " outer spaces ",
    "tab\tinside",
    "null",
    "007",
    "#1",
    '"',
    "Ωδή ワン 🎵",
    "long " * 400,
]


def at(day: float) -> datetime:
    """Return the UTC timestamp ``day`` days after the start of 2026."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days=day)


def write_tables(folder: Path | str, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table under ``folder``. Create the rest empty if missing."""
    for name, schema in TABLE_SCHEMAS.items():
        table_path = Path(folder, f"{name}.parquet")
        if name in tables or not table_path.exists():
            table_path.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, table_path / f"{uuid4().hex}.parquet")
    return str(folder)


def track(like: str, /, **values) -> dict:
    """Build a full catalog row with ``like`` as its id and random seed, overridden by ``values``."""
    rng = random.Random(like)
    row = {name: round(rng.random(), 3) for name in FEATURE_COLUMNS}
    year = rng.choice([1921, 1950, 1999, 2020])
    row |= {
        "id": like,
        "name": f"Song {like}",
        "artists": repr(
            rng.sample(["Ada", "Bo", "Cy", "Di", "Ed"], rng.choice([1, 1, 2]))
        ),
        "duration_ms": rng.randrange(120_000, 300_000),
        "loudness": round(-30 * rng.random(), 2),
        "tempo": round(60 + 120 * rng.random(), 2),
        "popularity": rng.randrange(101),
        "year": year,
        "release_date": str(year),
        "explicit": 0,
        "key": 1,
        "mode": 1,
    }
    return {name: values.get(name, row[name]) for name in CATALOG_SCHEMA.names}


def make_snapshot(
    listener_id: int, day: float, *lines: str | tuple, late: float = 0
) -> list[dict]:
    """Build saved-track rows. Each line is a track id or a (title, artist, album, id) tuple."""
    metadata = {
        "listener_id": listener_id,
        "exported_at": at(day),
        "arrived_at": at(day + late),
    }
    columns = ("title", "artist", "album", "spotify_id")
    return [
        {**metadata, "line_no": line_no, **dict(zip(columns, _fields(line)))}
        for line_no, line in enumerate(lines, 1)
    ]


def _fields(line: str | tuple) -> tuple:
    return line if isinstance(line, tuple) else (f"Song {line}", "Ada", "Album", line)


def make_csv_text(header: str, rows, ending: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending).writerows(rows)
    return header + ending + buffer.getvalue()


def make_library_file(
    path: str, listener_id: int, day: float, *lines, content: str | None = None
) -> dict:
    text = (
        make_csv_text(LIBRARY_HEADER, map(_fields, lines), "\r\n")
        if content is None
        else content
    )
    return {
        "path": path,
        "listener_id": listener_id,
        "arrived_at": at(day),
        "content": text,
    }


def make_catalog_file(
    path: str, day: float, *rows: dict | list, ending: str = "\n"
) -> dict:
    values = [row.values() if isinstance(row, dict) else row for row in rows]
    content = make_csv_text(",".join(CATALOG_SCHEMA.names), values, ending)
    return {"path": path, "arrived_at": at(day), "content": content}


def page(*items: str | dict | None, last: bool = True) -> str:
    """Build a library page's JSON body. Track ids are expanded; other items are used as is."""

    def make_item(track_id: str) -> dict:
        artists = [{"name": "Ada"}, {"name": "Bo"}]
        details = {
            "name": f"Song {track_id}",
            "artists": artists,
            "album": {"name": "Album"},
        }
        return {
            "added_at": "2026-01-01T00:00:00Z",
            "track": {"id": track_id, **details},
        }

    page_items = [
        make_item(entry) if isinstance(entry, str) else entry for entry in items
    ]
    return json.dumps({"items": page_items, "next": None if last else "more"}, indent=1)


def make_page_calls(
    *rows: tuple[int, float, int, str | None], first_id: int = 0
) -> list[dict]:
    """Build API call records from (listener id, day, page number, body) tuples."""
    return [
        {
            "call_id": call_id,
            "listener_id": listener_id,
            "fetched_at": at(day),
            "page_no": page_no,
            "body": body,
        }
        for call_id, (listener_id, day, page_no, body) in enumerate(rows, first_id)
    ]


def make_transaction_payload(
    txn_id: str | None, event_time: str | None = "2026-01-01T10:15:00Z", **fields
) -> bytes:
    defaults = {
        "status": "completed",
        "amount": 2.5,
        "currency": "EUR",
        "transaction_type": "buy",
    }
    return json.dumps(
        {"transaction_id": txn_id, "timestamp": event_time, **defaults, **fields}
    ).encode()


def _edge_case_catalog() -> list[dict]:
    artist_lists = [
        "[]",
        "Ada et al.",
        "['Ada', 'Cut",
        "['Ada',]",
        "['Ada', ' ADA ', 'Bo']",
        "['a, b', \"d'x\", '[c]']",
        r"['no\xa0break', 'zero​width', 'wide\U0001f3b5', 'q\'\"', 'b\\x41', 'n\nt\tr\r']",
        "['', 'Far']",
        "['Far', 'Farther']",
        "",
        repr([f"Choir {member}" for member in range(20)]),
    ]
    dates = [
        "1919-12",
        "1920-01-01",
        "2039",
        "2040",
        "1999-02-30",
        "14/07/1999",
        "",
        None,
    ]
    return [
        *(track(f"t{i}") for i in range(30)),
        *(track(f"l{i}", artists=text) for i, text in enumerate(artist_lists)),
        *(track(f"d{i}", release_date=text) for i, text in enumerate(dates)),
        *(track(f"n{i}", name=text) for i, text in enumerate(EDGE_CASE_TITLES)),
        *(track(f"null {name}", **{name: None}) for name in CATALOG_SCHEMA.names),
        *(track("twin", id=f"twin{i}") for i in range(8)),
        track("t0"),
        track("t0", explicit=1),
        track("t1", popularity=100, name="Rival"),
        track("t2", valence=0.0),
        track("nan", tempo=NAN, energy=None),
        track("nan", tempo=NAN, energy=None),
        track("hour", duration_ms=3_600_000, tempo=0.0),
        track("break", name="two\nlines"),
        track("blank", name="", artists="['Ada']"),
        track("T0", name="Évening Star", artists="['Ada']"),
        track("", name="ab", artists="['Ada']"),
    ]


def _edge_case_saved_tracks() -> list[dict]:
    title_cases = [
        (title, "Ada", title, f"n{i}") for i, title in enumerate(EDGE_CASE_TITLES)
    ]
    join_key_cases = [
        (None, None, None, None),
        ("", "", "", ""),
        ("Song t3", None, "Album", "t3"),
        (" évening STAR ", "ADA", "Album", "relinked"),
        ("evening sta", "Ada", "Album", None),
        ("b", "Ada", "Album", "short"),
        ("Évening Star", "['Ada']", "Album", "T0"),
        ("two\nlines", "Ada\t", None, "break"),
    ]
    return [
        *make_snapshot(1, -9, "t0", "t1", "t1", "t2", "nan", "d6"),
        *make_snapshot(1, -5, "t0", "t2", late=20),
        *make_snapshot(1, 2, "t0", "t1", "t2", "t4", "twin1", "hour", "blank"),
        *make_snapshot(1, 2, "t0", "t1", "t2", "t4", "twin1", "hour", "blank", late=1),
        *make_snapshot(2, -3, "t0", "t1", "t5", *title_cases),
        *make_snapshot(2, 1, "t0", "t1", "t2", "t4", "t6", "fetched", *join_key_cases),
        *make_snapshot(3, -2, "t7", "t8"),
        *make_snapshot(3, -1e-11, ("No id", "Bo", "Album", None)),
        *make_snapshot(4, -4, "twin0"),
        *make_snapshot(4, 0, "twin0", "twin2"),
        *make_snapshot(5, 3, "unknown"),
        *make_snapshot(6, -1, "t0", "t1", "t2", "t4"),
        *make_snapshot(2**40, -1, "t4", "t2", "t1", "t0"),
    ]


def _edge_case_library_files() -> list[dict]:
    title_cases = [(title, title, "", "t1") for title in EDGE_CASE_TITLES]
    ragged_csv = (
        f"{LIBRARY_HEADER}\n\na,b\n  \nx,y,z,t2,extra\n,,,\n{LIBRARY_HEADER}\nx,y,z,t3"
    )
    return [
        make_library_file(
            "a.csv", 1, 1, "t0", "t1", "d6", "nan", "break", "blank", "unknown"
        ),
        make_library_file(
            "a (2)+%20.csv", 1, 2, "t0", "t1", "d6", "nan", "break", "blank", "unknown"
        ),
        make_library_file("_b:=[1]é.csv", 2, 1, *title_cases),
        make_library_file("ragged.csv", 3, 1, content=ragged_csv),
        make_library_file("early.csv", 4, 1, "t5"),
        make_library_file("header only.csv", 4, 2, content=LIBRARY_HEADER),
        make_library_file("tie1.csv", 5, 1, "t6"),
        make_library_file("tie2.csv", 5, 1, "t7", "twin3"),
        make_library_file("empty.csv", 5, 3, content=""),
        make_library_file(
            "shuffled.csv", 5, 4, content="Album,Artist,Spotify ID,Title\nx,y,t1,t2\n"
        ),
        make_library_file(
            "late header.csv", 5, 5, content=f"\n{LIBRARY_HEADER}\nx,y,z,t1\n"
        ),
        make_library_file("marked.csv", 5, 6, content=f"﻿{LIBRARY_HEADER}\nx,y,z,t1\n"),
        make_library_file("old/a.csv", 6, 1, "t0"),
        make_library_file("../escape.csv", 6, 1, "t0"),
        make_library_file("c.CSV", 6, 1, "t0"),
        make_library_file("c.csv.tmp", 6, 1, "t0"),
    ]


def _edge_case_catalog_files() -> list[dict]:
    mistyped_row = track(
        "m", popularity=41.5, duration_ms=2**32 - 1, tempo="fast", energy="0,5"
    )
    return [
        make_catalog_file(
            "one.csv", 1, *(track(f"t{n}") for n in range(25)), *[track("new")] * 2
        ),
        make_catalog_file(
            "two.csv", 2, track("t3", name="Revised"), [], ["short", 0.5], ending="\r\n"
        ),
        make_catalog_file(
            "two b.csv", 2, track("t3", name="Loses the tie"), track("t4", tempo=None)
        ),
        make_catalog_file(
            "sub/_odd:name.csv", 3, mistyped_row, [*track("wide").values(), "surplus"]
        ),
        make_catalog_file(
            "forms.csv", 3, track("e", valence="2.5e-05"), track("f", tempo="NaN")
        ),
        make_catalog_file("huge.csv", 3, track("g", key=2**70)),
        make_catalog_file(
            "titles.csv", 3, *(track(title, name=title) for title in EDGE_CASE_TITLES)
        ),
        make_catalog_file("no records.csv", 4),
    ]


def _edge_case_pages() -> list[dict]:
    minimal_item = {
        "track": {"id": "", "name": 'a,"b"\n', "artists": [], "album": None}
    }
    return make_page_calls(
        (1, 1.1, 0, page("t0", "t1", last=False)),
        (1, 1.1, 1, None),
        (1, 1.1, 1, page("lost to a retry")),
        (1, 1.1, 1, page("t2", "t2", {"track": None}, None, minimal_item)),
        (1, 1.2, 0, page("t2", "t1", "t0")),
        (1, 1.3, 0, page("t0", last=False)),
        (1, 1.4, 0, page("t0", "t3")),
        (1, 2.1, 0, page("t0", "t3")),
        (1, 2.2, 0, page()),
        (2, 1.0, 0, page("t0", last=False)),
        (2, 1.0, 2, page("t1")),
        (2, 1.5, 1, page("t1")),
        (3, 1.0, 0, page("t0")[:-9]),
        (3, 1.0, 0, '{"error": {"status": 429}}'),
        (3, 1.0, 0, '{"items": "none"}'),
        (3, 1.0, 0, page("t0") + " trailing"),
        (4, 1.9, 0, page("t5", minimal_item, None, last=False)),
        (4, 1.9, 1, '{"items": [], "next": ""}'),
    )


def _edge_case_responses() -> list[dict]:
    def make_features(like: str, /, **values) -> dict:
        defaults = {**track(like), "uri": f"music:track:{like}", "time_signature": 4}
        return {
            **{name: defaults[name] for name in AUDIO_FEATURES_SCHEMA.names},
            **values,
        }

    def make_body(*features) -> str:
        return json.dumps({"audio_features": features})

    bodies = [
        (
            2,
            make_body(
                make_features("t0"),
                None,
                make_features("fetched"),
                make_features("fetched", key=2.5, extra=[1]),
            ),
        ),
        (
            1,
            make_body(
                make_features("t0", tempo=1),
                make_features("t1", id=None),
                {},
                make_features("short", mode={}),
            ),
        ),
        (
            3,
            make_body(
                make_features("fetched", tempo="unknown"),
                make_features("unknown", energy="NaN"),
            ),
        ),
        (3, make_body(make_features("t1"))[:-4]),
        (3, make_body()),
        (3, '{"error": {"status": 500}}'),
        (3, None),
    ]
    return [
        {"response_id": response_id, "fetched_at": at(day), "body": body}
        for response_id, (day, body) in enumerate(bodies)
    ]


def _edge_case_messages() -> list[dict]:
    values = [
        make_transaction_payload(
            "a", location={"city": "Nowhere", "unknown": 1}, device_info={}
        ),
        make_transaction_payload(
            "b", "2026-01-01 10:59:59.999999", amount=None, currency=None
        ),
        make_transaction_payload(
            "a", location={"city": "Nowhere", "unknown": 1}, device_info={}
        ),
        make_transaction_payload("a", "2026-01-01T16:00:00+05:30", status="refunded"),
        make_transaction_payload("a", "2025-12-31T23:30:00-01:00", status="pending"),
        make_transaction_payload(
            "c", amount="1,5", quantity=4.5, location="here", customer_rating=2**40
        ),
        make_transaction_payload("d", amount=0.0),
        make_transaction_payload("d", amount=-0.0),
        *(
            make_transaction_payload("e", f"{year}-01-01T00:00:00")
            for year in (1919, 1920, 1950, 2039, 2040)
        ),
        *(
            make_transaction_payload("f", event_time)
            for event_time in ("n/a", "", None, "2026-02-30T10:00:00", "10:15:00")
        ),
        make_transaction_payload(""),
        make_transaction_payload(None),
        make_transaction_payload("g")[:-1],
        make_transaction_payload("g") + b" trailing",
        b'{"location": {"city": "x", "country": tru}, "transaction_id": "g"}',
        b'{"transaction_id": "\xff"}',
        *(b"{}", b"{}", b"{}", b"[{}]", b"null", b"ping", b"", None),
    ]
    return [
        {
            "log_shard": n % 2,
            "log_offset": 2**33 + n,
            "logged_at": at(0.45),
            "value": value,
        }
        for n, value in enumerate(values)
    ]


def edge_case_tables() -> dict[str, list[dict]]:
    """Return all input tables, with nulls, duplicates, ties and malformed data jobs must handle."""
    song = {"title": "Old title", "artist": "Ada", "album": "Album"}
    return {
        "track_catalog": _edge_case_catalog(),
        "catalog_files": _edge_case_catalog_files(),
        "saved_tracks": _edge_case_saved_tracks(),
        "saved_files": _edge_case_library_files(),
        "saved_pages": _edge_case_pages(),
        "feature_responses": _edge_case_responses(),
        "songs": [{**song, "id": key, "spotify_id": "t0"} for key in (3, 40)],
        "transaction_log": _edge_case_messages(),
    }
