"""The song table in the warehouse. Assumes a single writer at a time."""

from pyspark.sql import DataFrame

from tracklake.plans import songs
from tracklake.schemas import SONG_SCHEMA
from tracklake.scratch import make_scratch_path
from tracklake.sources.keyed_table import KeyedTable
from tracklake.sources.warehouse import Warehouse


class SongTable:
    """An append-only warehouse table of songs, created if it does not exist."""

    def __init__(self, warehouse: Warehouse, name: str = "songs"):
        self._warehouse, self._name = warehouse, name
        warehouse.create_if_absent(name, SONG_SCHEMA)

    def read(self) -> DataFrame:
        """Read all stored songs."""
        return self._warehouse.read(self._name)

    def load(self, keyed_songs: DataFrame) -> None:
        """Import songs that already have surrogate keys, skipping keys that exist in the table."""
        self.append(keyed_songs.join(self.read(), "id", "left_anti"))

    def append(self, keyed_songs: DataFrame) -> None:
        """Append songs that already have surrogate keys."""
        self._warehouse.append(self._name, keyed_songs)

    def insert_unseen(self, saved_tracks: DataFrame) -> None:
        """Insert the saved tracks whose Spotify id is not in the table yet. Idempotent."""
        existing_songs = self.read()
        self.append(
            songs.build_new_songs(
                existing_songs, saved_tracks, songs.max_surrogate_key(existing_songs)
            )
        )


class SongInserter:
    """Runs ``insert_unseen`` on consecutive batches without rescanning the table for each one.

    Maintains a bucketed index of stored Spotify ids and tracks the last surrogate key. Both are
    rebuilt from the table on each run, so a crash cannot leave them out of sync with it.
    """

    def __init__(self, table: SongTable):
        existing_songs = table.read()
        spark = existing_songs.sparkSession
        ids = existing_songs.select("spotify_id").distinct()
        self._table = table
        self._last_key = songs.max_surrogate_key(existing_songs)
        folder = make_scratch_path(spark, "song-ids")
        self._ids = KeyedTable(spark, folder, ids.columns, ids.schema, bucketed=True)
        self._ids.merge(0, ids)

    def insert_unseen(self, saved_tracks: DataFrame) -> None:
        """Insert the saved tracks whose Spotify id is not in the table yet."""
        existing_ids = self._ids.read(
            matching=saved_tracks.select("spotify_id").distinct()
        )
        new_songs = songs.build_new_songs(existing_ids, saved_tracks, self._last_key)
        if n_new := new_songs.count():
            self._table.append(new_songs)
            self._ids.merge(self._ids.next_batch_id(), new_songs)
            self._last_key += n_new
