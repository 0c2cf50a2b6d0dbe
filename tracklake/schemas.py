"""Explicit schemas for the files, API responses and messages ingested into the lake."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The audio features used by the models, in feature vector order.
FEATURE_COLUMNS = (
    "valence",
    "acousticness",
    "danceability",
    "duration_ms",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "speechiness",
    "tempo",
)
DURATION_INDEX = FEATURE_COLUMNS.index("duration_ms")

CATALOG_SCHEMA = build_schema(
    id=STRING,
    valence=DOUBLE,
    year=INT,
    acousticness=DOUBLE,
    artists=STRING,
    danceability=DOUBLE,
    duration_ms=INT,
    energy=DOUBLE,
    explicit=INT,
    instrumentalness=DOUBLE,
    key=INT,
    liveness=DOUBLE,
    loudness=DOUBLE,
    mode=INT,
    name=STRING,
    popularity=INT,
    release_date=STRING,
    speechiness=DOUBLE,
    tempo=DOUBLE,
)

# The CSV header of a library file, and the columns its fields map to by position.
LIBRARY_HEADER = "Title,Artist,Album,Spotify ID"
SAVED_TRACK_SCHEMA = build_schema(
    title=STRING, artist=STRING, album=STRING, spotify_id=STRING
)

BRONZE_SAVED_TRACK_SCHEMA = StructType(
    [*build_schema(path=STRING, listener_id=BIGINT), *SAVED_TRACK_SCHEMA]
)
# Stored bronze rows also carry metadata that locates them in the snapshot history.
STORED_SAVED_TRACK_SCHEMA = StructType(
    [
        *BRONZE_SAVED_TRACK_SCHEMA,
        *build_schema(exported_at=TIMESTAMP, arrived_at=TIMESTAMP, line_no=INT),
    ]
)
ENRICHED_SAVED_TRACK_SCHEMA = StructType(
    [
        *(field for field in BRONZE_SAVED_TRACK_SCHEMA if field.name != "spotify_id"),
        *CATALOG_SCHEMA,
    ]
)
SONG_SCHEMA = StructType([*build_schema(id=BIGINT), *SAVED_TRACK_SCHEMA])

# Library history schemas for the bronze, silver and gold layers.
_SNAPSHOT_METADATA_SCHEMA = build_schema(
    listener_id=BIGINT,
    exported_at=TIMESTAMP,
    origin=STRING,
    delivery=STRING,
    complete=BOOLEAN,
)
SNAPSHOT_LINE_SCHEMA = StructType(
    [
        *_SNAPSHOT_METADATA_SCHEMA,
        *build_schema(arrived_at=TIMESTAMP, line_no=INT),
        *SAVED_TRACK_SCHEMA,
    ]
)
SNAPSHOT_MEMBER_SCHEMA = StructType(
    [*_SNAPSHOT_METADATA_SCHEMA, *build_schema(export_day=DATE, spotify_id=STRING)]
)
LIBRARY_HISTORY_SCHEMA = build_schema(
    listener_id=BIGINT,
    spotify_id=STRING,
    valid_from=TIMESTAMP,
    added_by=STRING,
    valid_to=TIMESTAMP,
    removed_by=STRING,
)

# Array elements are kept as JSON strings and parsed individually, so that a schema mismatch in one
# element does not affect the others.
LIBRARY_PAGE_SCHEMA = build_schema(items=ArrayType(STRING), next=STRING)
FEATURE_RESPONSE_SCHEMA = build_schema(audio_features=ArrayType(STRING))

PAGE_ITEM_SCHEMA = build_schema(
    added_at=STRING,
    track=build_schema(
        id=STRING,
        name=STRING,
        artists=ArrayType(build_schema(name=STRING)),
        album=build_schema(name=STRING),
    ),
)

AUDIO_FEATURES_SCHEMA = build_schema(
    danceability=DOUBLE,
    energy=DOUBLE,
    key=INT,
    loudness=DOUBLE,
    mode=INT,
    speechiness=DOUBLE,
    acousticness=DOUBLE,
    instrumentalness=DOUBLE,
    liveness=DOUBLE,
    valence=DOUBLE,
    tempo=DOUBLE,
    id=STRING,
    uri=STRING,
    duration_ms=INT,
    time_signature=INT,
)

TRANSACTION_SCHEMA = build_schema(
    transaction_id=STRING,
    timestamp=STRING,
    user_id=STRING,
    user_name=STRING,
    product_id=STRING,
    amount=DOUBLE,
    currency=STRING,
    transaction_type=STRING,
    status=STRING,
    location=build_schema(city=STRING, country=STRING),
    payment_method=STRING,
    product_category=STRING,
    quantity=INT,
    shipping_address=build_schema(
        street=STRING, zip=STRING, city=STRING, country=STRING
    ),
    device_info=build_schema(os=STRING, browser=STRING, ip_address=STRING),
    customer_rating=INT,
    discount_code=STRING,
    tax_amount=DOUBLE,
)

# Schemas of the jobs' input tables, keyed by table name.
TABLE_SCHEMAS = {
    "track_catalog": CATALOG_SCHEMA,
    "catalog_files": build_schema(path=STRING, arrived_at=TIMESTAMP, content=STRING),
    "saved_tracks": StructType(
        [
            *build_schema(
                listener_id=BIGINT,
                exported_at=TIMESTAMP,
                arrived_at=TIMESTAMP,
                line_no=INT,
            ),
            *SAVED_TRACK_SCHEMA,
        ]
    ),
    "saved_files": build_schema(
        path=STRING, listener_id=BIGINT, arrived_at=TIMESTAMP, content=STRING
    ),
    "saved_pages": build_schema(
        call_id=BIGINT,
        listener_id=BIGINT,
        fetched_at=TIMESTAMP,
        page_no=INT,
        body=STRING,
    ),
    "feature_responses": build_schema(
        response_id=BIGINT, fetched_at=TIMESTAMP, body=STRING
    ),
    "songs": SONG_SCHEMA,
    "transaction_log": build_schema(
        log_shard=BIGINT, log_offset=BIGINT, logged_at=TIMESTAMP, value=BinaryType()
    ),
}
