"""Explicit schemas. Every read applies one, so columns missing from a file are read as null."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
FLAG = BooleanType()


def build_struct(**fields: DataType) -> StructType:
    """Build a struct type with the given nullable fields, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def build_profile_schema(text_type: DataType) -> StructType:
    """Build the account profile schema, using ``text_type`` for the text fields."""
    location_type = build_struct(id=INT, title=text_type)
    return build_struct(
        id=LONG,
        city=location_type,
        country=location_type,
        first_name=text_type,
        last_name=text_type,
        last_seen=build_struct(time=LONG, platform=INT),
        can_access_closed=FLAG,
        is_closed=FLAG,
        photos=ArrayType(INT),
        deactivated=text_type,
    )


PROFILE = build_profile_schema(TEXT)
PROFILE_COLUMNS = tuple(PROFILE.names)

# Profile columns that hold personal data. The service may omit any of them.
PERSONAL_COLUMNS = tuple(
    name for name in PROFILE_COLUMNS if name not in ("id", "deactivated")
)

STORED_PROFILE = StructType([*PROFILE, StructField("run_id", LONG)])

CLASSIFIED_PROFILE = StructType(
    [
        *(
            PROFILE[name]
            for name in ("id", "city", "country", "first_name", "last_name")
        ),
        *build_struct(platform=INT, is_closed=FLAG, user_type=INT),
    ]
)

RESPONSE = build_struct(
    response_id=LONG,
    run_id=LONG,
    request_no=LONG,
    credential=TEXT,
    sent_at=TimestampType(),
    status=INT,
    body=TEXT,
)

CRAWL_RUN = build_struct(
    run_id=LONG,
    kind=TEXT,
    state=TEXT,
    started_ms=LONG,
    start_id=LONG,
    id_count=LONG,
    slots=INT,
    batch_size=INT,
    backoff_s=INT,
    max_retries=INT,
)

ID_LINE = build_struct(run_id=LONG, line_no=LONG, line=TEXT)
NAME_SEARCH = build_struct(search_id=LONG, first_name=TEXT, last_name=TEXT)
CITY = build_struct(code=LONG, title=TEXT, country_code=LONG)
COUNTRY = build_struct(code=LONG, title=TEXT)
