"""Validate response bodies and flatten them into cleaned profile rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    get,
    inline,
    posexplode,
    posexplode_outer,
    reverse,
    size,
    struct,
    try_parse_json,
    when,
)

from rollcall.functions import bodies
from rollcall.functions.bodies import BAD_SHAPE, VALID, clean_profile, judge_body
from rollcall.functions.faults import body_faults
from rollcall.sources.service import HTTP_OK
from rollcall.sources.storage import materialize, write_new


def with_validation_result(
    responses: DataFrame, is_answered: Column | None = None
) -> DataFrame:
    """Add each body's validation ``verdict`` and parsed ``reply``.

    If ``is_answered`` is given, rows that do not satisfy it get a null body and verdict.
    """
    if is_answered is None:
        return responses.select("*", judge_body("body"))
    validated = with_validation_result(
        responses.withColumn("body", when(is_answered, col("body")))
    )
    return validated.withColumn("verdict", when(is_answered, col("verdict")))


def get_ok_responses(responses: DataFrame) -> DataFrame:
    """Return the HTTP 200 responses, deduplicated by ``response_id``."""
    return responses.where(col("status") == HTTP_OK).dropDuplicates(["response_id"])


def parse_ok_responses(responses: DataFrame) -> DataFrame:
    """Parse and validate HTTP 200 responses, deduplicating first because parsing is expensive."""
    return with_validation_result(get_ok_responses(responses))


def get_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the rows of ``parse_ok_responses`` whose body is valid."""
    return parse_ok_responses(responses).where(col("verdict") == VALID)


def valid_users() -> Column:
    """Return the parsed users of a response if its body is valid, otherwise null."""
    return when(col("verdict") == VALID, col("reply.response.users"))


def is_rejected() -> Column:
    """Return a predicate matching responses whose body failed validation."""
    return col("verdict") != VALID


def get_rejected_with_errors(validated: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols``, ``verdict``, raw ``body`` and ``faults`` for each rejected response."""
    rejected = validated.where(is_rejected())
    return rejected.select(*keep_cols, "verdict", "body", body_faults().alias("faults"))


def _explode_users(
    df: DataFrame,
    users: Column,
    photo_entries: Column,
    keep_cols: tuple[str, ...],
    outer: bool,
) -> DataFrame:
    explode = posexplode_outer if outer else posexplode
    entries = df.select(
        *keep_cols,
        users.alias("users"),
        reverse(photo_entries["user_id"]).alias("owners"),
        photo_entries["photos"].alias("albums"),
    ).select(
        *keep_cols, "owners", "albums", explode("users").alias("entry_no", "entry")
    )
    # ``owners`` is reversed, so the first match is the user's last photo entry in the body.
    position_from_end = array_position("owners", col("entry.id")).cast("int")
    entries = entries.withColumn(
        "album", get("albums", size("albums") - position_from_end)
    )
    return entries.select(*keep_cols, "entry_no", *clean_profile("entry", "album"))


def flatten(validated: DataFrame, *keep_cols: str, outer: bool = False) -> DataFrame:
    """Explode valid bodies to one row per user: ``keep_cols``, ``entry_no`` and cleaned profile.

    With ``outer``, a response with no profiles is retained as one row with a null ``entry_no``.
    """
    return _explode_users(
        validated, valid_users(), col("reply.response.photos_dates"), keep_cols, outer
    )


def recover_valid_users(validated: DataFrame, *keep_cols: str) -> DataFrame:
    """Recover individually valid users from bodies that failed schema validation.

    Invalid users still count towards ``entry_no``. Invalid photo entries are skipped.
    """
    document = col("document")
    users = bodies.parse_valid_elements(
        document, "$.response.users", bodies.USER_SCHEMA, bodies.is_sound_user
    )
    photo_entries = bodies.parse_valid_elements(
        document,
        "$.response.photos_dates",
        bodies.PHOTO_ENTRY_SCHEMA,
        bodies.is_sound_photo_entry,
    )
    valid_elements = struct(users.alias("sound"), photo_entries.alias("dates"))
    parsed = (
        validated.where(col("verdict") == BAD_SHAPE)
        .withColumn("document", try_parse_json("body"))
        .select(*keep_cols, inline(array(valid_elements)))
    )
    profiles = _explode_users(
        parsed, col("sound"), col("dates"), keep_cols, outer=False
    )
    return profiles.where(col("id").isNotNull())


def validate_responses(responses: DataFrame, quarantine_path: str) -> DataFrame:
    """Return ``response_id``, ``verdict`` and ``user_count`` for every HTTP 200 response.

    Rejected bodies are written unchanged, with their verdict, to a new table at
    ``quarantine_path``. Each body is parsed only once for both outputs.
    """
    results = parse_ok_responses(responses).select(
        "response_id",
        "verdict",
        array_size(valid_users()).alias("user_count"),
        when(is_rejected(), col("body")).alias("body"),
    )
    results = materialize(results, "verdicts")
    write_new(results.where(is_rejected()).drop("user_count"), quarantine_path)
    return results.drop("body")
