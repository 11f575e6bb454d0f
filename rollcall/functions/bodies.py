"""Strict decoding of the service's JSON reply bodies, with built-in functions only.

``from_json`` already refuses wrong types for numbers, flags, objects and arrays. Three
things that it lets through are closed here:

* It turns any value into text. Text fields are parsed as variants and their type is checked.
* It takes missing fields as null. Required fields are checked after the parse.
* It stops at the end of the first value. The body is parsed inside a frame, between two
  marks made from its own hash, and the marks line up only around exactly one value.

As the JSON standard allows, the parser has limits: a body with a number of over 1,000 digits, or
nested about 1,000 deep, counts as not JSON, even if that is inside an unknown field.
"""

from collections.abc import Callable, Iterator
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    inline,
    lit,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from rollcall.functions.accounts import null_if_placeholder
from rollcall.schemas import (
    INT,
    LONG,
    PROFILE,
    TEXT,
    build_profile_schema,
    build_struct,
)

VALID = "valid"
BAD_SHAPE = "bad_shape"
NOT_JSON = "not_json"

USER_SCHEMA = build_profile_schema(VariantType())
PHOTO_ENTRY_SCHEMA = build_struct(user_id=LONG, photos=ArrayType(INT))
ERROR_ENTRY_SCHEMA = build_struct(
    method=VariantType(), error_code=INT, error_msg=VariantType()
)
RESPONSE_BODY_SCHEMA = build_struct(
    response=build_struct(
        users=ArrayType(USER_SCHEMA), photos_dates=ArrayType(PHOTO_ENTRY_SCHEMA)
    ),
    execute_errors=ArrayType(ERROR_ENTRY_SCHEMA),
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

Check = Callable[[Column], Column]


def _all_true(*conditions: Column) -> Column:
    return coalesce(reduce(and_, conditions), lit(False))


def _is_string(value: Column) -> Column:
    return schema_of_variant(value) == "STRING"


def _is_string_or_null(value: Column) -> Column:
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")


def _has_no_nulls(values: Column) -> Column:
    return forall(values, lambda value: value.isNotNull())


def is_sound_user(user: Column) -> Column:
    """Whether a parsed user has its required fields, and text where text is due."""
    texts = (
        user.first_name,
        user.last_name,
        user.deactivated,
        user.city.title,
        user.country.title,
    )
    return _all_true(
        user.id.isNotNull(),
        user.last_seen.isNull() | user.last_seen.time.isNotNull(),
        user.photos.isNull() | _has_no_nulls(user.photos),
        *map(_is_string_or_null, texts),
    )


def is_sound_photo_entry(entry: Column) -> Column:
    """Whether a parsed ``photos_dates`` entry names its user and has a list without nulls."""
    return _all_true(entry.user_id.isNotNull(), _has_no_nulls(entry.photos))


def _is_valid_error(error: Column) -> Column:
    return _all_true(
        _is_string(error.method),
        error.error_code.isNotNull(),
        _is_string(error.error_msg),
    )


def _is_valid_response(reply: Column) -> Column:
    return _all_true(
        forall(reply.response.users, is_sound_user),
        forall(reply.response.photos_dates, is_sound_photo_entry),
        forall(reply.execute_errors, _is_valid_error),
    )


def _parse_json(text: Column, **fields: DataType) -> Column:
    return from_json(text, build_struct(**fields, fault=TEXT), _STRICT_JSON_OPTIONS)


@cache
def judge_body(column: str) -> Column:
    """A generator of one row per body in this column: its ``verdict`` and parsed ``reply``.

    ``reply`` means something only where the verdict is valid. As a generator, the parse
    cannot be copied into the filters and projections that use its result. The expression is
    large, so it is built once.
    """
    body = col(column)
    mark = xxhash64(body).cast("string")
    fence = concat(lit('{"frame_mark":"'), mark, lit('"}'))
    framed = concat(
        lit('{"items":['), fence, lit(","), body, lit(","), fence, lit("]}")
    )
    item = StructType([*RESPONSE_BODY_SCHEMA, *build_struct(frame_mark=TEXT)])

    def judge(frame: Column) -> Column:
        before, reply, after = (get(frame["items"], index) for index in range(3))
        valid = _all_true(
            frame.fault.isNull(),
            before.frame_mark == mark,
            after.frame_mark == mark,
            _is_valid_response(reply),
        )
        last_mark = try_variant_get(
            try_parse_json(framed), "$.items[2].frame_mark", "string"
        )
        verdict = (
            when(valid, VALID).when(last_mark == mark, BAD_SHAPE).otherwise(NOT_JSON)
        )
        return struct(verdict.alias("verdict"), reply.alias("reply"))

    return inline(transform(array(_parse_json(framed, items=ArrayType(item))), judge))


def _string_field_paths(layout: DataType, path: str = "$") -> Iterator[str]:
    if isinstance(layout, VariantType):
        yield path
    elif isinstance(layout, StructType):
        for field in layout:
            yield from _string_field_paths(field.dataType, f"{path}.{field.name}")


def parse_valid_elements(
    document: Column, path: str, layout: StructType, is_sound: Check
) -> Column:
    """The array at a path of a JSON variant, each element judged alone and null if faulty."""

    def parse(element: Column) -> Column:
        return _parse_json(
            concat(lit('{"item":'), to_json(element), lit("}")), item=layout
        )

    def judge(element: Column) -> Column:
        # ``to_json`` writes an overflowing number as the text "Infinity", so the original decides.
        texts = (
            try_variant_get(element, text, "variant")
            for text in _string_field_paths(layout)
        )
        typed = [_is_string_or_null(text) for text in texts]

        def keep(parsed: Column) -> Column:
            sound = _all_true(parsed.fault.isNull(), is_sound(parsed["item"]), *typed)
            return when(sound, parsed["item"])

        return transform(array(parse(element)), keep)[0]

    return transform(try_variant_get(document, path, "array<variant>"), judge)


@cache
def clean_profile(user_column: str, photos_column: str) -> tuple[Column, ...]:
    """The stored columns of a parsed user: no place titles, no placeholder names."""
    user = col(user_column)

    def place(parsed: Column) -> Column:
        untitled = struct(parsed.id.alias("id"), lit(None).cast(TEXT).alias("title"))
        return when(parsed.isNotNull(), untitled)

    cleaned = {
        "city": place(user.city),
        "country": place(user.country),
        "first_name": null_if_placeholder(user.first_name.cast(TEXT)),
        "last_name": null_if_placeholder(user.last_name.cast(TEXT)),
        "photos": col(photos_column),
        "deactivated": user.deactivated.cast(TEXT),
    }
    return tuple(cleaned.get(name, user[name]).alias(name) for name in PROFILE.names)
