"""Strict JSON parsing and validation using built-in Spark expressions.

``from_json`` discards two things that validation needs: whether a value was quoted, and a number's
original representation. ``tag_scalars`` therefore rewrites the text before it is parsed. Read as a
string, each value in the rewritten text is a *token* that encodes its JSON type:

=============  ==============
JSON value     token
=============  ==============
``"abc"``      ``:abc``
``1.50``       ``1.50:``
``true``       ``true``
``null``       SQL null
``{..} [..]``  ``{..} [..]``
=============  ==============
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktally.schemas import STRING, build_schema

# Corrupt record field of a parsed object; non-null when parsing failed.
UNPARSED = "_unparsed"

# Characters allowed unescaped in a JSON string. Java regex tests listed characters in one step, but ranges sequentially.
UNESCAPED_CHARACTER = r'[^"\\' + "".join(rf"\x{code:02x}" for code in range(0x20)) + "]"

# Disable the non-standard JSON extensions that Spark accepts by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON lexical rules. Possessive quantifiers avoid stack growth and backtracking on long values.
_SPACE = r"[ \t\n\r]*+"
_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

_NAMES_AND_PUNCTUATION = rf'(?:[^"0-9-]++|"{_STRING_BODY}"(?={_SPACE}:))*+'
_NEXT_SCALAR = (
    rf'\G({_NAMES_AND_PUNCTUATION})(?:"({_STRING_BODY})"|({_NUMBER})(?!{_SPACE}:))'
)
_NEXT_SCALAR_OUTLINE = rf'\G({_NAMES_AND_PUNCTUATION})(?:("){_STRING_BODY}"|(?=-?([0-9])){_NUMBER}(?![0-9.eE+-]))'

_LONG_DIGITS = 19

# The parser limits nesting depth and number, key and string lengths. Input up to this size cannot hit any limit.
_MAX_SAFE_BYTES = 1_000
_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxStringLen"), str(2**31 - 1)
)


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(value.cast("string"))


def _starts_with_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{_SPACE}(?:{pattern})")


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse the JSON object at the start of ``text``, ignoring trailing content.

    The result has the fields of ``schema`` plus ``UNPARSED``. It is null if the text does not start with an object.
    """
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": UNPARSED}
    return F.when(
        _starts_with_pattern(text, r"\{"),
        F.from_json(text, build_schema(schema, **{UNPARSED: STRING}), options),
    )


def is_parsed(parsed: Column) -> Column:
    """Check whether ``parse_object`` found a complete object matching its schema."""
    return parsed.isNotNull() & parsed[UNPARSED].isNull()


def members(text: Column) -> Column:
    """Parse the top-level members of a valid object into a map, preserving order and duplicate keys."""
    return F.from_json(text, "map<string, string>", _STRICT_JSON_OPTIONS)


def may_exceed_limits(text: Column) -> Column:
    """Check whether the text is large enough that the parser might reject it even if it is valid."""
    return F.octet_length(text) > _MAX_SAFE_BYTES


def _replace_bracket(text: Column, bracket: str, replacement: str) -> Column:
    """Replace every occurrence of a bracket or brace outside string literals."""
    return F.regexp_replace(
        text,
        rf'\G((?:[^"\{bracket}]++|"{_STRING_BODY}")*+)\{bracket}',
        f"$1{replacement}",
    )


def parse_members(tagged_json: Column) -> Column:
    """Return each top-level member's ``name`` and ``token`` in order, or null if there is no valid leading object.

    This avoids the parser's limits at the cost of extra rewriting. Each object becomes an array of members, so keys
    are read as string values. A nested value keeps only its first character as its token and is moved to a field
    outside the schema, which the parser validates and skips without recursion.
    """
    array_json = _replace_bracket(_replace_bracket(tagged_json, "{", "[{"), "}", "}]")
    key_pattern = rf'\G((?:[^"]++|"{_STRING_BODY}"(?!{_SPACE}:))*+)("{_STRING_BODY}"){_SPACE}:{_SPACE}'
    members_json = F.regexp_replace(
        array_json, key_pattern, '$1"":0},{"name":$2,"token":'
    )
    nested_value_pattern = (
        rf'\G((?:[^":]++|"{_STRING_BODY}"|:(?!\[))*+):(?=\[(\{{)|(\[))'
    )
    shallow_json = F.regexp_replace(members_json, nested_value_pattern, '$1:"$2$3","":')
    parsed = F.from_json(
        shallow_json,
        "array<struct<name: string, token: string>>",
        _STRICT_JSON_OPTIONS | _UNLIMITED_PARSER_OPTIONS,
    )
    return F.when(
        _starts_with_pattern(tagged_json, r"\{"),
        F.filter(parsed, lambda member: member["name"].isNotNull()),
    )


def last_value(keys: Column, values: Column, key: str) -> Column:
    """Return the value for the last occurrence of ``key``, or null if it is absent."""
    return F.get(
        F.reverse(values), (F.array_position(F.reverse(keys), key) - 1).cast("int")
    )


def parse_array(text: Column) -> Column:
    """Parse the JSON array at the start of ``text``, returning null if it is missing or incomplete."""
    return F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS)


def object_rejection_reason(value: Column) -> Column:
    """Classify why a record value is not a JSON object: ``null_record``, ``not_object`` or ``malformed``."""
    text = decode_utf8(value)
    object_json = _replace_bracket(
        _replace_bracket(tag_scalars(text), "[", '{"":['), "]", "]}"
    )
    return (
        F.when(value.isNull() | _starts_with_pattern(text, "null"), "null_record")
        .when(
            _starts_with_pattern(text, f'true|false|{_NUMBER}|"{_STRING_BODY}"'),
            "not_object",
        )
        .when(
            _starts_with_pattern(text, r"\[") & parse_members(object_json).isNotNull(),
            "not_object",
        )
        .otherwise("malformed")
    )


def tag_scalars(text: Column) -> Column:
    """Rewrite strings and numbers as tokens. Valid JSON stays valid and invalid JSON stays invalid."""
    return F.regexp_replace(text, _NEXT_SCALAR, '$1"$3:$2"')


def normalize_scalars(text: Column) -> Column:
    """Empty string values and truncate numbers to one digit, preserving keys, types and validity."""
    return F.regexp_replace(text, _NEXT_SCALAR_OUTLINE, "$1$2$2$3")


def token_kind(token: Column) -> Column:
    """Return the token's JSON type: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    return (
        F.when(token.isNull(), "null")
        .when(token.startswith(":"), "string")
        .when(token.endswith(":"), "number")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .otherwise("boolean")
    )


def token_is_nested(token: Column) -> Column:
    """Check whether the token is an object or an array. Return null for a null token."""
    return token.startswith("{") | token.startswith("[")


def token_text(token: Column) -> Column:
    """Return the content of a string token, or the source text of a number or boolean."""
    return F.regexp_replace(token, r"\A([^:]*+):", "$1")


def token_long(token: Column) -> Column:
    """Cast a number (truncated toward zero) or an integer string to long. Return null for other tokens or on overflow."""
    return F.when(
        token.rlike(r"\A(?::-?[0-9]++|-?[0-9]++:)\z"),
        F.btrim(token, F.lit(":")).try_cast("long"),
    ).when(token.rlike(r"\A[0-9-]"), _integer_part(token))


def _integer_part(number: Column) -> Column:
    """Truncate a number to its integer part using string operations, since a double or decimal could lose precision."""
    digits = F.regexp_replace(number, r"\A[-0.]++|\.|[eE:].*", "")
    exponent = F.coalesce(
        F.regexp_extract(number, r"[eE]([+-]?[0-9]+)", 1).try_cast("double"), F.lit(0.0)
    )
    num_integer_digits = (
        F.length(digits)
        - F.length(F.regexp_extract(number, r"\.([0-9]+)", 1))
        + exponent
    )
    width = F.greatest(
        F.lit(0), F.least(num_integer_digits, F.lit(_LONG_DIGITS + 1))
    ).cast("int")
    sign = F.when(number.startswith("-"), "-0").otherwise("0")
    return F.concat(sign, F.rpad(digits, width, "0")).try_cast("long")
