"""Common table expressions shared by the ``_SQL`` statements, in DuckDB's dialect."""

_WHITESPACE_PATTERN = r"[ \t\n\r]*"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
_SCALAR_PATTERN = rf"{_STRING_PATTERN}|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null"


def _json_value_pattern(depth: int) -> str:
    """Build a regex that matches a JSON value nested at most ``depth`` levels deep."""
    if depth == 0:
        return f"(?:{_SCALAR_PATTERN})"
    element = (
        f"{_WHITESPACE_PATTERN}{_json_value_pattern(depth - 1)}{_WHITESPACE_PATTERN}"
    )
    member = f"{_WHITESPACE_PATTERN}{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{element}"
    return rf"(?:{_SCALAR_PATTERN}|\[(?:{element}(?:,{element})*|{_WHITESPACE_PATTERN})\]|\{{(?:{member}(?:,{member})*|{_WHITESPACE_PATTERN})\}})"


def floor_to_multiple_sql(value: str, step: int) -> str:
    """Build a SQL expression that rounds ``value`` down to a multiple of ``step``."""
    return f"({value} - (({value} % {step}) + {step}) % {step})"


def utc_date_sql(epoch_ms: str) -> str:
    """Build a SQL expression that converts epoch milliseconds to a UTC date."""
    return f"CAST(make_timestamp({epoch_ms} * 1000) AS DATE)"


def count_json_sql(count_col: str = "count") -> str:
    """Build a SQL expression for the JSON value of a count record."""
    return (
        f"CAST(json_object('seller_id', seller_id, 'count', {count_col}, "
        "'window_start', window_start, 'window_end', window_end) AS VARCHAR)"
    )


def _text_field_sql(column: str) -> str:
    return f"""CASE WHEN {column} LIKE '"%' THEN json_extract_string({column}, '$') ELSE nullif({column}, 'null') END"""


# members: the last value of each top-level JSON key. decoded: every record with its fields and rejection reason.
DECODED_CTE = rf"""
leading_values AS (
    SELECT *, epoch_ms(record_ts) AS record_ms,
           regexp_extract(try(decode(record_value)), '^{_WHITESPACE_PATTERN}({_json_value_pattern(3)})', 1) AS json_text
    FROM click_records
),
members AS (
    SELECT partition_id, record_offset, record_ms, json_extract_string(name, '$') AS field_name,
           arg_max(source, place) AS source
    FROM (
        SELECT *, unnest(names) AS name, unnest(sources) AS source, generate_subscripts(names, 1) AS place
        FROM (
            SELECT partition_id, record_offset, record_ms,
                   regexp_extract_all(json_text, '({_STRING_PATTERN}){_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}{_json_value_pattern(2)}', 1) AS names,
                   regexp_extract_all(json_text, '{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}({_json_value_pattern(2)})', 1) AS sources
            FROM leading_values WHERE json_text LIKE '{{%'
        )
    )
    GROUP BY ALL
),
payloads AS (
    SELECT partition_id, record_offset,
           max(source) FILTER (field_name = 'seller_id') AS seller,
           max(source) FILTER (field_name = 'ad_id') AS ad,
           max(source) FILTER (field_name = 'timestamp') AS stamp,
           max(source) FILTER (field_name = 'page_url') AS page,
           bool_or(field_name NOT IN ('seller_id', 'ad_id', 'timestamp', 'page_url')) AS has_unknown,
           bool_or(field_name IN ('seller_id', 'ad_id', 'page_url') AND source[1] IN ('{{', '[')) AS has_nested
    FROM members GROUP BY ALL
),
decoded AS (
    SELECT partition_id, record_offset, record_ms, record_key, record_value,
           {_text_field_sql("seller")} AS seller_id, {_text_field_sql("ad")} AS ad_id, {_text_field_sql("page")} AS page_url,
           CASE WHEN stamp IS NULL OR stamp = 'null' THEN 0
                WHEN regexp_full_match(stamp, '"-?[0-9]+"') THEN try_cast(trim(stamp, '"') AS BIGINT)
                WHEN regexp_matches(stamp, '^[0-9-]')
                    THEN try_cast(trunc(try_cast(stamp AS DECIMAL(38, 18))) AS BIGINT)
           END AS payload_ts_ms,
           coalesce(has_nested, false) OR payload_ts_ms IS NULL AS has_wrong_type,
           CASE WHEN record_value IS NULL OR json_text = 'null' THEN 'null_record'
                WHEN coalesce(json_text, '') = '' THEN 'malformed'
                WHEN json_text NOT LIKE '{{%' THEN 'not_object'
                WHEN has_unknown THEN 'unknown_field'
                WHEN has_wrong_type THEN 'wrong_type'
                WHEN record_ms < 0 THEN 'negative_time'
           END AS reason
    FROM leading_values LEFT JOIN payloads USING (partition_id, record_offset)
)"""


def build_clicks_cte(relation: str) -> str:
    """Build the ``clicks`` CTE: rows of ``relation`` with a seller, plus window, partition stream time and late flag."""
    return f"""
clicks AS (
    SELECT *, {floor_to_multiple_sql("record_ms", 5000)} AS window_start, window_start + 5000 AS window_end,
           max(record_ms) OVER (PARTITION BY partition_id ORDER BY record_offset) AS stream_time_ms,
           window_end <= stream_time_ms AS is_late
    FROM {relation} WHERE seller_id IS NOT NULL
)"""


LOGGED_CLICKS_CTE = (
    f"{DECODED_CTE},{build_clicks_cte('(SELECT * FROM decoded WHERE reason IS NULL)')}"
)

ARCHIVED_CLICKS_CTE = build_clicks_cte(
    "(SELECT *, epoch_ms(record_ts) AS record_ms, epoch_ms(arrival_ts) AS arrival_ms FROM click_history)"
)

ON_TIME_COUNTS_SELECT = """
SELECT seller_id, count(*) AS count, window_start, window_end FROM clicks WHERE NOT is_late GROUP BY ALL"""

_NUMBER_PATTERN = "(0|[1-9][0-9]{0,17})"
_UPDATE_PATTERN = rf'(?s)^\{{"seller_id":"(.*)","count":{_NUMBER_PATTERN},"window_start":{_NUMBER_PATTERN},"window_end":{_NUMBER_PATTERN}\}}$'

# updates: count records that parse as valid updates. latest: the latest update per seller and window.
UPDATES_CTE = f"""
updates AS (
    SELECT * EXCLUDE (part), part.s AS seller_id, try_cast(part.n AS BIGINT) AS count,
           try_cast(part.b AS BIGINT) AS window_start, try_cast(part.e AS BIGINT) AS window_end
    FROM (SELECT *, regexp_extract(record_value, '{_UPDATE_PATTERN}', ['s', 'n', 'b', 'e']) AS part FROM count_records)
    WHERE part.n <> '' AND record_key = part.s || '@' || part.b
),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY seller_id, window_start) - 1 AS superseded FROM updates
    QUALIFY row_number() OVER (PARTITION BY seller_id, window_start ORDER BY partition_id DESC, record_offset DESC) = 1
)"""

COMMITS_CTE = """
commits AS (
    SELECT group_name, partition_id, next_offset FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, partition_id ORDER BY commit_ts DESC, next_offset DESC NULLS LAST
    ) = 1
)"""


def sessionize_sql(relation: str) -> str:
    """Build a query that sessionizes ``relation`` by seller with a 30-second inactivity gap."""
    return f"""
SELECT seller_id, session_start, max(record_ms) AS session_end, count(*) AS count
FROM (
    SELECT *, max(record_ms) FILTER (previous_ms IS NULL OR record_ms - previous_ms > 30000)
                  OVER (PARTITION BY seller_id ORDER BY record_ms) AS session_start
    FROM (SELECT *, lag(record_ms) OVER (PARTITION BY seller_id ORDER BY record_ms) AS previous_ms FROM {relation})
)
GROUP BY ALL"""
