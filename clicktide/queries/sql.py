"""Shared subquery builders for the DuckDB reference queries.

The SQL is deliberately naive: it explodes rows into every window, joins all pairs and sorts whole
tables, so it stays independent of the Spark implementation. Timestamps are timezone-naive UTC.
"""

IS_PAGE_REQUEST = (
    r"http_method = 'GET' AND NOT regexp_matches(url, '\.(css|js|png|ico)\z')"
)


def table(table_name: str) -> str:
    return f"(SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM {table_name})"


def rows(table_name: str, condition: str, *required_columns: str) -> str:
    """Select rows that match ``condition`` and have non-null ``ts`` and ``required_columns``."""
    not_null_checks = "".join(
        f" AND {column} IS NOT NULL" for column in ("ts", *required_columns)
    )
    return f"(SELECT * FROM {table(table_name)} WHERE {condition}{not_null_checks})"


def period_end(seconds: int = 3600, ts: str = "ts") -> str:
    return f"(time_bucket(INTERVAL {seconds} SECOND, {ts}) + INTERVAL {seconds} SECOND)"


def explode_windows(source: str, size: int, slide: int) -> str:
    """Explode each row into its sliding windows; ``size`` and ``slide`` are in seconds."""
    return f"""(
        SELECT * EXCLUDE (step), {period_end(slide)} + to_seconds(step) AS window_end
        FROM (SELECT *, unnest(range(0, {size}, {slide})) AS step FROM {source}))"""


def count_per_window(source: str, group_keys: str) -> str:
    return (
        f"(SELECT window_end, {group_keys}, count(*) AS cnt FROM {source} GROUP BY ALL)"
    )


def top(
    source: str, n: int, tiebreaker: str, groups: str = "window_end", score: str = "cnt"
) -> str:
    return f"""
        SELECT {groups},
               row_number() OVER (PARTITION BY {groups} ORDER BY {score} DESC, {tiebreaker})::INT AS rank,
               * EXCLUDE ({groups})
        FROM {source} QUALIFY rank <= {n}"""


def _integer_field(index: int, sql_type: str = "BIGINT") -> str:
    return f"if(regexp_full_match(f[{index}], '[+-]?[0-9]+'), try_cast(f[{index}] AS {sql_type}), NULL)"


def _text_field(index: int) -> str:
    return f"nullif(f[{index}], '')"


def _parse_csv_lines(
    feed: str, id_columns: dict[str, str], text_columns: list[str]
) -> str:
    fields = [
        f"{_integer_field(i, sql_type)} AS {name}"
        for i, (name, sql_type) in enumerate(id_columns.items(), 1)
    ]
    fields += [
        f"{_text_field(i)} AS {name}"
        for i, name in enumerate(text_columns, len(id_columns) + 1)
    ]
    ts_index = len(fields) + 1
    has_invalid_id = " OR ".join(f"{name} IS NULL" for name in id_columns) or "false"
    return f"""(
        SELECT *, CASE WHEN width < {ts_index} THEN 'too_few_fields' WHEN {has_invalid_id} THEN 'bad_id'
                       WHEN ts IS NULL THEN 'bad_time' ELSE 'ok' END AS status
        FROM (SELECT seq, len(f) AS width, {", ".join(fields)},
                     make_timestamp(1000000 * if(regexp_full_match(f[{ts_index}], '[0-9]{{1,10}}'),
                                                 try_cast(f[{ts_index}] AS BIGINT), NULL)) AS ts
              FROM (SELECT seq, string_split(line, ',') AS f
                    FROM landed_lines WHERE feed = '{feed}')))"""


PARSED_LINES = {
    "behavior": _parse_csv_lines(
        "behavior",
        {"user_id": "BIGINT", "item_id": "BIGINT", "category_id": "INT"},
        ["behavior"],
    ),
    "ad_click": _parse_csv_lines(
        "ad_click", {"user_id": "BIGINT", "ad_id": "BIGINT"}, ["province", "city"]
    ),
    "login": _parse_csv_lines("login", {"user_id": "BIGINT"}, ["ip", "event_type"]),
    "order": _parse_csv_lines("order", {"order_id": "BIGINT"}, ["event_type", "tx_id"]),
    "receipt": _parse_csv_lines("receipt", {}, ["tx_id", "pay_channel"]),
    "access": f"""(
        SELECT seq, {_text_field(1)} AS ip, {_text_field(2)} AS user_id, {_text_field(6)} AS http_method,
               {_text_field(7)} AS url, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts,
               CASE WHEN url IS NULL THEN 'too_few_fields'
                    WHEN strftime(ts, '%d/%m/%Y:%H:%M:%S') = f[4] AND year(ts) > 0 THEN 'ok'
                    ELSE 'bad_time' END AS status
        FROM (SELECT seq, string_split(line, ' ') AS f FROM landed_lines WHERE feed = 'access'))""",
}


def valid_lines(feed: str, condition: str = "true") -> str:
    parsed = PARSED_LINES[feed]
    return (
        f"(SELECT * EXCLUDE (status) FROM {parsed} WHERE status = 'ok' AND {condition})"
    )
