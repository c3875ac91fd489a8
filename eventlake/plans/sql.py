"""SQL fragments shared by the jobs' SQL statements of what they compute (DuckDB dialect)."""

from __future__ import annotations


def iso_instant(col: str) -> str:
    """DuckDB expression: strict ISO-8601 text to a UTC timestamp, NULL when not a full valid instant."""
    zone = f"regexp_extract({col}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', 1)"
    sign = f"CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END"
    hh = f"CAST(substr({zone}, 2, 2) AS INTEGER)"
    mm = f"CAST(substr({zone}, 5, 2) AS INTEGER)"
    offset = f"CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE {sign} * ({hh} * 60 + {mm}) END"
    zone_ok = f"({zone} IN ('', 'Z') OR ({mm} < 60 AND {hh} * 60 + {mm} <= 1080))"
    frac = f"left(rpad(regexp_extract({col}, '^.{{19}}[.]([0-9]+)', 1), 9, '0'), 6)"
    local = f"try_cast(substr({col}, 1, 10) || ' ' || substr({col}, 12, 8) || '.' || {frac} AS TIMESTAMP)"
    pattern = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
    return (
        f"(CASE WHEN regexp_full_match({col}, '{pattern}') AND {zone_ok} "
        f"THEN {local} - to_minutes(CAST({offset} AS BIGINT)) END)"
    )


def bronze_view(table: str = "landed_views") -> str:
    """DuckDB: landed bronze rows plus their parsed event time."""
    return f"SELECT *, {iso_instant('event_timestamp')} AS event_time FROM {table}"


def _byte(hexcol: str, pos: str) -> str:
    return f"CAST(('0x' || substr({hexcol}, 2 * ({pos}) - 1, 2)) AS INTEGER)"


def avro_fields(table: str, fields: list[tuple[str, str]], start: int = 6, strict: bool = False) -> str:
    """DuckDB query: ``table`` plus the Avro fields read from ``value`` at byte ``start``.

    Adds ``__ok`` and one column per field, NULL unless ``__ok``. Leniently,
    ``__ok`` means all fields were read completely and later bytes are
    ignored; strictly, the fields must also end exactly at the last byte and
    every text must be valid UTF-8.
    """
    steps = [f"s0 AS (SELECT *, hex(value) AS __h, octet_length(value) AS __len, "
             f"CASE WHEN value IS NOT NULL THEN {start} END AS __p0 FROM {table})"]
    for i, (name, typ) in enumerate(fields):
        p = f"__p{i}"
        bs = (f"list_transform(range(10), lambda k: CASE WHEN {p} + k <= __len THEN {_byte('__h', f'{p} + k')} END)")
        steps.append(f"b{i} AS (SELECT *, {bs} AS __bs{i} FROM {'s' + str(i)})")
        n = (f"CASE WHEN list_position(list_transform(__bs{i}, lambda b: b < 128), true) < 10 "
             f"THEN list_position(list_transform(__bs{i}, lambda b: b < 128), true) "
             f"WHEN __bs{i}[10] < 2 THEN 10 END")
        steps.append(f"n{i} AS (SELECT *, {n} AS __n{i} FROM b{i})")
        raw = f"list_sum(list_transform(range(__n{i}), lambda k: CAST(__bs{i}[k + 1] & 127 AS HUGEINT) << (7 * k)))"
        zig = f"CAST(CASE WHEN {raw} % 2 = 0 THEN {raw} // 2 ELSE -({raw} // 2) - 1 END AS BIGINT)"
        steps.append(f"x{i} AS (SELECT *, CASE WHEN __n{i} IS NOT NULL THEN {zig} END AS __x{i} FROM n{i})")
        if typ == "long":
            nxt = f"CASE WHEN __n{i} IS NOT NULL THEN {p} + __n{i} END"
            steps.append(f"s{i + 1} AS (SELECT *, {nxt} AS __p{i + 1}, __x{i} AS __v{i} FROM x{i})")
        else:
            fits = f"__n{i} IS NOT NULL AND __x{i} >= 0 AND __x{i} <= __len - {p} - __n{i} + 1"
            nxt = f"CASE WHEN {fits} THEN {p} + __n{i} + __x{i} END"
            text = f"CASE WHEN {fits} THEN substr(__h, 2 * ({p} + __n{i}) - 1, 2 * __x{i}) END"
            steps.append(f"s{i + 1} AS (SELECT *, {nxt} AS __p{i + 1}, {text} AS __v{i} FROM x{i})")
    last = len(fields)
    ok = f"__p{last} IS NOT NULL"
    if strict:
        ok = f"({ok} AND __p{last} = __len + 1"
        for i, (_, typ) in enumerate(fields):
            if typ == "string":
                ok += f" AND try(decode(unhex(__v{i}))) IS NOT NULL"
        ok += ")"
    steps.append(f"done AS (SELECT *, coalesce({ok}, false) AS __ok FROM s{last})")
    cols = []
    for i, (name, typ) in enumerate(fields):
        if typ == "long":
            cols.append(f"CASE WHEN __ok THEN __v{i} END AS {name}")
        else:
            cols.append(f"CASE WHEN __ok THEN try(decode(unhex(__v{i}))) END AS {name}")
    return "WITH " + ",\n".join(steps) + "\nSELECT *, " + ", ".join(cols) + " FROM done"


def delivery_marks(bronze_sql: str) -> str:
    """DuckDB CTEs over bronze rows: silver, hourly deliveries, watermarks and each row's late verdict.

    ``judged`` holds silver rows with an event time, their window start
    ``ws`` and ``late`` (window end at or before the previous delivery's
    watermark); ``marks`` holds the watermark after each delivery.
    """
    return f"""
silver AS (SELECT *, time_bucket(INTERVAL 1 HOUR, kafka_timestamp) AS delivery
           FROM ({bronze_sql}) b WHERE product_id IS NOT NULL),
per AS (SELECT delivery, max(event_time) AS mx FROM silver GROUP BY delivery),
marks AS (SELECT delivery, max(mx) OVER (ORDER BY delivery) - INTERVAL 1 MINUTE AS watermark FROM per),
bars AS (SELECT delivery, watermark, lag(watermark) OVER (ORDER BY delivery) AS late_before FROM marks),
judged AS (SELECT s.*, date_trunc('minute', s.event_time) AS ws,
                  coalesce(date_trunc('minute', s.event_time) + INTERVAL 1 MINUTE <= b.late_before, false) AS late
           FROM silver s JOIN bars b USING (delivery) WHERE s.event_time IS NOT NULL)"""


def closed_windows(bronze_sql: str, keys: tuple[str, ...] = ()) -> str:
    """DuckDB: what the watermarked append-mode gold stream emits over hourly deliveries."""
    key_cols = "".join(f", {k}" for k in keys)
    return f"""
WITH {delivery_marks(bronze_sql)}
SELECT ws AS window_start, ws + INTERVAL 1 MINUTE AS window_end{key_cols}, count(*) AS "count"
FROM judged WHERE NOT late GROUP BY ws{key_cols}
HAVING ws + INTERVAL 1 MINUTE <= (SELECT max(watermark) FROM marks)
"""
