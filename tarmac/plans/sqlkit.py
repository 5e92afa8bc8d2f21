"""DuckDB SQL snippets for the reference queries that test the Spark jobs.

Each helper returns SQL text for one column expression, mirroring one
parsing or cleaning rule of the warehouse. Aggregated means are computed
with scaled integers so half-way values round exactly as decimal
arithmetic does.
"""

from __future__ import annotations

NUMBER_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MONTH_FIRST_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{1,2})$"


def raw(c: str) -> str:
    """The value, NULL where the feed wrote the NULL marker."""
    return f"(CASE WHEN {c} = '\\N' THEN NULL ELSE {c} END)"


def t(c: str) -> str:
    """Trimmed text (spaces only)."""
    return f"trim({raw(c)}, ' ')"


def blank(c: str) -> str:
    return f"({t(c)} IS NULL OR {t(c)} = '')"


def to_int(c: str) -> str:
    v = t(c)
    return (
        f"(CASE WHEN regexp_full_match({v}, '{NUMBER_RE}') "
        f"THEN TRY_CAST(regexp_replace(regexp_replace({v}, '[.].*$', ''), '^[+-]?$', '0') AS INTEGER) END)"
    )


def to_dec(c: str, p: int, s: int) -> str:
    v = t(c)
    return f"(CASE WHEN regexp_full_match({v}, '{NUMBER_RE}') THEN TRY_CAST({v} AS DECIMAL({p},{s})) END)"


def flag(c: str) -> str:
    return f"(CASE WHEN upper({t(c)}) = 'TRUE' THEN 1 ELSE 0 END)::TINYINT"


def to_ts(c: str, first_chars: int | None = None) -> str:
    v = t(c) if first_chars is None else f"substr({t(c)}, 1, {first_chars})"
    return f"(CASE WHEN regexp_full_match({v}, '{TS_RE}') THEN TRY_STRPTIME({v}, '%Y-%m-%d %H:%M:%S') END)"


def to_date(c: str) -> str:
    v = t(c)
    return f"(CASE WHEN regexp_full_match({v}, '{DATE_RE}') THEN TRY_STRPTIME({v}, '%Y-%m-%d')::DATE END)"


def month_first_ts(c: str) -> str:
    v = t(c)

    def g(i: int) -> str:
        return f"CAST(regexp_extract({v}, '{MONTH_FIRST_RE}', {i}) AS INTEGER)"

    year = f"(CASE WHEN {g(3)} >= 70 THEN 1900 + {g(3)} ELSE 2000 + {g(3)} END)"
    text = f"printf('%04d-%02d-%02d %02d:%02d:00', {year}, {g(1)}, {g(2)}, {g(4)}, {g(5)})"
    return (
        f"(CASE WHEN regexp_full_match({v}, '{MONTH_FIRST_RE}') "
        f"THEN TRY_STRPTIME({text}, '%Y-%m-%d %H:%M:%S') END)"
    )


def least_or_null(a: str, b: str) -> str:
    return f"(CASE WHEN ({a}) IS NULL OR ({b}) IS NULL THEN NULL ELSE least({a}, {b}) END)"


def minutes(a: str, b: str) -> str:
    """Whole minutes from a to b."""
    return f"CAST(date_sub('minute', {a}, {b}) AS INTEGER)"


def hours(a: str, b: str) -> str:
    return f"CAST(date_sub('hour', {a}, {b}) AS INTEGER)"


def years(a: str, b: str) -> str:
    """Completed years from a to b (month, day and time compared)."""
    a_ts, b_ts = f"CAST({a} AS TIMESTAMP)", f"CAST({b} AS TIMESTAMP)"

    def forward(x: str, y: str) -> str:
        return (
            f"(year({y}) - year({x}) - CASE WHEN strftime({y}, '%m%d%H%M%S') < strftime({x}, '%m%d%H%M%S') "
            f"THEN 1 ELSE 0 END)"
        )

    return f"(CASE WHEN {b_ts} >= {a_ts} THEN {forward(a_ts, b_ts)} ELSE -{forward(b_ts, a_ts)} END)"


def round_div(num: str, den: str) -> str:
    """num / den rounded half away from zero, for integer num and positive integer den."""
    return f"(sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))))"


def mean_decimal(col: str, in_scale: int, out_scale: int, out_type: str, over: str = "") -> str:
    """avg(col) rounded half up to out_scale, exactly, for a decimal col with in_scale places.

    With ``over`` (a window clause such as ``OVER (PARTITION BY k)``) it is a window mean.
    """
    scaled_sum = f"sum(CAST(({col}) * {10 ** in_scale} AS HUGEINT)) {over}"
    count = f"count({col}) {over}"
    num = f"({scaled_sum} * {10 ** out_scale})"
    den = f"({count} * {10 ** in_scale})"
    unit = f"0.{'0' * (out_scale - 1)}1" if out_scale > 0 else "1"
    return f"CAST(CAST({round_div(num, den)} AS DECIMAL(38,0)) * {unit} AS {out_type})"


def ts_lit(v: str) -> str:
    return f"TIMESTAMP '{v}'"


def add_minutes(ts: str, n: str) -> str:
    return f"({ts} + to_minutes(CAST({n} AS BIGINT)))"


def draw(seed: int, tag: str, name: str, lo: int, hi: int) -> str:
    h = f"CAST(('0x' || substr(md5(concat_ws('|', '{seed}', {tag}, '{name}')), 1, 8)) AS BIGINT)"
    return f"CAST({lo} + ({h} % {hi - lo + 1}) AS INTEGER)"
