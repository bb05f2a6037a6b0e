"""DuckDB SQL fragments for the reference SQL that states what a query returns.

The reference SQL of each query is written for DuckDB over the same tables,
registered as views under their table names. Rounding there must agree with
``canasta.functions.numeric``: exact integer sums, then half away from zero.
DuckDB errors on division by zero, so every ratio is guarded.
"""

from __future__ import annotations

# Unicode white space spelled out (RE2 and Java both read this class).
WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def ratio(num: str, den: str, digits: int) -> str:
    """num / den rounded half away from zero to ``digits`` decimals, as DOUBLE."""
    scale = 10**digits
    return (
        f"(CASE WHEN ({den}) > 0 THEN sign({num}) * ((2 * abs({num}) * {scale} + ({den})) "
        f"// (2 * ({den}))) / {float(scale)} END)"
    )


def money_mean(col: str, cond: str | None = None) -> str:
    """Mean money to cents as DECIMAL(12,2); ``cond`` restricts the rows."""
    v = col if cond is None else f"CASE WHEN {cond} THEN {col} END"
    s = f"CAST(sum(CAST(({v}) * 100 AS BIGINT)) AS BIGINT)"
    n = f"count({v})"
    return (
        f"CAST(CAST(CASE WHEN {n} > 0 THEN sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) END "
        f"AS DECIMAL(20,0)) / 100 AS DECIMAL(12,2))"
    )


def pct(cond: str, den: str, digits: int = 1) -> str:
    return ratio(f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) * 100", den, digits)


def eta_mean(cond: str | None = None, digits: int = 1) -> str:
    s = "(CAST(estimated_delivery_min AS BIGINT) + estimated_delivery_max)"
    if cond is not None:
        s = f"CASE WHEN {cond} THEN {s} END"
    return ratio(f"CAST(sum({s}) AS BIGINT)", f"count({s}) * 2", digits)


def exact_mean(col: str) -> str:
    return f"CAST(sum({col}) AS DOUBLE) / nullif(count({col}), 0)"


RUN_ID = r"regexp_extract(snapshot_file, '^[^_]*_(.*?)\.json', 1)"

# Keep one row per (run, platform, address, product): greatest timestamp, then
# smallest snapshot file.
CELL_ROWS = f"""
cell_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, {RUN_ID} AS run_id,
           row_number() OVER (PARTITION BY {RUN_ID}, platform, address_id, product_id
                              ORDER BY timestamp DESC, snapshot_file ASC) AS rn
    FROM observations) WHERE rn = 1
),
usable AS (
  SELECT * FROM cell_rows
  WHERE restaurant_available AND scrape_status <> 'error'
    AND platform IN (SELECT platform FROM platforms)
)"""
