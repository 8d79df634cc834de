"""The order jobs in DuckDB SQL, plus parsing helpers shared with the other SQL modules."""


def number_sql(expr: str) -> str:
    """Build SQL that parses a string as a finite number, or null if invalid."""
    return rf"""
        CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(TRY_CAST({expr} AS DOUBLE))
             THEN TRY_CAST({expr} AS DOUBLE) END"""


def time_sql(expr: str) -> str:
    """Build SQL that parses a day-first or ISO string as a UTC timestamp, or null if invalid."""
    trimmed = f"trim({expr}, ' ')"
    iso_pattern = (
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?"
    )
    return rf"""
        CASE WHEN regexp_full_match({trimmed}, '\d\d?/\d\d?/\d{{4}}( \d\d?:\d\d(:\d\d)?)?')
             THEN try_strptime({trimmed}, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y'])
             WHEN regexp_full_match({trimmed}, '{iso_pattern}')
             THEN try_strptime(replace({trimmed}[:19], 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
                + to_microseconds(rpad(regexp_extract({trimmed}, '\.(\d+)', 1), 6, '0')::INT)
                - to_minutes(CASE WHEN regexp_matches({trimmed}, '[+-]\d\d:\d\d$')
                                  THEN ({trimmed}[-6:-4]::INT * 60 + ({trimmed}[-6] || {trimmed}[-2:])::INT)
                                  ELSE 0 END)
        END"""


TYPED_ORDERS = f"""
    SELECT *, {time_sql("createdat")} AS order_date, {number_sql("totalamount")} AS order_amount,
           (status IS NOT DISTINCT FROM 'CANCELED')::INT AS is_cancelled
    FROM order_rows
"""

DISTINCT_ORDERS = f"SELECT DISTINCT * FROM ({TYPED_ORDERS})"

CLEAN_ORDERS = f"""
    SELECT id AS order_id, customer AS customer_id, order_date, saleschannel AS channel,
           order_amount
    FROM ({TYPED_ORDERS})
    WHERE customer IS NOT NULL
"""

PREVIEW_ORDERS = """
    SELECT (row_number() OVER (ORDER BY id))::INT AS preview_position,
           id, customer, createdat, saleschannel, totalamount, status
    FROM order_rows
    QUALIFY preview_position <= 5
"""

RECOVERED_COMMA_AMOUNTS = rf"""
    SELECT id AS order_id, totalamount AS raw_amount, {number_sql("pointed")} AS recovered_amount
    FROM (
        SELECT *, replace(regexp_replace(totalamount, '[R$.\s\pZ]', '', 'g'), ',', '.') AS pointed
        FROM ({DISTINCT_ORDERS})
    )
    WHERE totalamount IS NOT NULL AND order_amount IS NULL
"""

ORDERS_WITH_CUSTOMERS = """
    SELECT o.* RENAME (id AS id_x, createdat AS createdat_x, updatedat AS updatedat_x,
                       status AS status_x),
           c.* RENAME (id AS id_y, createdat AS createdat_y, updatedat AS updatedat_y,
                       status AS status_y)
    FROM order_rows o LEFT JOIN customer_rows c ON o.customer = c.id
"""

ORDER_AMOUNT_RANKS = f"""
    SELECT order_id, order_amount,
           CASE WHEN order_amount IS NOT NULL
                THEN rank() OVER (ORDER BY order_amount DESC NULLS LAST)
                     + (count(*) OVER (PARTITION BY order_amount) - 1) / 2 END AS amount_rank
    FROM ({CLEAN_ORDERS})
"""


def quintile_edges_sql(column: str) -> str:
    """Build a SQL aggregate for the distinct interpolated quintile edges above the minimum."""
    sorted_values = f"list({column} ORDER BY {column}) FILTER ({column} IS NOT NULL)"
    numerator = f"k * (count({column}) - 1)"
    lower = f"({sorted_values})[{numerator} // 5 + 1]"
    upper = f"({sorted_values})[({numerator} + 4) // 5 + 1]"
    edges = (
        f"[{lower} + ({upper} - {lower}) * ({numerator} % 5 / 5) FOR k IN [1, 2, 3, 4]]"
    )
    return f"[edge FOR edge IN list_distinct({edges}) IF edge > min({column})]"


ORDER_AMOUNT_QUINTILES = f"""
    WITH orders AS ({CLEAN_ORDERS}),
    bounded AS (
        SELECT *, (SELECT {quintile_edges_sql("order_amount")} FROM orders) AS edges FROM orders
    )
    SELECT order_id, order_amount,
           CASE WHEN order_amount IS NOT NULL
                THEN len([edge FOR edge IN edges IF edge < order_amount])::INT END AS amount_bin
    FROM bounded
"""

SORTED_ORDERS = f"""
    SELECT row_number() OVER (ORDER BY order_amount DESC NULLS LAST, order_id) AS sort_position, *
    FROM ({CLEAN_ORDERS})
"""
