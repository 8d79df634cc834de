"""The matrix jobs in DuckDB SQL."""

GROUP_MATRIX_REPORT = """
    WITH counts AS (SELECT *, total - passed AS failed FROM study_groups),
    matrix AS (
        SELECT unnest(['total', 'passed', 'failed']) AS row_label, group_name AS col_label,
               unnest([total, passed, failed]) AS cell_value
        FROM counts
    )
    SELECT 'matrix' AS result_name, * FROM matrix
    UNION ALL
    SELECT 'transposed', col_label, row_label, cell_value FROM matrix
    UNION ALL
    SELECT 'row_sum', unnest(['total', 'passed', 'failed']), '',
           unnest([coalesce(s, 0)::BIGINT FOR s IN [sum(total), sum(passed), sum(failed)]])
    FROM counts
    UNION ALL
    SELECT 'col_sum', '', col_label, coalesce(sum(cell_value), 0)::BIGINT
    FROM matrix GROUP BY col_label
    UNION ALL
    SELECT 'doubled', 'passed', group_name, 2 * passed FROM counts
    UNION ALL
    SELECT 'dot', '', '', coalesce(sum(passed * failed), 0)::BIGINT FROM counts
"""

PASS_LINE = """
    WITH line AS (
        SELECT regr_intercept(passed, total) AS intercept, regr_slope(passed, total) AS slope
        FROM study_groups
        WHERE passed IS NOT NULL
        HAVING min(total) < max(total)
    )
    SELECT group_name, total, passed, intercept + slope * total AS predicted_passed, intercept,
           slope, intercept + slope * 200 AS predicted_at_200
    FROM (
        SELECT *, (SELECT intercept FROM line) AS intercept, (SELECT slope FROM line) AS slope
        FROM study_groups
    )
"""

_CELLS_CTE = """
    WITH cells AS (
        SELECT matrix_name, row_label, col_label, sum(cell_value) AS cell_value
        FROM matrix_cells
        WHERE isfinite(cell_value)
        GROUP BY ALL
    ),
    enrolled AS (SELECT * FROM cells WHERE matrix_name = 'enrolled'),
    approved AS (SELECT * FROM cells WHERE matrix_name = 'approved'),
    credits AS (SELECT * FROM cells WHERE matrix_name = 'credits')
"""

MATRIX_DIFFERENCE = f"""
    {_CELLS_CTE}
    SELECT row_label, col_label, e.cell_value AS enrolled, a.cell_value AS approved,
           e.cell_value - a.cell_value AS failed
    FROM enrolled e FULL JOIN approved a USING (row_label, col_label)
"""

MATRIX_ROW_DOTS = f"""
    {_CELLS_CTE}
    SELECT row_label, count(*) AS shared_columns,
           sum(a.cell_value * (e.cell_value - a.cell_value)) AS dot_product
    FROM enrolled e JOIN approved a USING (row_label, col_label)
    GROUP BY row_label
"""

MATRIX_TRANSPOSE = f"""
    {_CELLS_CTE}
    SELECT matrix_name, cells.col_label AS row_label, cells.row_label AS col_label, cell_value
    FROM cells
"""

MATRIX_MARGINS = f"""
    {_CELLS_CTE}
    SELECT matrix_name, 'row' AS axis, row_label AS axis_label, count(*) AS cell_count,
           sum(cell_value) AS cell_sum
    FROM cells GROUP BY ALL
    UNION ALL
    SELECT matrix_name, 'column', col_label, count(*), sum(cell_value) FROM cells GROUP BY ALL
"""

MATRIX_PRODUCT = f"""
    {_CELLS_CTE}
    SELECT a.row_label, c.col_label, sum(a.cell_value * c.cell_value) AS cell_value
    FROM approved a JOIN credits c ON c.row_label = a.col_label
    GROUP BY ALL
"""
