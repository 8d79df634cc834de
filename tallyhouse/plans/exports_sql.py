"""DuckDB SQL equivalent of the raw table profiling job."""

RAW_TABLE_PROFILE = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, column_name, (cid + 1)::INT AS column_number,
           CASE WHEN type LIKE '%INT%' THEN 'integer'
                WHEN type IN ('FLOAT', 'DOUBLE') THEN 'float'
                WHEN type = 'VARCHAR' THEN 'text'
                ELSE lower(type) END AS column_kind,
           (SELECT count(*) FROM {table}) AS row_count, (count(*) OVER ())::INT AS column_count,
           filled_count, (SELECT count(*) FROM {table}) - filled_count AS null_count
    FROM pragma_table_info('{table}')
    JOIN (
        UNPIVOT (
            SELECT count(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' OR COLUMNS(*)::VARCHAR != 'nan'
                              THEN COLUMNS(*) END)
            FROM {table}
        ) ON COLUMNS(*) INTO NAME column_name VALUE filled_count
    ) ON column_name = name
    """ for table in ("order_rows", "customer_rows", "sheet_rows", "listings"))
