"""The jobs. Each takes a session and the folder of raw tables, and returns its main result.

Jobs that store tables, models or reports take an ``output_dir`` as well. Beside each module, a
``*_sql`` module states the same results in plain DuckDB SQL, which the tests compare them with.
"""
