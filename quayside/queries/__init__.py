"""Every job and report as a function of a session and a folder of landed tables.

A query that stands for a load runs the real job against a trial warehouse in the shared checkpoint
folder and returns what the job stored. The landed tables are never changed.

Beside each module, `<module>_sql.py` states the same results independently in DuckDB's SQL.
"""
