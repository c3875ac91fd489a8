"""Named jobs over a lake root: each takes (spark, root) and returns a DataFrame.

Each job reads its tables from ``root`` (one Parquet table per name), pins
the session to UTC, and builds one plan from the operators. Where a job's
result can be stated in plain SQL, the SQL sits beside it as a constant.
"""
