"""Entry points for all analyses and jobs. Each takes `(spark, data_dir)` and reads its tables from that folder.

Jobs that write also take an `output` folder. Rerunning with the same folder overwrites or resumes the earlier
output; if it is omitted, the job writes to a new location in the shared folder.

Each module has a `<module>_sql` counterpart with equivalent DuckDB SQL, which the tests use as the reference.
"""
