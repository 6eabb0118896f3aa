"""Column expressions. Each takes columns and returns a column; none of them starts a job."""
