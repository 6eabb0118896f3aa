"""Passenger analyses and jobs, built from the generic operators.

Parameter names indicate the pipeline stage of a DataFrame:

- `records`: raw rows, including duplicates
- `passengers`: deduplicated rows, not yet cleaned
- `cleaned`: rows with categorical values normalized and missing values imputed
- `features`: cleaned rows with the derived columns
- `encoded`: the all-numeric, model-ready table
"""
