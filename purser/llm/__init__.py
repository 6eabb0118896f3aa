"""Text corpus preparation for language-model training: archives, filters, deduplication, mixing and token files.

Each operator is a function of DataFrames; `purser.llm.queries` binds them to the tables in a data directory. Operators
select only the columns they need, so extra input columns never cause name collisions. Nothing else in Purser imports
this package.
"""
