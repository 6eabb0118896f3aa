"""Generic DataFrame operators, independent of the passenger data model.

Operators that compute statistics scan their input more than once. If the input is expensive to compute, pass a
stored table or the result of `purser.workspace.stage`.
"""
