"""Plain Python reference models of the jobs, using row-by-row processing and brute-force search.

This package does not import the library, so the two share no logic or constants. Each model is
named after its job, takes the input tables as lists of dictionaries and returns the expected rows.
"""
