"""DataFrame transformations. They are independent of storage paths and write only scratch tables.

Unless documented otherwise, `ratings` and `movies` must be clean: one row per user-movie pair or per movie.
"""
