"""Single-machine, brute-force reference implementations for results that cannot be expressed in SQL.

Each `check_<name>(result, folder)` function validates the named result against any directory of small input tables.
"""
