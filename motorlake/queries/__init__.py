"""Ready-made queries: each is a function of a session and a folder of input tables, and returns a DataFrame.

Those that store tables, models or stream progress also take a warehouse. Without one they use a new one in the
cluster's shared folder. ``sql/`` restates the results in plain DuckDB SQL, which the tests compare them with.
"""
