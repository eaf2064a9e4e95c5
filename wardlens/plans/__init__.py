"""Jobs and queries over the warehouse.

Each public query function takes a session and the warehouse (``root``: a
folder holding ``<table>.parquet``, or a ``Warehouse`` handle such as one over
catalog tables) and returns a DataFrame; job functions also write their result.  The builders they share take and return
DataFrames, so they can be reused over catalog tables or test rows.
"""
