"""Table operators of the monitor: each takes and returns DataFrames."""
