"""Writers of the monitor's stored tables: pass rates, exports and issue snapshots."""
