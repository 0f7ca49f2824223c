"""End-to-end plans: History, the three alerts, backfill and incremental refresh."""
