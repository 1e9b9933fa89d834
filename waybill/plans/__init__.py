"""Multi-step jobs that write tables: loads, rollup refreshes, upserts and maintenance."""
