"""Jobs that write tables: full and gated refreshes, backfills and incremental updates."""
