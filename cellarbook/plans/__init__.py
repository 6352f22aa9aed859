"""Multi-step plans: the nightly batch, restartable publishing, backfills and incremental upserts."""
