"""Default query parameters. Dates and timestamps are fixed so that results are reproducible."""

from datetime import UTC, date, datetime

BUCKET_URI = "gs://raw-zone.example"
REPOSITORY_URL = "https://code.example/team/reviews"

AS_OF = date(2026, 5, 1)
DAYS_BACK = 30
RANK_LIMIT = 10
TARGET_LIMIT = 50

LOADED_AT = datetime(2026, 5, 15, tzinfo=UTC)
MERGE_CUTOFF = datetime(2026, 4, 1, tzinfo=UTC)
RESTAGE_CUTOFF = datetime(2026, 4, 25, tzinfo=UTC)
STALE_BEFORE = datetime(2026, 4, 1, tzinfo=UTC)
