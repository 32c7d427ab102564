"""Default parameters for the built-in queries."""

from datetime import UTC, datetime

DEFAULT_REPORT_TS = datetime(2024, 6, 30, tzinfo=UTC)
DEFAULT_REPORT_DATE = DEFAULT_REPORT_TS.date()
TARGET_MODEL = "emb-v2"
TARGET_DIM = 64
