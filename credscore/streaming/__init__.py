"""Structured Streaming jobs: latest filings, ratings, financial points and amount quarantine."""

from credscore.streaming.jobs import (
    filing_stream,
    keep_latest_filing,
    keep_quarantine,
    keep_rating,
    streaming_amount_quarantine,
    streaming_final_rating,
    streaming_financial_subtotal,
    streaming_latest_filing,
)

__all__ = [
    "filing_stream",
    "keep_latest_filing",
    "keep_quarantine",
    "keep_rating",
    "streaming_amount_quarantine",
    "streaming_final_rating",
    "streaming_financial_subtotal",
    "streaming_latest_filing",
]
