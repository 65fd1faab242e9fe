"""Validation of user-facing parameters."""

from __future__ import annotations

import datetime as dt
import re

_ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_since(since: dt.date | str | None) -> dt.date | None:
    """An optional start date: a date, an ISO 'YYYY-MM-DD' text, or None/''.

    Anything else raises ``ValueError`` before any work starts.
    """
    if since is None:
        return None
    if isinstance(since, dt.datetime):
        raise ValueError(f"since must be a date, not a timestamp: {since!r}")
    if isinstance(since, dt.date):
        return since
    if isinstance(since, str):
        text = since.strip()
        if text == "":
            return None
        if _ISO_DATE.match(text):
            return dt.date.fromisoformat(text)
    raise ValueError(f"since must be an ISO date (YYYY-MM-DD), got {since!r}")


def check_limit(limit: int, upper: int | None = None) -> int:
    """A row limit of at least 1 and, if given, at most ``upper``."""
    if isinstance(limit, bool) or not isinstance(limit, int):
        raise ValueError(f"limit must be an integer, got {limit!r}")
    if limit < 1 or (upper is not None and limit > upper):
        bound = f"1 to {upper}" if upper is not None else "at least 1"
        raise ValueError(f"limit must be {bound}, got {limit}")
    return limit


def check_min_votes(min_votes: int) -> int:
    """A vote threshold of zero or more."""
    if isinstance(min_votes, bool) or not isinstance(min_votes, int) or min_votes < 0:
        raise ValueError(f"min_votes must be a non-negative integer, got {min_votes!r}")
    return min_votes
