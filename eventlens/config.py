"""Rule settings, finding classes and the alias table.

The values below define what the audit reports: class and action strings,
the alias table, the bot terms, the PII key hints and patterns. They are kept
as plain literals so that Catalyst folds them into the plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Optional

# Finding classes in report rank order, with the action each one recommends.
CLASSES: tuple[tuple[str, str], ...] = (
    ("MALFORMED_JSON", "quarantine"),
    ("SCHEMA_DRIFT", "canonicalise_then_validate_required_fields"),
    ("MISSING_REQUIRED_FIELDS", "reject_unless_trusted_enrichment_exists"),
    ("IMPOSSIBLE_TIMESTAMPS", "reject_unless_trusted_clock_correction_applies"),
    ("FUTURE_TIMESTAMPS", "reject_unless_trusted_clock_correction_applies"),
    ("STALE_EVENT", "review"),
    ("DUPLICATE_EVENTS", "retain_first_seen_event_and_quarantine_duplicate"),
    ("BOT_TRAFFIC", "increase_bot_score"),
    ("PII_IN_PROPERTIES", "redact"),
    ("PRIVACY_REQUEST_EVENTS", "route_to_privacy_workflow"),
)
CLASS_NAMES = tuple(c for c, _ in CLASSES)
ACTION = dict(CLASSES)
RANK = {c: i for i, c in enumerate(CLASS_NAMES)}

MALFORMED = "MALFORMED_JSON"
DRIFT = "SCHEMA_DRIFT"
MISSING = "MISSING_REQUIRED_FIELDS"
IMPOSSIBLE = "IMPOSSIBLE_TIMESTAMPS"
FUTURE = "FUTURE_TIMESTAMPS"
STALE = "STALE_EVENT"
DUPLICATE = "DUPLICATE_EVENTS"
BOT = "BOT_TRAFFIC"
PII = "PII_IN_PROPERTIES"
PRIVACY = "PRIVACY_REQUEST_EVENTS"

# Required envelope fields, in the order they are checked and reported.
REQUIRED_FIELDS: tuple[str, ...] = ("event_id", "type", "received_at", "tenant_id")

# Known alias names of each canonical field, in table order (the order drift is reported in).
FIELD_ALIASES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("ts", ("timestamp", "event_time", "event_ts")),
    ("received_at", ("received", "ingested_at", "processed_at")),
    ("event_id", ("id", "eventID", "eventId")),
    ("tenant_id", ("tenantId", "org_id")),
    ("type", ("eventType", "event_type")),
    ("user_id", ("userId", "user")),
    ("anonymous_id", ("anonId", "anon_id")),
    ("properties", ("props", "payload")),
    ("path", ("page_path", "pathname")),
    ("referrer", ("ref", "referer")),
    ("user_agent", ("userAgent", "ua")),
)
ALIASES = dict(FIELD_ALIASES)
ALL_ALIASES: tuple[str, ...] = tuple(a for _, names in FIELD_ALIASES for a in names)

# Case-insensitive substrings that mark scanners and bots, searched in this order.
BOT_TERMS: tuple[str, ...] = (
    "scanner", "bot", "crawler", "spider", "scraper", "headless", "phantom",
    "selenium", "puppeteer", "nikto", "sqlmap", "nmap", "masscan", "zgrab",
)

# Property key names that indicate personal data, and the kind each indicates.
PII_KEY_HINTS: tuple[tuple[str, str], ...] = (
    ("email", "email"), ("contact_email", "email"), ("mail", "email"), ("e_mail", "email"),
    ("phone", "phone"), ("phone_number", "phone"), ("mobile", "phone"), ("tel", "phone"),
    ("ssn", "ssn"),
    ("national_id", "national_id"),
)
PII_KINDS: tuple[str, ...] = ("email", "phone", "ssn", "national_id")

# Value patterns for personal data (Java regex; (?U) makes \d and \s Unicode-aware).
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE_PATTERN = r"(?U)(?:\+?\d{1,2}[\s.-]?)?\(?\d{3}\)?[\s.-]?\d{3}[\s.-]?\d{4}"

# The e-mail pattern as searched: a match can only begin where a run of
# local-part characters begins (a match starting inside a run implies one at the
# run's start, further left), so the look-behind changes no match and keeps the
# search linear on long texts without '@' matches.
EMAIL_SEARCH = r"(?<![A-Za-z0-9._%+-])" + EMAIL_PATTERN

# The phone pattern as searched: what it may begin with is optional, so a text holds a match exactly
# if it holds one without that, which a search finds much sooner.
PHONE_SEARCH = r"(?U)\d{3}\)?[\s.-]?\d{3}[\s.-]?\d{4}"

REDACTED = "[REDACTED]"

# White space removed when trimming, matching Python's str.strip().
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

SECOND_US = 1_000_000


@dataclass(frozen=True)
class Rules:
    """Settings of the audit and cleaning rules.

    skew_tolerance_s: client time may run this far ahead of server time.
    future_threshold_s: beyond this, an ahead client time is FUTURE rather than IMPOSSIBLE.
    stale_tolerance_s: lateness that makes an event stale; None switches the check off.
    burst_count / burst_window_s: more than burst_count page views within burst_window_s.
    duplicate_scope: 'tenant' groups ids by (tenant_id, event_id); 'global' by event_id.
    """

    skew_tolerance_s: float = 5
    future_threshold_s: float = 24 * 3600
    stale_tolerance_s: Optional[float] = None
    burst_count: int = 3
    burst_window_s: float = 1
    duplicate_scope: str = "tenant"
    bot_terms: tuple[str, ...] = field(default=BOT_TERMS)

    @property
    def skew_tolerance_us(self) -> int:
        return int(round(self.skew_tolerance_s * SECOND_US))

    @property
    def future_threshold_us(self) -> int:
        return int(round(self.future_threshold_s * SECOND_US))

    @property
    def stale_tolerance_us(self) -> Optional[int]:
        if self.stale_tolerance_s is None:
            return None
        return int(round(self.stale_tolerance_s * SECOND_US))

    @property
    def burst_window_us(self) -> int:
        return int(round(self.burst_window_s * SECOND_US))


DEFAULT_RULES = Rules()
