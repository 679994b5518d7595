"""Run settings with the defaults the usage job uses."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Scope of the access logs: a request is in scope when its path contains this
# text, and the prefix is removed (once, at the start) before matching the
# path with the asset inventory.
DEFAULT_LOG_SCOPE = "site/"

# Scope of the asset inventory: keys that contain this text are kept; the
# empty text keeps every key.
DEFAULT_ASSET_SCOPE = ""

# Placeholders for the asset host that mark a template as loading assets.
DEFAULT_SEARCH_TERMS = ("CDN_URL", "CDN_HOST")

# Parts of the user agents of crawlers, probes and scripts.
DEFAULT_BOT_TERMS = ("bot", "crawler", "probe", "curl/", "python-requests")


@dataclass(frozen=True)
class UsageSettings:
    """Parameters of a usage run.

    ``only_day`` restricts the failures and totals of a run to one UTC day;
    the history still receives every request.
    """

    log_scope: str = DEFAULT_LOG_SCOPE
    asset_scope: str = DEFAULT_ASSET_SCOPE
    only_day: date | None = None
