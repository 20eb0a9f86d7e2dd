"""Classification of recorded responses of the target system's create calls."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialbridge import rules

# Each error as text, since a list may hold more than objects.
_BODY_SCHEMA = "array<struct<errors: array<string>>>"
_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def session_expired(body: Column) -> Column:
    """True when the body is a JSON object whose errors list reports an invalid session.

    Checked at any HTTP status: the source also reports expiry inside a 200 body.
    """
    # Read as the only element of a list, because the reader ignores what follows a single object.
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), _BODY_SCHEMA, _READ_OPTIONS)
    hit = F.exists(F.get(parsed, 0)["errors"], lambda e: F.get_json_object(e, "$.type") == rules.INVALID_SESSION_ERROR)
    return F.coalesce((F.size(parsed) == 1) & hit, F.lit(False))


def body_expired(body: str | None) -> bool:
    """``session_expired`` for one answer, where it is needed while sending."""
    try:
        parsed = json.loads(body or "")
    except ValueError:
        return False
    errors = parsed.get("errors") if isinstance(parsed, dict) else None
    return isinstance(errors, list) and any(
        isinstance(e, dict) and e.get("type") == rules.INVALID_SESSION_ERROR for e in errors)


def http_error(status: Column) -> Column:
    """'HTTP <status>'."""
    return F.concat(F.lit("HTTP "), status.cast("string"))


def response_result(status: Column, body: Column, transport_error: Column) -> Column:
    """'SESSION_EXPIRED', the transport error text, 'SUCCESS' or 'HTTP <status>'."""
    return (F.when(session_expired(body), F.lit(rules.SESSION_EXPIRED))
            .when(transport_error.isNotNull(), transport_error)
            .when(status == 200, F.lit(rules.SUCCESS))
            .otherwise(http_error(status)))
