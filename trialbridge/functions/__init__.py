"""Column functions: white space, nested cells, partner labels, responses."""

from trialbridge.functions.nested import decode_name_list, literal_to_json, organization_names, partner_label
from trialbridge.functions.responses import response_result, session_expired
from trialbridge.functions.text import (
    WHITESPACE,
    blank_sentinels,
    clean,
    csv_field,
    email_key,
    is_blank,
    nonblank_tokens,
    quoted_list,
    split_tokens,
    strip_ws,
)

__all__ = [
    "WHITESPACE", "blank_sentinels", "clean", "csv_field", "decode_name_list", "email_key", "is_blank",
    "literal_to_json", "nonblank_tokens", "organization_names", "partner_label", "quoted_list",
    "response_result", "session_expired", "split_tokens", "strip_ws",
]
