"""Column expressions: time keys, text clean-up and message decoding."""

from murai.functions.payload import decode_payload, extract_json, normalize_json, scrub_newlines
from murai.functions.text import (
    clean_text,
    default_count,
    document_key,
    fold_ascii,
    join_entities,
    strip_html,
    tokens,
)
from murai.functions.time import iso_utc, local_time, parse_created_at, time_keys

__all__ = [
    "clean_text", "decode_payload", "default_count", "document_key", "extract_json", "fold_ascii",
    "iso_utc", "join_entities", "local_time", "normalize_json", "parse_created_at", "scrub_newlines",
    "strip_html", "time_keys", "tokens",
]
