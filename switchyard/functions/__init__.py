"""Column functions shared by the operators.

Every function here maps ``Column`` arguments to a ``Column`` and stays
inside the JVM (and whole-stage code generation), except
:func:`remove_accents` and :func:`render_json_template`, which are
Arrow-batched Python helpers because Spark has no built-in for them.
"""

from switchyard.functions.text import WHITE_SPACE, remove_accents, strip_whitespace, uppercase
from switchyard.functions.jsonvalues import (
    array_field,
    is_json_true,
    is_object,
    json_kind,
    json_text,
    nonempty_string,
)
from switchyard.functions.timefmt import ISO_DATETIME, to_utc_timestamp, timestamp_text, date_text
from switchyard.functions.paths import file_name, tenant_from_path, date_from_path, manifest_location
from switchyard.functions.hashing import concat_hash, surrogate_key
from switchyard.functions.templates import fill_text, render_json_template, render_template_text

__all__ = [
    "WHITE_SPACE",
    "array_field", "is_json_true", "is_object", "json_kind", "json_text", "nonempty_string",
    "ISO_DATETIME", "timestamp_text", "date_text",
    "file_name", "manifest_location",
    "surrogate_key",
    
    "fill_text", "render_template_text", "render_json_template",
]
