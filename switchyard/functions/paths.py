"""Values derived from object keys: file names, tenants, dates, manifest keys."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchyard.functions.timefmt import date_text


def file_name(path: Column) -> Column:
    """Text after the last ``/``, exactly as stored (no decoding)."""
    return F.substring_index(path, "/", -1)


def tenant_from_path(path: Column) -> Column:
    """``org-N`` for the first ``org_id=N`` segment (N digits, as written), else null."""
    number = F.regexp_extract(path, r"(?:^|/)org_id=(\d+)(?:/|$)", 1)
    return F.when(number != F.lit(""), F.concat(F.lit("org-"), number))


def _segment(path: Column, name: str) -> Column:
    return F.regexp_extract(path, rf"(?:^|/){name}=(\d+)(?:/|$)", 1)


def date_from_path(path: Column, explicit: date | str | None = None, now: datetime | None = None) -> Column:
    """Date from ``year=/month=/day=`` segments, zero-padded.

    An explicit date wins; when the path has no date the UTC date of ``now``
    is the fallback (null when ``now`` is not given).
    """
    if explicit is not None:
        return F.lit(str(explicit)).cast("date")
    year, month, day = _segment(path, "year"), _segment(path, "month"), _segment(path, "day")
    text = F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    from_path = F.when(
        (year != F.lit("")) & (month != F.lit("")) & (day != F.lit("")), F.try_to_date(text, "yyyy-MM-dd")
    )
    fallback = F.lit(date_text(now)).cast("date") if now is not None else F.lit(None).cast("date")
    return F.coalesce(from_path, fallback)


def manifest_location(tag: Column, group: Column, tenant: Column) -> Column:
    """``<tag>/<tenant>.json``, or ``<tag>/<group>/<tenant>.json`` with ``/`` in
    the group turned into ``-`` (only in the key)."""
    return F.concat_ws(
        "/", tag, F.regexp_replace(group, "/", "-"), F.concat(tenant, F.lit(".json"))
    )
