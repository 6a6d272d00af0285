"""Generate names and ids for the entities that an import creates."""

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, concat_ws, lit, md5, overlay, to_json

from slotcast.functions import ColumnOrName, as_column
from slotcast.functions.text import fill_null
from slotcast.functions.times import format_day_first

NO_LECTURER = "Lecturer TBC"
NO_MODULE = "Module TBC"
NAME_SEPARATOR = " - "
EMPTY_GUID = "00000000-0000-0000-0000-000000000000"


def recording_label(modules: ColumnOrName, room: ColumnOrName) -> Column:
    """Format ``modules - room``, the part of a recording's name unaffected by rescheduling."""
    return concat_ws(NAME_SEPARATOR, fill_null(modules, ""), fill_null(room, ""))


def recording_name(
    modules: ColumnOrName, room: ColumnOrName, start: ColumnOrName
) -> Column:
    """Format ``modules - room - local start``, using empty strings for null parts."""
    start_text = fill_null(format_day_first(start), "")
    return concat_ws(NAME_SEPARATOR, recording_label(modules, room), start_text)


def user_key(login: ColumnOrName, domain: str) -> Column:
    """Build the capture service's user key for a login."""
    return concat(lit(f"{domain}//"), login)


def user_email(login: ColumnOrName, domain: str) -> Column:
    """Build the email address for a login."""
    return concat(login, lit(f"@{domain}"))


def stable_id(kind: str, *natural_key: ColumnOrName) -> Column:
    """Derive a deterministic GUID from a natural key, stable across task retries and reruns."""
    parts = array(lit(kind), *(as_column(part).cast("string") for part in natural_key))
    guid = md5(to_json(parts))
    for dash_position in (9, 14, 19, 24):
        guid = overlay(guid, lit("-"), dash_position, 0)
    return guid
