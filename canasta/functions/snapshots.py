"""Column expressions about snapshot files and run times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The run id sits between the first '_' and '.json' of a snapshot file name:
# 'combined_2026-03-04_10-30.json' and 'veloz_2026-03-04_10-30.json' both
# belong to run '2026-03-04_10-30'.
RUN_ID_PATTERN = r"^[^_]*_(.*?)\.json"
COMBINED_PREFIX = "combined_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_id(snapshot_file: Column | str = "snapshot_file") -> Column:
    """Run id of a snapshot file name, NULL when the name has no run part."""
    f = _col(snapshot_file)
    return F.when(f.rlike(RUN_ID_PATTERN), F.regexp_extract(f, RUN_ID_PATTERN, 1))


RUN_ID_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}$"


def run_start(run: Column | str = "run_id") -> Column:
    """Local wall-clock start of a run id, as timestamp_ntz (NULL when malformed).

    Parsed straight to timestamp_ntz, so no session time zone or daylight
    saving shift can touch it.
    """
    r = _col(run)
    day, time = F.substring(r, 1, 10), F.translate(F.substring(r, 12, 5), "-", ":")
    # The cast gives NULL for a date that does not exist, such as 30 February.
    return F.when(r.rlike(RUN_ID_SHAPE), F.concat_ws(" ", day, time)).try_cast("timestamp_ntz")


def is_combined(snapshot_file: Column | str = "snapshot_file") -> Column:
    return _col(snapshot_file).startswith(COMBINED_PREFIX)


def week_start(ts: Column | str) -> Column:
    """The Monday on or before the date of ``ts``."""
    return F.date_trunc("week", _col(ts)).cast("date")


def daypart(ts: Column | str) -> Column:
    """'morning' for hours 05–11, 'midday' for 12–17, 'night' otherwise."""
    h = F.hour(_col(ts))
    return F.when((h >= 5) & (h <= 11), "morning").when((h >= 12) & (h <= 17), "midday").otherwise("night")
