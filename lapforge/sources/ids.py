"""Id allocation for appended responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def next_ids(responses: DataFrame) -> tuple[int, int]:
    """The next load id and the first free response id, from one aggregate
    over the stored responses. Response ids of a new load are this base plus
    Spark's unique monotonically increasing id, so they never collide with
    stored ones."""
    row = responses.agg(F.max("load_id"), F.max("response_id")).first()
    load_id = (row[0] or 0) + 1
    first_id = (row[1] or 0) + 1
    return load_id, first_id
