"""DuckDB statements that state the expected result of the relational operators.

Each operator module keeps its statement beside the code as a constant that
reads a clean_trips relation; over_clean_trips binds that relation to the
cleaning statement over the raw trip_records table, so the statement runs over
the same raw tables as the Spark job.
"""

from pathlib import Path

CLEAN_TRIPS_SQL = (Path(__file__).with_name("clean_trips.sql")).read_text()
PARSED_TRIPS_SQL = (Path(__file__).with_name("parsed_trips.sql")).read_text()


def over_clean_trips(statement: str) -> str:
    """The statement with clean_trips (and parsed_trips, every raw row with its rule) defined from trip_records."""
    body = statement.strip()
    relations = f"clean_trips AS ({CLEAN_TRIPS_SQL}),\nparsed_trips AS ({PARSED_TRIPS_SQL})"
    if body.upper().startswith("WITH "):
        return f"WITH {relations},\n{body[5:]}"
    return f"WITH {relations}\n{body}"
