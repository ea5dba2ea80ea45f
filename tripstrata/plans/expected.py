"""Independent DuckDB reference SQL that defines each query's expected result for the tests.

``sql/<query>.sql`` can reference the dataset's tables and the shared CTEs listed here.
"""

import re
from importlib.resources import files

_SQL_DIR = files("tripstrata.plans") / "sql"

# CTE name -> (template file in sql/common, relation substituted for its "source" placeholder).
# A CTE may reference those listed above it.
_COMMON_CTES = {
    "export_fields": ("csv_fields", "(SELECT '' AS folder, * FROM trip_lines)"),
    "drop_files": ("csv_files", "drop_lines"),
    "drop_fields": ("csv_fields", "drop_files"),
    "exports": ("text_trips", "export_fields"),
    "inbox_text": ("text_trips", "(SELECT * FROM drop_fields WHERE folder = 'inbox')"),
    "inbox_trips": ("typed_trips", "inbox_text"),
    "winners": ("winning_corrections", "trip_corrections"),
    "corrected": ("corrected_trips", "trips_typed"),
    "audited": ("audit", "trips_text"),
    "audited_exports": ("audit", "exports"),
    "metrics": ("daily_metrics", "audited"),
    "export_metrics": ("daily_metrics", "audited_exports"),
    "lenient": ("lenient_times", "audited"),
    "screened": ("screening", "trips_typed"),
    "screened_inbox": ("screening", "inbox_trips"),
    "screened_feed": ("screening", "(SELECT DISTINCT * FROM trip_feed)"),
    "screened_corrected": ("screening", "corrected"),
}


def queries_with_sql() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        path.name[:-4] for path in _SQL_DIR.iterdir() if path.name.endswith(".sql")
    )


def expected_sql(query_name: str) -> str:
    """Build a query's reference SQL as a single statement, including the CTEs it depends on."""
    sql = f"expected AS (\n{(_SQL_DIR / f'{query_name}.sql').read_text()})"
    for name, (template_name, source) in reversed(_COMMON_CTES.items()):
        if re.search(rf"\b{name}\b", sql):
            body = (_SQL_DIR / "common" / f"{template_name}.sql").read_text()
            sql = (
                f"{name} AS (\n{body.replace('FROM source', f'FROM {source}')}),\n{sql}"
            )
    return f"WITH RECURSIVE {sql}\nSELECT * FROM expected"
