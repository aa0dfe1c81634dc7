"""DuckDB SQL reference implementations of the jobs that have exact results.

The queries in ``plans/sql`` and ``streaming/sql`` favour simplicity over scalability. They
document the metrics for analysts, and the tests validate the Spark jobs against them.
"""

from importlib.resources import files

_PACKAGE_ROOT = files("funnelwright")
_TYPED_SOURCES_PATH = _PACKAGE_ROOT / "sources" / "typed_sources.sql"
_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for subpackage in ("plans", "streaming")
    for file in (_PACKAGE_ROOT / subpackage / "sql").iterdir()
}
# These jobs are alternative implementations of the funnel mart, so they share its reference query.
_SQL_FILES |= dict.fromkeys(
    ("bucketed_funnel_conversion", "stream_funnel_conversion"),
    _SQL_FILES["funnel_conversion"],
)


def list_sql_jobs() -> list[str]:
    return sorted(_SQL_FILES)


def wrap_with_typed_sources(query: str) -> str:
    """Wrap a query on the typed tables (``signups``, ``sessions``, etc.) so that it runs against the raw tables."""
    return f"{_TYPED_SOURCES_PATH.read_text('utf-8')}SELECT * FROM (\n{query}\n)"


def get_job_sql(job_name: str) -> str:
    """Return a job's reference query as a single statement. The input tables must be registered under their names."""
    return wrap_with_typed_sources(_SQL_FILES[job_name].read_text("utf-8"))
