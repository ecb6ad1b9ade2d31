"""Reference DuckDB SQL for the reports, used to test the Spark implementations. Written for clarity rather than speed."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

BENCHMARK_CONTAMINATION_SQL = (_SQL_DIR / "benchmark_contamination.sql").read_text(
    encoding="utf-8"
)
NEAR_DUPLICATE_GROUPS_SQL = (_SQL_DIR / "near_duplicate_groups.sql").read_text(
    encoding="utf-8"
)
QUALITY_VERDICTS_SQL = (_SQL_DIR / "quality_verdicts.sql").read_text(encoding="utf-8")
