"""Reference SQL for the jobs, written for DuckDB over the stored tables.

Each ``sql/<name>.sql`` file states what one job returns as a plain query over
the tables (``meter_readings``, ``meters``, ...) and over the results of the jobs
it builds on. ``reference_sql(name)`` inlines those as common table expressions,
so the text runs on its own against views named like the tables. The tests run
it and compare with the Spark job.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DIR = Path(__file__).with_name("sql")

# Results each reference query reads besides the tables; the rest read the clean readings.
DEPENDS: dict[str, tuple[str, ...]] = {
    "current_readings": (),
    "clean_meter_readings": ("current_readings",),
    "duplicate_audit": (),
    "sanity_check": (),
    "missing_runs": ("current_readings",),
    "label_runs": ("current_readings",),
    "time_weighted_interpolation": ("current_readings",),
    "missing_value_profile": ("current_readings",),
    "daily_missing_readings": ("current_readings",),
    "worst_missing_days": ("current_readings",),
    "readings_preview": ("current_readings",),
    "month_completeness": ("clean_meter_readings",),
    "latest_complete_month": ("month_completeness",),
    "meter_quality_scorecard": ("clean_meter_readings", "month_completeness"),
    "load_shift_scenarios": ("circuit_peak_share",),
    "savings_by_year": ("circuit_peak_share",),
    "tou_after_load_shift": ("annual_bills", "circuit_peak_share"),
    "fleet_tou_savings_top": ("fleet_tariff_bills",),
    "report_requests_resolved": ("latest_complete_month",),
    "report_days": ("clean_meter_readings",),
    "daily_breakdown": ("report_requests_resolved", "report_days"),
    "daily_cost": ("report_requests_resolved", "report_days"),
    "daily_with_totals": ("report_requests_resolved", "report_days"),
    "monthly_report": ("report_requests_resolved", "report_days"),
    "monthly_report_hourly": ("report_requests_resolved",),
    "fleet_monthly_summary": ("latest_complete_month", "report_days"),
    "dashboard_selection": ("clean_meter_readings",),
    "dashboard_daily_energy": ("dashboard_selection",),
    "dashboard_kpis": ("dashboard_daily_energy",),
    "dashboard_load_curve": ("dashboard_selection",),
    "dashboard_circuit_shares": ("dashboard_selection",),
    "dashboard_day_type_curve": ("dashboard_selection",),
    "export_lines_parsed": (),
    "ingest_raw_exports": ("export_lines_parsed",),
    "ingest_rejected_lines": ("export_lines_parsed",),
    "export_load_log": ("ingest_raw_exports", "ingest_rejected_lines"),
    "revenue_statement": ("fleet_tariff_bills",),
}


def _depends(name: str) -> tuple[str, ...]:
    return DEPENDS.get(name, ("clean_meter_readings",))


@cache
def _text(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def _closure(name: str, seen: list[str]) -> None:
    for dep in _depends(name):
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """Self-contained DuckDB SQL for job ``name``."""
    deps: list[str] = []
    _closure(name, deps)
    body = _text(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
