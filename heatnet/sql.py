"""Reference SQL (DuckDB dialect) that states what some queries return.

Each statement reads the input tables as views named after them and is kept
beside the plan it describes; the tests compare the Spark query of the same
name with it.
"""

from heatnet.plans.audit import ERP_MATCH_AUDIT_SQL
from heatnet.plans.failure import REQUEST_STATUS_SQL
from heatnet.plans.network import BREAK_POINTS_SQL, DEVICE_POINTS_SQL, SECTION_ENDPOINTS_SQL, TRACED_SECTIONS_SQL
from heatnet.plans.reports import REPORT_CLASSES_SQL

ORACLES: dict[str, str] = {
    "scan_sections": TRACED_SECTIONS_SQL,
    "scan_devices": DEVICE_POINTS_SQL,
    "arc_endpoints": SECTION_ENDPOINTS_SQL,
    "break_points": BREAK_POINTS_SQL,
    "request_cleaning": REQUEST_STATUS_SQL,
    "report_classes": REPORT_CLASSES_SQL,
    "erp_match_audit": ERP_MATCH_AUDIT_SQL,
}
