"""cellhour: incident rates under observed conditions, as Spark DataFrame operators.

Located, timestamped incidents (road collisions) are snapped to whole-degree grid
cells and hourly slots, matched to hourly weather observations of the same cell and
hour, and summarised as contingency tables, chi-square tests and rates with
confidence intervals.  The unit counted is the cell-hour, not the incident.
"""

from cellhour.settings import AnalysisWindow, DEFAULT_WINDOW, DEFAULT_HOURS

__all__ = ["AnalysisWindow", "DEFAULT_WINDOW", "DEFAULT_HOURS"]
