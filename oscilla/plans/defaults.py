"""Default parameters of the jobs: the service's indicator settings and the
fixed run times that make repeated runs comparable."""

from __future__ import annotations

from datetime import datetime

# Service settings: %K window, EMA span, the two CCI windows, heal bars, EMA tolerance.
K_LEN = 9
D_LEN = 3
CCI_SHORT = 3
CCI_LONG = 9
HEAL_BUCKETS = 2
TOL = 1e-3

# Run time of refresh-style jobs (UTC wall clock), inside the forming 6h bar of the last day.
AS_OF = datetime(2025, 7, 6, 21, 0, 0)
# Processing-time stamp of a backfill run (UTC).
RUN_TIME = datetime(2025, 7, 7, 0, 0, 0)
# Previous run of an incremental bar refresh (UTC).
PREVIOUS_RUN = datetime(2025, 7, 4, 0, 0, 0)
