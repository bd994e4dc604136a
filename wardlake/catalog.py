"""Register an existing lakehouse's tables in a new session's catalog for SQL access."""

from wardlake.incremental.merging import get_gold_log, get_silver_log
from wardlake.incremental.restating import KPI_HISTORY, get_mart_log
from wardlake.plans.encounter_context import ENCOUNTER_CONTEXT
from wardlake.plans.full_run import TABLES
from wardlake.plans.landing import MALFORMED_LINES
from wardlake.plans.marts import ROLLUPS
from wardlake.plans.patient_history import DIM_PATIENT_HISTORY
from wardlake.plans.quarantine import QUARANTINE
from wardlake.plans.star import GOLD
from wardlake.sources.feeds import FEEDS
from wardlake.storage.change_log import ChangeLog
from wardlake.storage.lakehouse import WriterKind, Lakehouse
from wardlake.streaming.encounters import MONTHLY_COST_BY_TYPE
from wardlake.streaming.monitoring import DAILY_OBSERVATION_COUNTS


def register_tables(lake: Lakehouse) -> None:
    """Register every existing table in the catalog as `<layer>.<table>`.

    Jobs register the tables they write, so this is only needed without a persistent metastore.
    """
    for table in (
        *TABLES,
        *QUARANTINE.values(),
        MALFORMED_LINES,
        DIM_PATIENT_HISTORY,
        ENCOUNTER_CONTEXT,
    ):
        if lake.exists(table):
            lake.register(table)

    change_logs = [
        *[get_silver_log(lake, feed) for feed in FEEDS],
        *[get_gold_log(lake, feed) for feed in GOLD],
        *[get_mart_log(lake, mart.table) for mart in (*ROLLUPS, MONTHLY_COST_BY_TYPE)],
        get_mart_log(lake, KPI_HISTORY),
        ChangeLog(lake, DAILY_OBSERVATION_COUNTS, WriterKind.STREAMS),
    ]
    for log in change_logs:
        if log.steps:
            log.publish()
