"""Load, build and query a lakehouse of health-record feeds."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake.catalog import register_tables
from wardlake.identity import documents, similarity
from wardlake.incremental.jobs import run_incremental
from wardlake.models import claim_cost, readmission, segments
from wardlake.plans import encounter_context, landing, patient_history
from wardlake.plans.bronze import BRONZE, load_bronze, records_per_file
from wardlake.plans.full_run import run_full, table_counts
from wardlake.plans.gold import build_gold, reconcile_facts
from wardlake.plans.marts import build_marts
from wardlake.plans.quarantine import quarantine_rejected_rows
from wardlake.plans.retention import purge_expired_patients
from wardlake.plans.silver import build_silver
from wardlake.plans.star import Calendar
from wardlake.reports import (
    costs,
    kpis,
    observations,
    patients,
    population,
    quality,
    stays,
)
from wardlake.session import create_session
from wardlake.sources.csv_files import CsvFiles
from wardlake.sources.deliveries import open_source
from wardlake.sources.feeds import FEEDS, FeedSource
from wardlake.storage.lakehouse import FILE_FORMATS, Lakehouse
from wardlake.streaming import encounters, monitoring
from wardlake.streaming.ingest import ingest_feed

REPORTS = {
    "headline-totals": kpis.headline_totals,
    "encounters-by-type": kpis.encounters_by_type,
    "cost-by-type": kpis.cost_by_type,
    "top-conditions": kpis.top_conditions,
    "top-medications": kpis.top_medications,
    "top-procedures": kpis.top_procedures,
    "top-patients-by-expenses": kpis.top_patients_by_expenses,
    "top-patients-by-encounters": kpis.top_patients_by_encounters,
    "monthly-encounters": kpis.monthly_encounters,
    "yearly-encounters": kpis.yearly_encounters,
    "patient-demographics": kpis.patient_demographics,
    "duplicate-ids": quality.duplicate_ids,
    "orphan-counts": quality.orphan_counts,
    "early-rows": quality.early_rows,
    "column-completeness": quality.column_completeness,
    "encounter-links": quality.encounter_links,
    "date-coverage": quality.date_coverage,
    "implausible-encounters": quality.implausible_encounters,
    "relationship-preview": quality.relationship_preview,
    "patient-changes": patient_history.detect_changes,
    "landed-headers": landing.check_headers,
    "cost-breakdown": costs.cost_breakdown,
    "cost-cube": costs.cost_cube,
    "cost-percentiles": costs.cost_percentiles,
    "payer-coverage": costs.payer_coverage,
    "readmissions": stays.readmissions,
    "daily-census": stays.daily_census,
    "patient-summary": patients.patient_summary,
    "medication-episodes": patients.medication_episodes,
    "condition-prevalence": population.condition_prevalence,
    "condition-pairs": population.condition_pairs,
    "immunization-coverage": population.immunization_coverage,
    "value-statistics": observations.value_statistics,
    "latest-results": observations.latest_results,
    "patients-per-observation": observations.patients_per_observation,
    "identity-groups": documents.identity_groups,
    "proposed-matches": similarity.propose_matches,
    "expected-costs": claim_cost.expected_costs,
    "readmission-risks": readmission.readmission_risks,
    "usage-segments": segments.usage_segments,
}

STREAMS = {
    "encounters": encounters.keep_silver_encounters,
    "monthly-cost": encounters.keep_monthly_cost,
    "observation-counts": monitoring.keep_daily_observation_counts,
}

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

ARGUMENTS = {
    "source": {"help": "folder of CSV deliveries or Parquet extracts"},
    "lake": {"help": "root folder of the lakehouse"},
    "successor": {"help": "root folder of the new lakehouse that takes its place"},
    "folder": {"help": "a lakehouse, or deliveries to cleanse on the fly"},
    "lines": {"help": "folder that holds landing_lines.parquet"},
    "statement": {"help": "Spark SQL over bronze.*, silver.*, gold.* and analytics.*"},
    "feed": {"choices": FEEDS_BY_NAME},
    "report": {"choices": REPORTS, "metavar": "report", "help": "one of %(choices)s"},
    "stream": {"choices": STREAMS},
    "--batch-id": {
        "help": "load only this delivery; needed for plain <feed>.csv files"
    },
    "--ignore-headers": {
        "action": "store_true",
        "help": "bind CSV fields by position, whatever the header says",
    },
    "--line-breaks": {
        "action": "store_true",
        "help": "CSV values may hold line breaks; a file is then one task",
    },
    "--drop-resent": {
        "action": "store_true",
        "help": "count a row once if later deliveries bring it again",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "default": Calendar.first_day,
        "help": "of the date dimension",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "default": Calendar.last_day,
        "help": "of the date dimension",
    },
    "--all-years": {
        "action": "store_true",
        "help": "let the date dimension span the years of all encounters instead",
    },
    "--died-before": {
        "type": date.fromisoformat,
        "required": True,
        "help": "erase who died before this day",
    },
    "--every": {
        "help": "keep running and look for new files this often, such as '5 minutes'"
    },
    "--master": {"help": "Spark master, unless spark-submit sets it"},
    "--namespace-prefix": {
        "default": "",
        "help": "put before the layer names in the catalog",
    },
    "--file-format": {
        "choices": FILE_FORMATS,
        "default": FILE_FORMATS[0],
        "help": "of the stored tables",
    },
    "--output": {
        "help": "write the whole result as Parquet to this new folder instead of showing it"
    },
    "--rows": {
        "type": int,
        "default": 50,
        "help": "how many rows of the result to show",
    },
}

_INGEST_ARGS = ("source", "lake", "--ignore-headers", "--line-breaks")
_DATE_RANGE_ARGS = ("--first-day", "--last-day")
_COMMON_ARGS = ("--master", "--namespace-prefix", "--file-format", "--output", "--rows")


class Commands:
    """CLI subcommands. Each method's docstring is its help text, and its result is displayed or written."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.given = args

    def run(self) -> DataFrame:
        """Load source batches and rebuild silver, gold and the marts."""
        return run_full(
            self.spark,
            self._source(),
            self._lake(),
            self.given.batch_id,
            self._calendar(),
            self.given.drop_resent,
        )

    def increment(self) -> DataFrame:
        """Incrementally load new batches through all layers."""
        return run_incremental(
            self.spark,
            self._source(),
            self._lake(),
            self.given.batch_id,
            self._calendar(),
        )

    def bronze(self) -> DataFrame:
        """Load source batches into bronze."""
        return load_bronze(self._lake(), self._source(), self.given.batch_id)

    def silver(self) -> DataFrame:
        """Rebuild silver from bronze and validate it."""
        return build_silver(self._lake(), drop_resent=self.given.drop_resent)

    def gold(self) -> DataFrame:
        """Rebuild the star schema from silver."""
        return build_gold(self._lake(), self._calendar())

    def marts(self) -> DataFrame:
        """Rebuild the marts from gold."""
        return build_marts(self._lake())

    def quarantine(self) -> DataFrame:
        """Quarantine the bronze rows rejected by cleansing, with their rejection reasons."""
        return quarantine_rejected_rows(self.spark, self._lake(), self._lake())

    def purge(self) -> DataFrame:
        """Write a new lakehouse that excludes patients whose retention period has expired."""
        args = self.given
        target_lake = self._lake(self.given.successor)
        return purge_expired_patients(
            self.spark,
            self._lake(),
            target_lake,
            args.died_before,
            self._calendar(),
            args.drop_resent,
        )

    def history(self) -> DataFrame:
        """Rebuild the versioned patient dimension from bronze."""
        return patient_history.build_patient_history(
            self.spark, self._lake(), self._lake()
        )

    def context(self) -> DataFrame:
        """Store each patient's clinical state at the start of each encounter."""
        return encounter_context.build_encounter_context(
            self.spark, self._lake(), self._lake()
        )

    def screen(self) -> DataFrame:
        """Quarantine landed lines that do not match their feed's schema."""
        return landing.quarantine_malformed_lines(
            self.spark, self.given.lines, self._lake()
        )

    def ingest(self) -> DataFrame:
        """Stream one feed's files into bronze."""
        feed = FEEDS_BY_NAME[self.given.feed]
        return ingest_feed(
            self.spark, self._source(), self._lake(), self.given.every, feed
        )

    def stream(self) -> DataFrame:
        """Stream incoming files into a silver table or a mart."""
        return STREAMS[self.given.stream](
            self.spark, self._source(), self._lake(), self.given.every
        )

    def tables(self) -> DataFrame:
        """Count the rows of every table."""
        return table_counts(self._lake())

    def loads(self) -> DataFrame:
        """Count a feed's bronze rows per batch, day and source file."""
        return records_per_file(
            self._lake().read(BRONZE[FEEDS_BY_NAME[self.given.feed]])
        )

    def reconcile(self) -> DataFrame:
        """Reconcile the fact tables against silver and the patient dimension."""
        return reconcile_facts(self._lake())

    def report(self) -> DataFrame:
        """Run a report or a model."""
        lake = self._lake(self.given.folder)
        return REPORTS[self.given.report](
            self.spark, lake if lake.has_layers() else self.given.folder
        )

    def sql(self) -> DataFrame:
        """Query the stored tables."""
        register_tables(self._lake())
        return self.spark.sql(self.given.statement)

    def _source(self) -> FeedSource:
        if self.given.ignore_headers or self.given.line_breaks:
            return CsvFiles(
                self.spark,
                self.given.source,
                not self.given.ignore_headers,
                self.given.line_breaks,
            )
        return open_source(self.spark, self.given.source)

    def _lake(self, root: str | None = None) -> Lakehouse:
        prefix = self.given.namespace_prefix
        file_format = self.given.file_format
        return Lakehouse(
            self.spark,
            root or self.given.lake,
            namespace_prefix=prefix,
            file_format=file_format,
        )

    def _calendar(self) -> Calendar | None:
        return (
            None
            if getattr(self.given, "all_years", False)
            else Calendar(self.given.first_day, self.given.last_day)
        )


# Maps each subcommand to the arguments it accepts.
COMMANDS: dict[Callable[[Commands], DataFrame], tuple[str, ...]] = {
    Commands.run: (
        *_INGEST_ARGS,
        "--batch-id",
        "--drop-resent",
        *_DATE_RANGE_ARGS,
        "--all-years",
    ),
    Commands.increment: (*_INGEST_ARGS, "--batch-id", *_DATE_RANGE_ARGS),
    Commands.bronze: (*_INGEST_ARGS, "--batch-id"),
    Commands.silver: ("lake", "--drop-resent"),
    Commands.gold: ("lake", *_DATE_RANGE_ARGS, "--all-years"),
    Commands.marts: ("lake",),
    Commands.quarantine: ("lake",),
    Commands.purge: (
        "lake",
        "successor",
        "--died-before",
        "--drop-resent",
        *_DATE_RANGE_ARGS,
        "--all-years",
    ),
    Commands.history: ("lake",),
    Commands.context: ("lake",),
    Commands.screen: ("lines", "lake"),
    Commands.ingest: ("feed", *_INGEST_ARGS, "--every"),
    Commands.stream: ("stream", *_INGEST_ARGS, "--every"),
    Commands.tables: ("lake",),
    Commands.loads: ("feed", "lake"),
    Commands.reconcile: ("lake",),
    Commands.report: ("report", "folder"),
    Commands.sql: ("lake", "statement"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in (*arg_names, *_COMMON_ARGS):
            subparser.add_argument(name, **ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result_df = args.command(Commands(create_session(args.master), args))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)
