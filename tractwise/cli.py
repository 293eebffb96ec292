"""Command-line interface with a subcommand for each job and one for running named queries."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tractwise.catalog import all_queries
from tractwise.errors import DataQualityError
from tractwise.plans.dashboard.publish import publish_dashboard
from tractwise.plans.dataset import Dataset
from tractwise.plans.ingest import applications, demographics, gazetteer, markets
from tractwise.plans.maintenance import editions, exports, incremental, reloads
from tractwise.plans.marts import transform
from tractwise.plans.marts.denials import MIN_APPLICATIONS
from tractwise.plans.marts.refresh import run_refresh
from tractwise.plans.marts.scoring import ScoreWeights
from tractwise.schemas import RAW_APPLICATIONS
from tractwise.session import build_session
from tractwise.sources import extracts, responses
from tractwise.sources.scratch import scratch_scope
from tractwise.sources.warehouse import Warehouse
from tractwise.streaming.applications import ApplicationStream, DenialStream
from tractwise.streaming.job import read_input_stream
from tractwise.streaming.monitoring import DownloadAlerts, LandingMonitor
from tractwise.streaming.survey import SurveyStream


class Invocation:
    """A command's options and inputs. Raw files take precedence over the tables in ``--data``."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def warehouse(self) -> Warehouse:
        """Return the warehouse that the command reads from and writes to."""
        return Warehouse(self.spark, self.options.warehouse, self.options.database)

    def table(self, name: str) -> DataFrame:
        """Read an input table from ``--data``."""
        if not self.options.data:
            raise FileNotFoundError(
                f"name a folder with {name}.parquet in --data, or plain files"
            )
        return Dataset(self.spark, self.options.data).table(name)

    def extract_lines(self) -> DataFrame:
        """Read the lines of the application files to load."""
        if self.options.extract_files:
            return extracts.read_file_lines(self.spark, self.options.extract_files)
        return applications.select_lines_to_load(self.table("application_extracts"))

    def responses(self) -> DataFrame:
        """Read the survey API responses."""
        if self.options.response_files:
            return responses.read_response_files(
                self.spark, self.options.response_files
            )
        return self.table("survey_responses")

    def market_list(self) -> DataFrame:
        """Read the target markets as string columns."""
        if self.options.market_file:
            return markets.read_market_list(self.spark, self.options.market_file)
        return self.table("market_lookup")

    def states(self) -> DataFrame:
        """Return the states to load tracts for."""
        if self.options.market_file:
            return markets.get_market_states(self.market_list())
        return self.table("target_states")

    def gazetteer(self) -> DataFrame:
        """Read the tract centroids as string columns."""
        if self.options.gazetteer_file:
            return gazetteer.read_gazetteer(self.spark, self.options.gazetteer_file)
        return self.table("tract_gazetteer")


STREAMS = {
    "applications": lambda ctx: ApplicationStream(ctx.warehouse()),
    "denials": lambda ctx: DenialStream(
        ctx.warehouse(), markets.build_market_lookup(ctx.market_list())
    ),
    "demographics": lambda ctx: SurveyStream(ctx.warehouse(), ctx.states()),
    "monitor": lambda ctx: LandingMonitor(ctx.warehouse()),
    "alerts": lambda ctx: DownloadAlerts(ctx.warehouse()),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for invalid or missing data."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query_fn in all_queries().items():
            print(f"{name:34} {inspect.getdoc(query_fn).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with scratch_scope():
            options.command(Invocation(spark, options))
    except (DataQualityError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _query(ctx: Invocation) -> None:
    """Run a named query on a folder of tables."""
    result_df = all_queries()[ctx.options.name](ctx.spark, ctx.options.data)
    if ctx.options.output:
        result_df.write.parquet(ctx.options.output)
    else:
        result_df.show(ctx.options.rows)


def _load_applications(ctx: Invocation) -> None:
    """Load landed application files into the raw table, overwriting the years they cover."""
    warehouse, options = ctx.warehouse(), ctx.options
    applications.load_applications(
        warehouse, ctx.extract_lines(), options.year, options.strict
    )
    report_df = applications.build_row_count_report(
        warehouse.read(applications.FILE_COUNTS_TABLE)
    )
    report_df.orderBy("file_name", "request_year").show(truncate=False)


def _append_applications(ctx: Invocation) -> None:
    """Append landed application files to the raw table without deduplicating."""
    records_df = extracts.parse_full_records(ctx.extract_lines())
    reloads.append_applications(ctx.warehouse(), RAW_APPLICATIONS, records_df).show()


def _reload_applications(ctx: Invocation) -> None:
    """Overwrite only the years and markets of the raw table that appear in the landed files."""
    records_df = extracts.parse_full_records(ctx.extract_lines())
    reloads.reload_slices(ctx.warehouse(), RAW_APPLICATIONS, records_df).filter(
        "replaced"
    ).show()


def _load_demographics(ctx: Invocation) -> None:
    """Overwrite the raw tract table with the landed survey responses."""
    validation_flags = ctx.options.strict, ctx.options.allow_missing_states
    demographics.load_demographics(
        ctx.warehouse(), ctx.responses(), ctx.states(), *validation_flags
    )


def _merge_demographics(ctx: Invocation) -> None:
    """Upsert a newer survey edition into the raw tract table without deleting rows."""
    records_df = demographics.parse_tract_records(ctx.responses(), ctx.states())
    editions.upsert_edition(ctx.warehouse(), records_df).groupBy(
        "change_type"
    ).count().show()


def _add_delivery(ctx: Invocation) -> None:
    """Incrementally update the denial mart from landed files. Idempotent per delivery id."""
    warehouse = ctx.warehouse()
    lookup_df = markets.build_market_lookup(ctx.market_list())
    if warehouse.exists(RAW_APPLICATIONS) and not warehouse.exists(
        incremental.INCREMENTAL_COUNTS_TABLE
    ):
        existing_df = warehouse.read(RAW_APPLICATIONS)
        incremental.add_delivery(warehouse, RAW_APPLICATIONS, existing_df, lookup_df)
    records_df = (
        ctx.extract_lines()
        .filter(extracts.is_valid_record())
        .select(*extracts.record_columns())
    )
    incremental.add_delivery(warehouse, ctx.options.delivery_id, records_df, lookup_df)
    incremental.publish_mart(warehouse)


def _transform(ctx: Invocation) -> None:
    """Load the market list and rebuild the staging views and both marts."""
    warehouse, options = ctx.warehouse(), ctx.options
    weights = ScoreWeights(*options.weights)
    transform.run_transform(
        warehouse, ctx.market_list(), options.minimum, weights, options.strict
    )
    transform.describe_relations(warehouse).show(truncate=False)


def _check_coverage(ctx: Invocation) -> None:
    """Fail if a target market has no row in the denial mart."""
    missing_df = transform.check_coverage(ctx.warehouse())
    if not missing_df.isEmpty():
        missing_df.show(truncate=False)
        raise DataQualityError("some target markets are missing from the denial mart")


def _refresh(ctx: Invocation) -> None:
    """Run both loads and the transform, resuming from where this run id last stopped."""
    inputs = ctx.extract_lines(), ctx.responses(), ctx.states(), ctx.market_list()
    validation_flags = ctx.options.strict, ctx.options.allow_missing_states
    run_refresh(ctx.warehouse(), ctx.options.run_id, *inputs, *validation_flags)


def _publish(ctx: Invocation) -> None:
    """Write the dashboard's four reports from the stored scores."""
    centroids_df = gazetteer.centroids(ctx.gazetteer())
    print(publish_dashboard(ctx.warehouse(), centroids_df, ctx.options.metro).folder)


def _export(ctx: Invocation) -> None:
    """Export decided home purchase applications as CSV, partitioned by year and target market."""
    raw_df = ctx.warehouse().read(RAW_APPLICATIONS)
    markets_df = markets.filter_valid_markets(ctx.market_list())
    export_df = exports.filter_applications(raw_df, markets_df, ctx.options.year)
    max_partitions = exports.count_possible_slices(markets_df, ctx.options.year)
    print(exports.export_applications(export_df, ctx.options.target, max_partitions))


def _stream(ctx: Invocation) -> None:
    """Update a table from a stream of Parquet files of landed extracts or survey responses."""
    options = ctx.options
    job = STREAMS[options.job](ctx)
    stream_df = read_input_stream(
        ctx.spark, options.arrivals, job.source, options.files_per_batch
    )
    job.start(stream_df, options.interval).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tractwise", description="Mortgage analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Describe the named queries.").set_defaults(
        command=None
    )

    def add_command(
        name: str,
        handler: Callable[[Invocation], None],
        *parents: argparse.ArgumentParser,
    ):
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("--data", required=True, help="folder of input tables")
    query_parser.add_argument(
        "--output", help="new folder for the result as Parquet; default: print it"
    )
    query_parser.add_argument("--rows", type=int, default=20, help="rows to print")

    job_opts = _build_job_options_parser()
    strict_opts = argparse.ArgumentParser(add_help=False)
    strict_opts.add_argument("--strict", action="store_true", help="fail on bad input")
    survey_opts = argparse.ArgumentParser(add_help=False)
    survey_opts.add_argument(
        "--allow-missing-states",
        action="store_true",
        help="load even if a state has no records",
    )

    load_parser = add_command(
        "load-applications", _load_applications, job_opts, strict_opts
    )
    load_parser.add_argument(
        "--year", type=int, nargs="+", help="years to load; default: all"
    )
    add_command("append-applications", _append_applications, job_opts)
    add_command("reload-applications", _reload_applications, job_opts)
    add_command(
        "load-demographics", _load_demographics, job_opts, strict_opts, survey_opts
    )
    add_command("merge-demographics", _merge_demographics, job_opts)
    add_command("add-delivery", _add_delivery, job_opts).add_argument(
        "--delivery-id", required=True
    )

    transform_parser = add_command("transform", _transform, job_opts, strict_opts)
    transform_parser.add_argument(
        "--minimum", type=int, default=MIN_APPLICATIONS, help="per tract"
    )
    transform_parser.add_argument(
        "--weights",
        type=float,
        nargs=4,
        default=(),
        help="denial, collateral, volume, minority",
    )
    add_command("check-coverage", _check_coverage, job_opts)
    add_command("refresh", _refresh, job_opts, strict_opts, survey_opts).add_argument(
        "--run-id", required=True
    )
    add_command("publish", _publish, job_opts).add_argument(
        "--metro", help="one metro; default: all"
    )

    export_parser = add_command("export", _export, job_opts)
    export_parser.add_argument("--year", type=int, nargs="+", required=True)
    export_parser.add_argument(
        "--target", required=True, help="folder that holds the exports"
    )

    stream_parser = add_command("stream", _stream, job_opts)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("--arrivals", required=True, help="folder to watch")
    stream_parser.add_argument("--files-per-batch", type=int, default=1000)
    stream_parser.add_argument(
        "--interval", help="such as '5 minutes'; default: catch up and stop"
    )
    return parser


def _build_job_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    parser.add_argument(
        "--database", default="tractwise", help="their database in the catalog"
    )
    input_group = parser.add_argument_group("inputs")
    input_group.add_argument("--data", help="folder of input tables")
    input_group.add_argument(
        "--extract-files", help="CSV files named *_<year>_<market>*"
    )
    input_group.add_argument(
        "--response-files", help="JSON files named *_<state code>*"
    )
    input_group.add_argument(
        "--market-file", help="CSV of target markets; it also sets the states"
    )
    input_group.add_argument("--gazetteer-file", help="tab-separated tract centres")
    return parser
