"""Command-line interface. Run `python -m jobsieve --help` for usage."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from jobsieve.config import DEFAULT_CONFIG, load_config
from jobsieve.operators.integrity import IntegrityError
from jobsieve.operators.site_boilerplate import MIN_PERCENT, MIN_POSTINGS
from jobsieve.plans import collect, curate, landing, publish, refresh, setup
from jobsieve.queries import audits, collection, curation, learned, market, streams
from jobsieve.session import build_session
from jobsieve.sources.dictionary import load_dictionary
from jobsieve.sources.landed import read_export, read_landed, spread, stream_landed
from jobsieve.sources.schemas import POSTINGS, RUNS, STORE_SCHEMAS, TAGS
from jobsieve.sources.snapshots import ConcurrentChange, Snapshot
from jobsieve.sources.store import Store
from jobsieve.streaming import ingest, monitors

Reports = Mapping[str, DataFrame]

QUERIES: Mapping[str, Callable[..., DataFrame]] = {
    name: function
    for module in (collection, curation, market, audits, streams, learned)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each stream to its source table.
STREAMS = {
    "api": "api_pages",
    "board": "listing_pages",
    "texts": "page_fetches",
    "fetch-health": "page_fetches",
    "skill-demand": "api_results",
    "spells": "api_results",
    "alerts": POSTINGS,
}

_TAGGING_OPTIONS = ("--config", "--dictionary")
_THRESHOLDS = ("min_words", "min_repeats", "stale_days")

_ARGUMENTS = {
    "store": {"help": "folder of the store"},
    "landing": {"help": "folder where the input lands"},
    "downloads": {"help": "folder of downloaded posting pages"},
    "output": {"help": "folder to publish to"},
    "target": {
        "help": "the store for api, board and texts; an output folder for the others"
    },
    "stream": {"choices": STREAMS},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name that 'queries' lists",
    },
    "data": {"help": "a store, or a folder with the inputs as <table>.parquet"},
    "folder": {"help": "a store or an output folder"},
    "table": {
        "nargs": "?",
        "help": "without one, the folders of all tables are listed",
    },
    "--jobs": {"help": "exported postings to load"},
    "--job-skills": {"help": "exported tags to load"},
    "--scrape-log": {"help": "exported run log to load"},
    "--in-place": {
        "action": "store_true",
        "help": "use the exported Parquet where it lies",
    },
    "--retry": {
        "action": "store_true",
        "help": "read searches again from their first bad page",
    },
    "--board": {"help": "folder of landed job-board pages"},
    "--format": {
        "default": "parquet",
        "help": "file format of the input (default: parquet)",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day to take as today (default: today)",
    },
    "--config": {"type": Path, "help": "TOML file with rules of your own"},
    "--dictionary": {
        "help": "Parquet table of skill patterns, instead of the standard ones"
    },
    "--min-words": {"type": int, "help": "a description with fewer words is vague"},
    "--min-repeats": {"type": int, "help": "posting one title this often is spam"},
    "--stale-days": {"type": int, "help": "an older posting is stale"},
    "--min-postings": {
        "type": int,
        "default": MIN_POSTINGS,
        "help": "postings a phrase needs",
    },
    "--min-percent": {
        "type": float,
        "default": MIN_PERCENT,
        "help": "share of its host it needs",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--files-per-batch": {
        "type": int,
        "help": "the most files that one micro-batch takes",
    },
    "--write": {"help": "write the result as Parquet to this new folder"},
}

_COMMANDS: dict[str, tuple[Callable, tuple[str, ...]]] = {}


def _command(*arguments: str) -> Callable[[Callable], Callable]:
    def register(method: Callable) -> Callable:
        _COMMANDS[method.__name__.replace("_", "-")] = (method, arguments)
        return method

    return register


class Commands:
    """CLI handlers, one method per subcommand. Each returns the tables to display."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark, self.args = spark, args
        options = {
            name: value for name, value in vars(args).items() if value is not None
        }
        config = load_config(args.config) if "config" in options else DEFAULT_CONFIG
        thresholds = {name: options[name] for name in _THRESHOLDS if name in options}
        self.config = replace(config, quality=replace(config.quality, **thresholds))
        if "dictionary" in options:
            patterns = read_landed(spark, "skill_patterns", args.dictionary)
            self.config = replace(self.config, dictionary=load_dictionary(patterns))
        self.dictionary = self.config.dictionary
        self.as_of = options.get("as_of", datetime.now(UTC).date())

    @property
    def store(self) -> Store:
        return Store.open(self.spark, self.args.store)

    def landed(self, table: str, path: str) -> DataFrame:
        return read_landed(self.spark, table, path, self.args.format)

    @_command(
        "store", "--jobs", "--job-skills", "--scrape-log", "--in-place", "--format"
    )
    def setup(self) -> None:
        """Create a store, either empty or from exported tables."""
        paths = {
            name: path
            for name in (POSTINGS, TAGS, RUNS)
            if (path := getattr(self.args, name))
        }
        if self.args.in_place:
            setup.adopt_tables(self.spark, self.args.store, paths)
        else:
            tables = {
                name: read_export(self.spark, paths[name], self.args.format)
                for name in paths
            }
            setup.setup_store(self.spark, self.args.store, tables)

    @_command("store", "landing", "--format", "--retry", *_TAGGING_OPTIONS)
    def collect_api(self) -> Reports:
        """Ingest new postings from landed search pages."""
        options = self.dictionary, self.args.format, self.args.retry
        return collect.collect_api(self.store, self.args.landing, *options).reports

    @_command("store", "landing", "--format", *_TAGGING_OPTIONS)
    def collect_board(self) -> Reports:
        """Ingest new postings from landed job-board pages."""
        args = self.args
        return collect.collect_board(
            self.store, args.landing, self.dictionary, args.format
        ).reports

    @_command("store", "landing", "--format", *_TAGGING_OPTIONS)
    def collect_feed(self) -> Reports:
        """Ingest new postings from a decoded search feed."""
        results = self.landed("api_results", self.args.landing)
        return collect.collect_feed(self.store, results, self.dictionary).reports

    @_command("landing", "output", "--format")
    def audit_searches(self) -> Reports:
        """Publish the outcome of each landed search and the searches to retry."""
        pages = spread(self.landed("api_pages", self.args.landing))
        return landing.publish_search_audit(pages, self.args.output)

    @_command("landing", "output", "--format")
    def history(self) -> Reports:
        """Merge a decoded search feed into each posting's text and salary history."""
        results = self.landed("api_results", self.args.landing)
        return landing.update_history(results, self.args.output)

    @_command(
        "store", "--as-of", "--config", "--min-words", "--min-repeats", "--stale-days"
    )
    def validate(self) -> Reports:
        """Flag every posting as likely spam, vague, stale or clean."""
        return curate.validate(self.store, self.as_of, self.config.quality).reports

    @_command("store", "output", "--config")
    def fetch_list(self) -> Reports:
        """Publish the postings whose pages should be downloaded."""
        return publish.publish_fetch_list(
            self.store, self.args.output, self.config.pages
        ).reports

    @_command("store", "downloads", "--format", "--config")
    def recover(self) -> Reports:
        """Merge full descriptions from downloaded pages."""
        downloads = spread(self.landed("page_fetches", self.args.downloads))
        return curate.recover_full_texts(
            self.store, downloads, self.config.pages
        ).reports

    @_command(
        "downloads", "output", "--min-postings", "--min-percent", "--format", "--config"
    )
    def boilerplate(self) -> Reports:
        """Publish site boilerplate phrases and how often they appear in descriptions."""
        args = self.args
        downloads = spread(self.landed("page_fetches", args.downloads))
        thresholds = args.min_postings, args.min_percent
        return landing.publish_boilerplate(
            downloads, args.output, *thresholds, self.config.pages
        )

    @_command("store", *_TAGGING_OPTIONS)
    def retag(self) -> Reports:
        """Re-tag clean postings using the best available text."""
        return curate.retag(self.store, self.dictionary).reports

    @_command("store", "--config")
    def reclassify(self) -> Reports:
        """Reclassify every posting's role using the current rules."""
        return curate.reclassify(self.store, self.config.roles).reports

    @_command("store")
    def backfill_experience(self) -> Reports:
        """Backfill missing experience from full descriptions."""
        return curate.backfill_experience(self.store).reports

    @_command("store")
    def backfill_profiles(self) -> Reports:
        """Backfill sector and company size from the same employer's other postings."""
        return curate.backfill_profiles(self.store).reports

    @_command("store", "landing", "--format", "--as-of")
    def mark_inactive(self) -> Reports:
        """Update the active status of postings from a decoded search feed."""
        results = self.landed("api_results", self.args.landing)
        return curate.mark_inactive(self.store, results, self.as_of).reports

    @_command("store")
    def compact(self) -> None:
        """Compact tables fragmented across many directories by repeated appends."""
        setup.compact_store(self.store)

    @_command("store", "output", "--config")
    def findings(self) -> Reports:
        """Publish the five findings on skills, roles and employers."""
        return publish.publish_findings(
            self.store, self.args.output, self.config.reports
        ).reports

    @_command("store", "output", "--config")
    def robustness(self) -> Reports:
        """Publish a leave-one-company-out sensitivity analysis of each finding."""
        return publish.publish_robustness(
            self.store, self.args.output, self.config.reports
        ).reports

    @_command("store", "output", "--config")
    def replay(self) -> Reports:
        """Publish point-in-time flags and findings for every collection date."""
        return publish.publish_history(
            self.store, self.args.output, self.config
        ).reports

    @_command("store", "output", "--as-of", "--config")
    def compare(self) -> Reports:
        """Publish a comparison of the findings under custom and default rules."""
        output = self.args.output
        return publish.publish_comparison(
            self.store, output, self.as_of, self.config
        ).reports

    @_command("store", "output", "--config")
    def health(self) -> Reports:
        """Publish the store's funnel and field coverage."""
        return publish.publish_health(
            self.store, self.args.output, self.config.reports
        ).reports

    @_command("store", "output", "--config")
    def dashboard(self) -> Reports:
        """Publish the dashboard tables."""
        return publish.publish_dashboard(
            self.store, self.args.output, self.config.reports
        ).reports

    @_command("store", "output", *_TAGGING_OPTIONS)
    def audit(self) -> Reports:
        """Publish rows that violate the store's integrity constraints."""
        result = publish.audit_integrity(self.store, self.args.output, self.dictionary)
        return {"integrity": result.rows}

    @_command(
        "store",
        "landing",
        "downloads",
        "output",
        "--board",
        "--format",
        "--as-of",
        *_TAGGING_OPTIONS,
    )
    def refresh(self) -> Reports:
        """Collect, validate, recover, re-tag, and publish findings, health and a run report."""
        return refresh.refresh(
            self.store,
            api_landing=self.args.landing,
            downloads=self.args.downloads,
            as_of=self.as_of,
            output=self.args.output,
            dictionary=self.dictionary,
            board_landing=self.args.board,
            quality_rules=self.config.quality,
            page_rules=self.config.pages,
            report_rules=self.config.reports,
            file_format=self.args.format,
        ).reports

    @_command(
        "stream",
        "landing",
        "target",
        "--every",
        "--files-per-batch",
        "--format",
        *_TAGGING_OPTIONS,
    )
    def stream(self) -> None:
        """Run a streaming query that processes input as it arrives."""
        args = self.args
        table = STREAMS[args.stream]
        target = args.target
        interval = args.every
        stream_df = stream_landed(
            self.spark, table, args.landing, args.format, args.files_per_batch
        )

        def open_store() -> Store:
            return Store.open(self.spark, target)

        match args.stream:
            case "api":
                query = ingest.start_api_ingest(
                    stream_df, open_store(), self.dictionary, interval
                )
            case "board":
                query = ingest.start_board_ingest(
                    stream_df, open_store(), self.dictionary, interval
                )
            case "texts":
                query = ingest.start_text_merge(
                    stream_df, open_store(), self.config.pages, interval
                )
            case "fetch-health":
                query = monitors.start_fetch_health(stream_df, target, interval)
            case "skill-demand":
                query = monitors.start_skill_demand(
                    stream_df, target, self.dictionary, interval
                )
            case "spells":
                query = monitors.start_listing_spells(
                    stream_df, target, interval=interval
                )
            case "alerts":
                min_repeats = self.config.quality.min_repeats
                query = monitors.start_repeat_poster_alerts(
                    stream_df, target, min_repeats, interval
                )
        query.awaitTermination()

    @_command("query", "data", "--as-of", "--write", *_TAGGING_OPTIONS)
    def query(self) -> Reports:
        """Run a built-in query without modifying the source data."""
        query = QUERIES[self.args.query]
        options = {"as_of": self.as_of, "config": self.config}
        supported = options.keys() & inspect.signature(query).parameters.keys()
        result = query(
            self.spark, self.args.data, **{name: options[name] for name in supported}
        )
        if self.args.write:
            result.write.parquet(self.args.write)
            result = self.spark.read.parquet(self.args.write)
        return {self.args.query: result}

    @_command("folder")
    def unused(self) -> None:
        """List directories not referenced by the latest snapshot, without deleting them."""
        for path in Snapshot.latest(self.spark, self.args.folder).unused_folders():
            print(path)

    @_command("folder", "table")
    def show(self) -> Reports | None:
        """Show a table from a store or output directory, or list all table paths."""
        snapshot = Snapshot.latest(self.spark, self.args.folder)
        name = self.args.table
        if name is None:
            for table_name in sorted(snapshot.tables):
                print(table_name, *snapshot.paths(table_name), sep="\n  ")
            return None
        streaming_tables = {
            table.name: table for table in (*monitors.TABLES, *ingest.TABLES)
        }
        if name in streaming_tables:
            return {name: streaming_tables[name].read(snapshot)}
        return {
            name: (
                Store(snapshot).table(name)
                if name in STORE_SCHEMAS
                else snapshot.read(name)
            )
        }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "jobsieve", description="Job-posting analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="rows to show of each table"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (method, arguments) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])
    commands.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:30}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("jobsieve").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    method, _ = _COMMANDS[args.command]
    try:
        tables = method(Commands(spark, args)) or {}
    except (ConcurrentChange, FileNotFoundError, IntegrityError) as error:
        raise SystemExit(f"jobsieve: {error}") from error
    for name, table in tables.items():
        print(name)
        table.show(args.rows, truncate=60)
