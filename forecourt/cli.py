"""Run a job, a stream or a named query against the used-car warehouse."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import SparkSession

from forecourt.jobs import dashboard, loads, scoring, snapshots, study, training
from forecourt.models.regressors import PRICE_MODEL, Regressor
from forecourt.operators.charts import SELECTED_BRANDS, TOP_BRANDS
from forecourt.operators.cleaning import Selection
from forecourt.operators.embeddings import WordVectors
from forecourt.plans.catalog import get_named_queries
from forecourt.session import build_session, get_scratch_folder, scratch_space
from forecourt.sources import landing
from forecourt.sources.csv_files import write_csv
from forecourt.sources.inputs import Inputs
from forecourt.sources.tables import NotPublished, Part
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming import ingest, listings, refresh, runner
from forecourt.streaming.scoring import score_requests

STREAMS = {
    "landed-files": ("landed_batches", ingest.ingest_landed_files),
    "listing-pages": ("listing_pages", ingest.ingest_listing_pages),
    "coe-records": ("coe_api_pages", ingest.ingest_coe_responses),
    "first-sightings": ("used_car", listings.keep_first_sightings),
    "listing-states": ("used_car", listings.track_listing_states),
    "price-trend": ("used_car", listings.track_price_trend),
}

OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder of the input tables, <name>.parquet each",
    },
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--run-id": {
        "help": "name of this run; by default it follows from the input files"
    },
    "--as-of-year": {
        "type": int,
        "default": date.today().year,
        "help": "year to count ages against; by default the present one",
    },
    "--learned-encoder": {
        "action": "store_true",
        "help": "use the result of learn-encoder",
    },
    "--trees": {
        "type": int,
        "default": PRICE_MODEL.trees,
        "help": "trees in the price model",
    },
    "--from-study": {
        "action": "store_true",
        "help": "train what select-model chose instead",
    },
    "--since": {
        "type": date.fromisoformat,
        "default": loads.BACKFILL_SINCE,
        "help": "skip result pages whose postings are all older than this day",
    },
    "--adopt": {
        "metavar": "DATA",
        "help": "start from this folder's used_car and coe_price",
    },
    "--partitions": {
        "type": int,
        "help": "partitions to train in; by default by the row count",
    },
    "--latest-rows": {
        "action": "store_true",
        "help": "take only each listing's latest scrape",
    },
    "--electric-cars": {
        "action": "store_true",
        "help": "keep those without an engine capacity",
    },
    "--merged-brands": {
        "action": "store_true",
        "help": "give each brand its usual spelling",
    },
    "--brands": {
        "nargs": "+",
        "default": SELECTED_BRANDS,
        "help": "brands to select, or All",
    },
    "--top-brands": {
        "type": int,
        "default": TOP_BRANDS,
        "help": "how many brands get a box plot",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--output": {
        "help": "new folder for the whole result; without it, the top is shown"
    },
    "--format": {"choices": ("parquet", "csv"), "default": "parquet"},
    "table": {"choices": landing.READERS},
    "folder": {"help": "where the loose files lie"},
    "stream": {"choices": STREAMS},
    "query": {
        "choices": get_named_queries(),
        "metavar": "QUERY",
        "help": "one of those listed below",
    },
}

_LOAD_OPTIONS = ("--data", "--warehouse", "--run-id")
_CLEAN_OPTIONS = ("--data", "--warehouse", "--as-of-year", "--learned-encoder")
_SELECTION_OPTIONS = ("--latest-rows", "--electric-cars", "--merged-brands")
_MODEL_OPTIONS = ("--trees", "--from-study")
_STREAM_OPTIONS = ("--data", "--warehouse", "--every")


@dataclass(frozen=True)
class Run:
    """A command's parsed arguments and the resources and settings derived from them."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def inputs(self) -> Inputs:
        """The input tables under ``--data``."""
        return Inputs(self.spark, self.args.data)

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse rooted at ``--warehouse``."""
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def encoder(self) -> WordVectors:
        """The learned or pretrained encoder for car model names."""
        if self.args.learned_encoder:
            return WordVectors(self.warehouse.versions(training.LEARNED_ENCODER).read())
        return WordVectors(self.inputs.read("word_vectors"))

    @property
    def selection(self) -> Selection:
        """The options for selecting training data."""
        return Selection(
            self.args.latest_rows, self.args.electric_cars, self.args.merged_brands
        )

    @property
    def regressor(self) -> Regressor:
        """The price model configuration."""
        if self.args.from_study:
            return study.chosen_regressor(self.warehouse)
        return replace(PRICE_MODEL, trees=self.args.trees)


COMMANDS: dict[str, tuple[Callable[[Run], None], Sequence[str]]] = {}


def command(*options: str) -> Callable:
    """Register a function as a subcommand named after it, with its docstring as the help text."""

    def register(handler: Callable[[Run], None]) -> Callable[[Run], None]:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, options)
        return handler

    return register


def _print_row_count(part: Part) -> None:
    print(f"{part.read().count()} rows in {part.path()}")


@command("--warehouse", "--adopt")
def init(run: Run) -> None:
    """Create the declared tables that are missing."""
    for name in ("used_car", "coe_price") if run.args.adopt else ():
        if not run.warehouse.table(name).batches.exists():
            run.warehouse.table(name).adopt(
                Inputs(run.spark, run.args.adopt).path(name)
            )
    print("created:", ", ".join(run.warehouse.create_missing_tables()) or "nothing")


@command("table", "folder", "--data")
def gather(run: Run) -> None:
    """Ingest raw CSV files, API responses or crawl logs into an input table."""
    landing.gather(run.inputs, run.args.table, run.args.folder)
    print(
        run.inputs.read(run.args.table).count(),
        "rows in",
        run.inputs.path(run.args.table),
    )


@command(*_LOAD_OPTIONS)
def load_weekly(run: Run) -> None:
    """Append the listings posted after the latest stored listing."""
    _print_row_count(
        loads.load_weekly_listings(run.inputs, run.warehouse, run.args.run_id)
    )


@command(*_LOAD_OPTIONS)
def catch_up(run: Run) -> None:
    """Append missing listings, including those posted on the cutoff date."""
    _print_row_count(
        loads.load_missing_listings(run.inputs, run.warehouse, run.args.run_id)
    )


@command(*_LOAD_OPTIONS, "--since")
def backfill(run: Run) -> None:
    """Load listings from the backfill crawl into the warehouse."""
    part = loads.backfill_listings(
        run.inputs, run.warehouse, run.args.since, run.args.run_id
    )
    print("crawl:", part.facts["crawl"])
    _print_row_count(part)


@command(*_LOAD_OPTIONS)
def load_coe(run: Run) -> None:
    """Append new COE bidding results."""
    _print_row_count(
        loads.load_coe_prices(run.inputs, run.warehouse, run_id=run.args.run_id)
    )


@command(*_LOAD_OPTIONS)
def load_landed(run: Run) -> None:
    """Append records from the CSV files that have not been loaded yet."""
    _print_row_count(
        loads.load_landed_files(run.inputs, run.warehouse, run.args.run_id)
    )


@command(*_LOAD_OPTIONS)
def insert_new(run: Run) -> None:
    """Append the landed listings whose id is not stored yet."""
    _print_row_count(
        loads.insert_new_listings(run.inputs, run.warehouse, run.args.run_id)
    )


@command(*_LOAD_OPTIONS)
def merge_states(run: Run) -> None:
    """Upsert the landed listings into the current-state table."""
    _print_row_count(
        loads.merge_listing_states(run.inputs, run.warehouse, run.args.run_id)
    )


@command("--data", "--warehouse")
def load_inferred(run: Run) -> None:
    """Load the landed CSV files into a table with an inferred schema."""
    report = loads.load_with_inferred_types(run.inputs, run.warehouse)
    report.show(report.count())


@command("--data", "--warehouse")
def check_pages(run: Run) -> None:
    """Record the listing pages that need to be refetched."""
    _print_row_count(loads.record_page_faults(run.inputs, run.warehouse))


@command("--warehouse")
def learn_encoder(run: Run) -> None:
    """Train word vectors on the stored car model names."""
    print(training.learn_name_encoder(run.warehouse).table.count(), "words learned")


@command(*_CLEAN_OPTIONS, *_SELECTION_OPTIONS)
def build_cleaned(run: Run) -> None:
    """Rebuild the cleaned table."""
    year = run.args.as_of_year
    _print_row_count(
        training.build_cleaned_table(run.warehouse, run.encoder, year, run.selection)
    )


@command("--warehouse")
def build_features(run: Run) -> None:
    """Rebuild the feature table and its fitted parameters."""
    _print_row_count(training.build_feature_table(run.warehouse))


@command("--warehouse", *_MODEL_OPTIONS, "--partitions")
def train(run: Run) -> None:
    """Train and publish the price model."""
    model = training.train_price_model(
        run.warehouse, run.regressor, run.args.partitions
    )
    print("model in", model.path("model"))


@command("--warehouse")
def evaluate(run: Run) -> None:
    """Evaluate the model on a sample and publish its metrics."""
    metadata = training.evaluate_price_model(run.warehouse).facts
    print({name: metadata[name] for name in ("rmse", "r2_score")})


@command(*_CLEAN_OPTIONS, *_SELECTION_OPTIONS, *_MODEL_OPTIONS)
def retrain(run: Run) -> None:
    """Clean, build features, train and evaluate, skipping steps that are up to date."""
    year = run.args.as_of_year
    print(
        asdict(
            training.retrain(
                run.warehouse, run.encoder, year, run.regressor, run.selection
            )
        )
    )


@command(*_CLEAN_OPTIONS, *_MODEL_OPTIONS, "--run-id")
def weekly_cycle(run: Run) -> None:
    """Load the week's listings and, if that succeeds, retrain."""
    result = training.run_weekly_cycle(
        run.inputs,
        run.warehouse,
        run.encoder,
        run.args.as_of_year,
        run.regressor,
        run.args.run_id,
    )
    print(asdict(result))


@command(*_CLEAN_OPTIONS)
def score(run: Run) -> None:
    """Score all price requests, training a model first if none exists."""
    training.get_or_train_model(run.warehouse, run.encoder, run.args.as_of_year)
    _print_row_count(scoring.score_requests(run.inputs, run.warehouse, run.encoder))


@command(*_CLEAN_OPTIONS)
def value_new(run: Run) -> None:
    """Predict prices for landed listings that are not stored yet, and evaluate the predictions."""
    training.get_or_train_model(run.warehouse, run.encoder, run.args.as_of_year)
    part = scoring.value_new_listings(run.inputs, run.warehouse, run.encoder)
    print(part.facts["metrics"])
    _print_row_count(part)


@command("--warehouse", "--brands", "--top-brands")
def refresh_dashboard(run: Run) -> None:
    """Rebuild all chart feeds from the cleaned table."""
    report = dashboard.refresh_dashboard(
        run.warehouse, run.args.brands, run.args.top_brands
    )
    report.show(truncate=False)


@command(*_CLEAN_OPTIONS)
def export_snapshots(run: Run) -> None:
    """Export CSV snapshots for analysts, replacing the previous ones."""
    part = snapshots.export_snapshots(run.warehouse, run.encoder, run.args.as_of_year)
    print("snapshots in", part.path(""))


@command("--warehouse")
def select_model(run: Run) -> None:
    """Compare, tune and test models on the exported feature snapshot."""
    study.run_study(run.warehouse).show(truncate=False)


@command("stream", *_STREAM_OPTIONS)
def stream(run: Run) -> None:
    """Stream from a landing directory, resuming from the last checkpoint."""
    table, start_query = STREAMS[run.args.stream]
    start_query(
        runner.read_input_stream(run.inputs, table), run.warehouse, run.args.every
    ).awaitTermination()


@command("folder", "--warehouse", "--every")
def stream_csv(run: Run) -> None:
    """Stream CSV files from a directory and store typed records with their source file names."""
    stream_df = runner.read_csv_stream(run.spark, run.args.folder)
    ingest.ingest_landed_files(
        stream_df, run.warehouse, run.args.every
    ).awaitTermination()


@command("folder", *_CLEAN_OPTIONS, "--every")
def stream_warehouse(run: Run) -> None:
    """Stream CSV files from a directory to keep used_car and the cleaned table up to date."""
    stream_df = runner.read_csv_stream(run.spark, run.args.folder)
    refresh.start_warehouse_refresh(
        stream_df, run.warehouse, run.encoder, run.args.as_of_year, run.args.every
    ).awaitTermination()


@command(*_CLEAN_OPTIONS, "--every")
def stream_scores(run: Run) -> None:
    """Score price requests as they arrive, training a model first if none exists."""
    training.get_or_train_model(run.warehouse, run.encoder, run.args.as_of_year)
    scorer = scoring.load_scorer(run.warehouse, run.encoder)
    requests = runner.read_input_stream(run.inputs, "price_requests")
    options = run.inputs.read("form_options")
    score_requests(
        requests, run.warehouse, scorer, options, run.args.every
    ).awaitTermination()


@command("query", "--data", "--output", "--format")
def query(run: Run) -> None:
    """Run a named query on a data directory."""
    result = get_named_queries()[run.args.query](run.spark, run.args.data)
    if not run.args.output:
        result.show()
    elif run.args.format == "csv":
        write_csv(result, run.args.output)
    else:
        result.write.parquet(run.args.output)


def _format_query_list() -> str:
    summaries = {
        name: query_fn.__doc__.splitlines()[0]
        for name, query_fn in get_named_queries().items()
    }
    return "\n".join(
        ["queries:", *(f"  {name:30}{text}" for name, text in summaries.items())]
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each registered command."""
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=_format_query_list() if "query" in options else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    existing_session = SparkSession.getActiveSession()
    spark = existing_session or build_session(args.master)
    try:
        with scratch_space(spark):
            if not existing_session:
                # The session ends with the command, so checkpoints can be deleted as scratch data.
                spark.sparkContext.setCheckpointDir(get_scratch_folder(spark))
            COMMANDS[args.command][0](Run(spark, args))
    except NotPublished as exc:
        raise SystemExit(f"{args.command} needs an earlier step first: {exc}") from exc
