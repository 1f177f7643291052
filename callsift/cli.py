"""Command-line interface: run a query, build the corpus, retrain, or run a streaming job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from callsift.operators.drift import Baseline
from callsift.operators.splitting import SEED
from callsift.plans import retraining
from callsift.plans.corpus import LAYERS, CorpusLayers, build_summary
from callsift.queries import calls, corpus, evaluation, models, monitoring, speech
from callsift.session import build_session
from callsift.sources.file_tree import Delivery
from callsift.sources.model_exports import load_model
from callsift.sources.tables import read_table
from callsift.sources.workspace import Workspace
from callsift.streaming.calls import (
    AnalysisStream,
    ScoringAlertStream,
    ScoringMonitorStream,
)
from callsift.streaming.cleaning import CleaningStream
from callsift.streaming.monitors import (
    AlertStream,
    InputDriftStream,
    MonitorStream,
    RateStream,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (corpus, models, calls, evaluation, monitoring, speech)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
STREAMS = {
    job.name: job
    for job in (
        CleaningStream,
        AnalysisStream,
        ScoringMonitorStream,
        ScoringAlertStream,
        MonitorStream,
        AlertStream,
        RateStream,
        InputDriftStream,
    )
}


def list_queries(arguments: argparse.Namespace) -> int:
    """List the available queries."""
    for name, query in QUERIES.items():
        print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def run_query(arguments: argparse.Namespace) -> int:
    """Run a query and show the result or write it to Parquet."""
    spark = build_session()
    result_df = QUERIES[arguments.name](spark, arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
        print(arguments.output)
    else:
        result_df.show()
    return 0


def _delivery(spark: SparkSession, arguments: argparse.Namespace) -> Delivery | None:
    paths_df = (
        spark.read.text(arguments.listing).toDF("file_path")
        if arguments.listing
        else None
    )
    return Delivery(arguments.delivery, paths_df) if arguments.delivery else None


def build_corpus(arguments: argparse.Namespace) -> int:
    """Build and validate the corpus layers. Exits with 1 if a quality gate fails."""
    workspace = Workspace(build_session(), arguments.root)
    layers = [arguments.layer] if arguments.layer else LAYERS
    delivery = _delivery(workspace.spark, arguments)
    gate_results = CorpusLayers(workspace, arguments.seed).build(delivery, layers)
    build_summary(workspace.spark, gate_results).show()
    return 0 if gate_results[-1].passed else 1


def retrain(arguments: argparse.Namespace) -> int:
    """Retrain on a data delivery. Exits with 1 if triggered but no model is promoted."""
    spark = build_session()
    load_table = partial(read_table, spark, arguments.data)
    workspace = Workspace(spark, arguments.root)
    get_delivery = partial(_delivery, spark, arguments)
    sentences_df = load_table("domain_sentences")
    predictions_df = load_table("eval_predictions")
    if arguments.trigger == "drift":
        drift_inputs = (
            load_table("request_log"),
            Baseline.of_corpus(load_table("labelled_reviews")),
            predictions_df,
        )
        run = partial(
            retraining.retrain_on_drift,
            workspace,
            *drift_inputs,
            get_delivery,
            sentences_df,
        )
    else:
        inputs = (
            get_delivery(),
            sentences_df,
            retraining.get_latest_champion_cv_f1(predictions_df),
        )
        run = partial(retraining.retrain, workspace, *inputs, arguments.trigger)
    result_df = run(seed=arguments.seed)
    result_df.show()
    return 0 if result_df.first().decision in ("promoted", "not_triggered") else 1


def run_stream(arguments: argparse.Namespace) -> int:
    """Process files in the inbox directory, resuming from the last run on the same root."""
    spark = build_session()
    job_cls = STREAMS[arguments.name]

    def load_table(name: str) -> DataFrame:
        if arguments.data is None:
            raise SystemExit(
                f"the {arguments.name} stream needs --data, to read {name}"
            )
        return read_table(spark, arguments.data, name)

    loaders = {
        "model": lambda: load_model(load_table("model_exports"), arguments.model),
        "lexicon": lambda: load_table("lexicon"),
        "baseline": lambda: Baseline.of_corpus(load_table("labelled_reviews")),
    }
    required_inputs = loaders.keys() & inspect.signature(job_cls).parameters
    job_kwargs = {name: loaders[name]() for name in required_inputs}
    job_kwargs["max_files_per_batch"] = arguments.files_per_batch
    job = job_cls(Workspace(spark, arguments.root), arguments.inbox, **job_kwargs)
    if arguments.every:
        job.run(arguments.every)
    else:
        job.drain()
        job.result().show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("callsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    data_kwargs = {"help": "folder of the input tables"}
    root_kwargs = {
        "required": True,
        "help": "path or URI under which the output is kept",
    }
    delivery_kwargs = {"help": "folder tree with {train,test}/{pos,neg}/*.txt"}
    listing_kwargs = {
        "help": "text file(s) with the delivery's relative paths, to spare walking it"
    }
    seed_kwargs = {"type": int, "default": SEED, "help": "seed of the split"}

    add_command("list", list_queries)

    add_argument = add_command("query", run_query)
    add_argument("name", choices=QUERIES, metavar="NAME")
    add_argument("--data", required=True, **data_kwargs)
    add_argument("--output", help="store the rows as Parquet in this new folder")

    add_argument = add_command("build-corpus", build_corpus)
    add_argument("--root", **root_kwargs)
    add_argument("--delivery", **delivery_kwargs)
    add_argument("--listing", **listing_kwargs)
    add_argument("--seed", **seed_kwargs)
    add_argument(
        "--layer",
        choices=LAYERS,
        help="rebuild only this layer, from the one before it",
    )

    add_argument = add_command("retrain", retrain)
    add_argument("--root", **root_kwargs)
    add_argument("--delivery", required=True, **delivery_kwargs)
    add_argument("--data", required=True, **data_kwargs)
    add_argument("--listing", **listing_kwargs)
    add_argument("--seed", **seed_kwargs)
    trigger_kwargs = {"help": "with drift, retrain only if the monitors call for it"}
    add_argument(
        "--trigger", choices=retraining.TRIGGERS, default="manual", **trigger_kwargs
    )

    add_argument = add_command("stream", run_stream)
    add_argument("name", choices=STREAMS)
    add_argument("--root", **root_kwargs)
    add_argument("--inbox", required=True, help="folder in which Parquet files arrive")
    add_argument("--data", **data_kwargs)
    add_argument(
        "--model", default="full", help="name of the model export to score with"
    )
    add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of so many files",
    )
    add_argument(
        "--every",
        help='keep running, with a batch at this interval, such as "1 minute"',
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("callsift").setLevel(logging.INFO)
    return arguments.run(arguments)
