"""Find, measure and remove duplicate records. Run ``python -m twinsift COMMAND --help`` for a command's options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from twinsift.entities import (
    BUILT_IN,
    CUSTOMER_DOMAIN,
    DEFAULT_NUM_RESULTS,
    PROVIDER_DOMAIN,
    REPORT_THRESHOLDS,
    SEARCHED_CUSTOMER_ENTITIES,
    Entity,
)
from twinsift.models.pretrained import load_text_model
from twinsift.operators.search_methods import DEFAULT_SEARCH, SearchMethod, TokenSearch
from twinsift.plans.analyze import analyze
from twinsift.plans.dedupe import dedupe
from twinsift.plans.detect import detect
from twinsift.plans.full_run import STAGES, FullRun
from twinsift.plans.setup import setup
from twinsift.session import build_session
from twinsift.sources.target import Target

MAX_DISPLAY_ROWS = 200


def build_parser() -> argparse.ArgumentParser:
    target, data, entities, search, report = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    target.add_argument(
        "--target", required=True, help="name of the databases that hold the results"
    )
    target.add_argument(
        "--location", help="folder of those databases; by default one in the warehouse"
    )
    data.add_argument(
        "--data", required=True, help="folder that holds each input as <name>.parquet"
    )

    entity_group = entities.add_mutually_exclusive_group(required=True)
    entity_group.add_argument(
        "--domain",
        choices=["customer", "provider"],
        help="all entities of a built-in domain",
    )
    entity_group.add_argument(
        "--entities", type=Path, help="JSON file with a list of entity descriptions"
    )
    entity_group.add_argument(
        "--table", help="one bronze table, or any table or view by its qualified name"
    )
    entities.add_argument(
        "--key", help="primary key of --table, unless that is a built-in entity"
    )
    entities.add_argument(
        "--exclude", help="comma-separated columns of --table to leave out of the text"
    )
    entities.add_argument(
        "--threshold", type=float, help="use this threshold for every chosen entity"
    )

    search.add_argument(
        "--num-results",
        type=int,
        default=DEFAULT_NUM_RESULTS,
        help="length of each result list",
    )
    method = search.add_mutually_exclusive_group()
    method.add_argument(
        "--model",
        help="folder with model.onnx and tokenizer.json; token counts are used without",
    )
    method.add_argument(
        "--long-texts",
        action="store_true",
        help="search token counts approximately throughout",
    )
    search.add_argument(
        "--model-width",
        type=int,
        default=1024,
        help="number of values that the model returns",
    )
    report.add_argument(
        "--report-thresholds", type=float, nargs="+", default=REPORT_THRESHOLDS
    )

    parser = argparse.ArgumentParser(prog="twinsift", description=__doc__)
    add_command = parser.add_subparsers(dest="command", required=True).add_parser
    add_command(
        "setup",
        parents=[target, data, entities],
        help="create the layers and load the bronze tables",
    )
    add_command(
        "detect", parents=[target, entities, search], help="store duplicate candidates"
    )
    add_command(
        "analyze",
        parents=[target, entities, report],
        help="report on the candidates at each threshold",
    )
    dedupe_parser = add_command(
        "dedupe",
        parents=[target, entities],
        help="write gold tables by the threshold rule",
    )
    dedupe_parser.add_argument("--keep-candidates", action="store_true")
    run = add_command(
        "run",
        parents=[target, data, entities, search, report],
        help="all four stages, restartable",
    )
    run.add_argument(
        "--run-id",
        default="default",
        help="the same id carries on; a new one starts over",
    )
    run.add_argument(
        "--retries",
        type=int,
        default=1,
        help="further attempts for an entity that fails",
    )
    run.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    job = add_command("job", parents=[target, data], help="any other job")
    job.add_argument(
        "name", help="module and function, such as plans.golden.golden_customers"
    )
    job.add_argument(
        "--options",
        type=json.loads,
        default={},
        help="further arguments as a JSON object",
    )
    job.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    return parser


def select_entities(args: argparse.Namespace) -> list[Entity]:
    if args.entities:
        entities = [
            Entity(**config) for config in json.loads(args.entities.read_text())
        ]
    elif args.table:
        database, _, name = args.table.rpartition(".")
        entity = (
            BUILT_IN[name]
            if name in BUILT_IN and not args.key
            else Entity(name, args.key, [args.key])
        )
        exclude = entity.exclude if args.exclude is None else args.exclude
        entities = [
            replace(entity, exclude=exclude, source=args.table if database else None)
        ]
    elif args.domain == "provider":
        entities = PROVIDER_DOMAIN
    else:
        entities = (
            CUSTOMER_DOMAIN
            if args.command in ("setup", "dedupe")
            else SEARCHED_CUSTOMER_ENTITIES
        )
    if args.threshold is None:
        return list(entities)
    return [replace(entity, threshold=args.threshold) for entity in entities]


def select_search_method(spark: SparkSession, args: argparse.Namespace) -> SearchMethod:
    if args.model:
        return load_text_model(spark, args.model, args.model_width)
    return TokenSearch(exact_from=None) if args.long_texts else DEFAULT_SEARCH


def run_job(target: Target, args: argparse.Namespace) -> DataFrame | None:
    module_name, _, function_name = args.name.rpartition(".")
    job: Callable[..., DataFrame] = getattr(
        importlib.import_module(f"twinsift.{module_name}"), function_name
    )
    accepts_target = "target" in inspect.signature(job).parameters
    result_df = job(
        target.spark,
        args.data,
        **args.options,
        **({"target": target} if accepts_target else {}),
    )
    if not args.output:
        return result_df
    result_df.write.parquet(args.output)
    return None


def execute(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a parsed command and return the DataFrame to display, if any."""
    target = Target(spark, args.target, args.location)
    if args.command == "job":
        return run_job(target, args)
    entities = select_entities(args)
    match args.command:
        case "setup":
            setup(target, entities, args.data)
        case "detect":
            detect(
                target, entities, args.num_results, select_search_method(spark, args)
            )
        case "analyze":
            return analyze(target, entities, args.report_thresholds).orderBy(
                "entity_name", "threshold"
            )
        case "dedupe":
            dedupe(target, entities, drop_candidates=not args.keep_candidates)
        case "run":
            run = FullRun(
                target,
                entities,
                args.data,
                run_id=args.run_id,
                num_results=args.num_results,
                report_thresholds=args.report_thresholds,
                method=select_search_method(spark, args),
                retries=args.retries,
            )
            return run.start(args.stop_after).orderBy("entity_name")
    return None


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("twinsift").setLevel(logging.INFO)
    result_df = execute(build_session(), args)
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=40)
