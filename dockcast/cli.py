"""The command line: one subcommand per job. The exit status is 0 on success and 1 if a check fails."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from dockcast import schema
from dockcast.checks.ride_files import publish_file_report
from dockcast.errors import DataError, ModelError
from dockcast.frames import union_all
from dockcast.models.baseline import BaselineModel
from dockcast.models.boosting import TreeSettings
from dockcast.models.cold_start import ColdStartModel
from dockcast.models.constant import ConstantModel
from dockcast.models.plugin import PluginModel
from dockcast.models.training_data import TrainingData
from dockcast.operators.grids import ActiveWindowConfig
from dockcast.operators.keys import DEPARTURES, LogColumns
from dockcast.operators.probes import build_all_probes, build_first_probes
from dockcast.plans import dataset, evaluation
from dockcast.plans.backfill import backfill_panel
from dockcast.plans.deliveries import BaselineTotals, DemandTable, RideLog
from dockcast.plans.experiments import tune_blend
from dockcast.plans.ingest import import_ride_export, ingest_folder, read_ingested_files
from dockcast.plans.model_checks import check_models
from dockcast.plans.prediction import (
    PREDICTIONS_TABLE,
    HOURS_PER_WEEK,
    write_forecast,
    write_predictions,
)
from dockcast.plans.promotion import ModelRegistry, retrain_and_promote
from dockcast.plans.training import train_forecaster
from dockcast.plans.validation import (
    HELD_OUT_HOURS,
    rank_on_later_rides,
    train_and_validate,
)
from dockcast.session import get_session
from dockcast.sources import files
from dockcast.sources.ride_csv import (
    ParsedFiles,
    build_ride_log,
    parse_ride_files,
    read_lines,
)
from dockcast.sources.scratch import materialize
from dockcast.sources.tables import read_table
from dockcast.sources.versions import VersionedFolder, publish_report
from dockcast.streaming import forecasts, rides, scores
from dockcast.streaming.runner import StreamOptions, read_stream

log = logging.getLogger(__name__)

Options = argparse.Namespace


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("dockcast").setLevel(logging.INFO)
    try:
        options.run(get_session(), options)
    except (ValueError, ModelError, FileNotFoundError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0


def _ingest(spark: SparkSession, options: Options) -> None:
    """Load new ride CSV files into a typed table."""
    tables = ingest_folder(spark, options.csv, options.output)
    _print_report(
        tables.read("rejected_files").select(
            col("file_path").alias("rejected_file"), "lacks"
        )
    )


def _import(spark: SparkSession, options: Options) -> None:
    """Turn a CSV export, whose times may carry UTC offsets, into a typed ride log."""
    log.info(
        "Published %s",
        import_ride_export(spark, options.csv, options.output, options.strict).folder,
    )


def _check_files(spark: SparkSession, options: Options) -> None:
    """Tell whether the strict builder and the trainer would accept ride CSV files."""
    _print_report(
        publish_file_report(
            read_lines(spark, options.csv), options.output, strict=options.strict
        ).drop("file_id")
    )


def _build_dataset(spark: SparkSession, options: Options) -> None:
    """Turn rides into public targets and private labels."""
    settings = dataset.DatasetOptions(
        grid_mode=options.grid_mode,
        window=ActiveWindowConfig(
            options.hours_before, options.hours_after, options.min_window_hours
        ),
        keep_hours=None if options.all_hours else options.keep_hours,
        max_hours_by_city={city: int(cap) for city, cap in options.caps},
        seed=options.seed,
        needs_rides=True,
    )
    columns = LogColumns(
        options.city_column,
        options.station_column,
        tuple(options.time_columns),
        options.order_column,
    )
    write_args = options.output, settings, columns, options.strict
    if options.csv:
        version = dataset.write_dataset_from_csv(
            read_lines(spark, options.csv), *write_args
        )
    else:
        version = dataset.write_dataset(
            _load_rides(spark, options, columns), *write_args
        )
    log.info("Published %s", version.folder)


def _train(spark: SparkSession, options: Options) -> None:
    """Fit a model on rides and save it as an artifact."""
    ride_log = _load_training_rides(spark, options)
    settings = _build_tree_settings(options)
    if options.kind == "forecaster":
        data = TrainingData.from_rides(ride_log)
        version = train_forecaster(
            data, options.artifact, settings, options.latest_rows
        )
    elif options.kind == "cold-start":
        version = ColdStartModel.fit(TrainingData.from_rides(ride_log), settings).save(
            spark, options.artifact
        )
    else:
        model = {"baseline": BaselineModel, "constant": ConstantModel}[
            options.kind
        ].fit(ride_log)
        version = model.save(spark, options.artifact)
    log.info("Saved %s", version.folder)


def _add_plugin(spark: SparkSession, options: Options) -> None:
    """Save your own model code and its weights as an artifact."""
    weights = options.weights.read_bytes() if options.weights else b""
    model = PluginModel(
        options.code.read_text(encoding="utf-8"), options.class_name, weights
    )
    log.info("Saved %s", model.save(spark, options.artifact).folder)


def _predict(spark: SparkSession, options: Options) -> None:
    """Predict targets with a saved model."""
    version = write_predictions(
        options.artifact, _load_targets(spark, options), options.output, options.name
    )
    log.info("Published %s", version.folder)


def _forecast(spark: SparkSession, options: Options) -> None:
    """Predict every station's hours after the end of the log with a saved model."""
    forecast = write_forecast(
        options.artifact, _load_rides(spark, options), options.output, options.hours
    )
    log.info("Published %d station-hours in %s", forecast.count(), options.output)


def _evaluate(spark: SparkSession, options: Options) -> None:
    """Rank saved models, or delivered predictions, by their errors."""
    eval_args = (
        _load_targets(spark, options),
        _load_labels(spark, options),
        options.output,
        options.scored_rows,
    )
    if options.predictions:
        prediction_paths = (
            _resolve_table_path(spark, path, PREDICTIONS_TABLE)
            for path in options.predictions
        )
        predictions = union_all(
            read_table(spark, path, schema.PREDICTIONS_SCHEMA)
            for path in prediction_paths
        )
        submissions = (
            read_table(spark, options.submissions, schema.SUBMISSIONS_SCHEMA)
            if options.submissions
            else None
        )
        result = evaluation.evaluate_predictions(predictions, submissions, *eval_args)
    else:
        result = evaluation.evaluate_models(
            _resolve_artifacts(spark, options), *eval_args
        )
    _print_report(result.leaderboard)
    _print_report(result.failures.drop("traceback"))


def _check_models(spark: SparkSession, options: Options) -> None:
    """Try saved models on probes made from rides, and fail if any misbehaves."""
    ride_log = _load_rides(spark, options)
    probes = (
        materialize(build_first_probes(ride_log, options.probes))
        if options.probes
        else build_all_probes(ride_log)
    )
    report = publish_report(
        check_models(_resolve_artifacts(spark, options), probes),
        options.output,
        "model",
    )
    _print_report(report.drop("traceback"))
    if n_failed := report.filter(~col("passed")).count():
        raise ModelError(f"Models that failed the check: {n_failed}")


def _validate(spark: SparkSession, options: Options) -> None:
    """Train on all but each city's last hours, and score on those."""
    ride_log = _load_training_rides(spark, options)
    _print_report(
        train_and_validate(
            ride_log,
            options.output,
            _build_tree_settings(options),
            options.held_out_hours,
        )
    )


def _rank(spark: SparkSession, options: Options) -> None:
    """Train the built-in models, and rank them on the later rides of a delivery."""
    ride_logs = _load_training_rides(spark, options), read_table(
        spark, options.delivery, schema.RIDES_SCHEMA
    )
    _print_report(
        rank_on_later_rides(
            *ride_logs, options.output, _build_tree_settings(options)
        ).leaderboard
    )


def _tune_blend(spark: SparkSession, options: Options) -> None:
    """Choose and save a forecaster's weight between trees and baseline."""
    _print_report(
        tune_blend(
            options.artifact,
            _load_targets(spark, options),
            _load_labels(spark, options),
        ).orderBy("step")
    )


def _retrain(spark: SparkSession, options: Options) -> None:
    """Train a new forecaster, and make it live if it beats the live one."""
    tables = (
        _load_training_rides(spark, options),
        _load_targets(spark, options),
        _load_labels(spark, options),
    )
    _print_report(
        retrain_and_promote(
            ModelRegistry(spark, options.registry),
            *tables,
            _build_tree_settings(options),
        )
    )


def _deliver(spark: SparkSession, options: Options) -> None:
    """Apply a delivery to a store's ride log, demand table and baseline. Safe to repeat after a stop."""
    delivery = read_table(spark, options.delivery, schema.RIDES_SCHEMA)
    totals = BaselineTotals(spark, f"{options.store}/baseline_totals")
    for sink in (
        RideLog(spark, f"{options.store}/rides"),
        DemandTable(spark, f"{options.store}/demand"),
        totals,
    ):
        if sink.tables.exists():
            sink.apply(delivery)
        else:
            sink.store(delivery.dropDuplicates(["ride_seq"]))
    log.info("Saved %s", totals.save_baseline(f"{options.store}/baseline").folder)


def _backfill(spark: SparkSession, options: Options) -> None:
    """Store the zero-filled panel by city and day, skipping finished days."""
    partition_filters = options.first_day, options.last_day, options.cities
    backfill_panel(
        _load_rides(spark, options),
        options.output,
        *partition_filters,
        replace=options.replace,
    )


def _stream(spark: SparkSession, options: Options) -> None:
    """Keep a table current from a folder into which Parquet files arrive."""
    output = options.output
    stream_options = StreamOptions(options.every, keep_snapshots=options.keep_snapshots)

    def read_source(source_schema: StructType) -> DataFrame:
        return read_stream(spark, options.source, source_schema)

    def require_option(name: str) -> str:
        if getattr(options, name) is None:
            raise ValueError(f"The {options.table} stream needs --{name}")
        return getattr(options, name)

    match options.table:
        case "demand":
            job = rides.start_demand_counts(
                read_source(schema.RIDES_SCHEMA), output, stream_options
            )
        case "stations":
            job = rides.start_station_registry(
                read_source(schema.RIDES_SCHEMA), output, stream_options
            )
        case "panel":
            job = rides.start_zero_filled_panel(
                read_source(schema.RIDES_SCHEMA), output, stream_options
            )
        case "alerts":
            job = forecasts.start_forecast_monitor(
                read_source(schema.RIDES_SCHEMA),
                require_option("artifact"),
                output,
                stream_options,
            )
        case "answers":
            job = forecasts.start_request_forecasts(
                read_source(schema.REQUESTS_SCHEMA),
                require_option("artifact"),
                output,
                stream_options,
            )
        case _:
            labels = read_stream(spark, require_option("labels"), schema.LABELS_SCHEMA)
            job = scores.start_model_scores(
                read_source(schema.PREDICTIONS_SCHEMA), labels, output, stream_options
            )
    job.wait()


def _load_rides(
    spark: SparkSession, options: Options, columns: LogColumns = DEPARTURES
) -> DataFrame:
    if options.store:
        return RideLog(spark, f"{options.store}/rides").read()
    if options.rides:
        return read_table(
            spark,
            _resolve_table_path(spark, options.rides, "rides"),
            schema.RIDES_SCHEMA,
            columns.order,
        )
    parsed = _load_ride_files(spark, options)
    n_rejected = parsed.rejected_files.count()
    n_malformed = parsed.malformed_lines.count()
    if n_rejected or n_malformed:
        log.warning(
            "Skipping %d files and %d malformed lines; check-files names them",
            n_rejected,
            n_malformed,
        )
    return build_ride_log(parsed.rides, parsed.headers, columns)


def _load_training_rides(spark: SparkSession, options: Options) -> DataFrame:
    """Load rides for training. Raw files are skipped unless ``check-files`` would mark them ``trainer_accepts``."""
    if not (options.csv or options.ingested):
        return _load_rides(spark, options)
    parsed = _load_ride_files(spark, options)
    accepted_headers = materialize(parsed.training_headers())
    if accepted_headers.isEmpty():
        raise DataError("The trainer accepts none of the files; check-files tells why")
    if (
        n_skipped := parsed.headers.count()
        + parsed.rejected_files.count()
        - accepted_headers.count()
    ):
        log.warning(
            "Skipping %d files that the trainer does not accept; check-files names them",
            n_skipped,
        )
    return build_ride_log(parsed.rides, accepted_headers)


def _load_ride_files(spark: SparkSession, options: Options) -> ParsedFiles:
    if options.ingested:
        return read_ingested_files(spark, options.ingested)
    parsed = parse_ride_files(read_lines(spark, options.csv))
    return parsed._replace(rides=materialize(parsed.rides))


def _resolve_table_path(spark: SparkSession, path: str, table_name: str) -> str:
    """Return the table's path in the latest version published under ``path``, or ``path`` itself if there is none."""
    version = VersionedFolder(spark, path).latest()
    return version.path(table_name) if version else path


def _load_targets(spark: SparkSession, options: Options) -> DataFrame:
    version = VersionedFolder(spark, options.targets).latest()
    return (
        dataset.read_targets(spark, version)
        if version
        else read_table(spark, options.targets, schema.TARGETS_SCHEMA)
    )


def _load_labels(spark: SparkSession, options: Options) -> DataFrame:
    version = VersionedFolder(spark, options.labels).latest()
    return (
        dataset.read_labels(spark, version)
        if version
        else read_table(spark, options.labels, schema.LABELS_SCHEMA)
    )


def _resolve_artifacts(spark: SparkSession, options: Options) -> dict[str, str]:
    if options.models:
        return dict(options.models)
    paths = {
        name: f"{options.models_dir}/{name}"
        for name in files.list_names(spark, options.models_dir)
    }
    artifacts = {
        name: path for name, path in paths.items() if not files.is_file(spark, path)
    }
    if not artifacts:
        raise FileNotFoundError(f"There are no model folders in {options.models_dir}")
    return artifacts


def _build_tree_settings(options: Options) -> TreeSettings:
    return TreeSettings(
        options.trees,
        options.depth,
        options.learning_rate,
        options.leaf_penalty,
        seed=options.seed,
    )


def _print_report(report: DataFrame) -> None:
    """Print all rows as tab-separated values, without collecting them all into driver memory at once."""
    print(*report.columns, sep="\t")
    for row in report.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator and value):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dockcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        *path_options: str,
        groups: Sequence[Callable] = (),
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        for add_group in groups:
            add_group(subparser)
        return subparser

    add_command("ingest", _ingest, "csv", "output")
    add_command("import", _import, "csv", "output").add_argument(
        "--strict", action="store_true"
    )
    add_command("check-files", _check_files, "csv", "output").add_argument(
        "--strict", action="store_true"
    )
    add_command(
        "build-dataset",
        _build_dataset,
        "output",
        groups=[_add_ride_source, _add_dataset_options],
    )

    train = add_command(
        "train", _train, "artifact", groups=[_add_ride_source, _add_tree_options]
    )
    train.add_argument(
        "--kind",
        choices=["forecaster", "baseline", "constant", "cold-start"],
        default="forecaster",
    )
    train.add_argument(
        "--latest-rows",
        type=int,
        help="fit the forecaster's trees on this many recent rows only",
    )
    plugin = add_command("add-plugin", _add_plugin, "artifact")
    plugin.add_argument("--code", required=True, type=Path, help="a Python file")
    plugin.add_argument(
        "--class-name",
        default="Model",
        help="its class with the methods load and predict",
    )
    plugin.add_argument("--weights", type=Path, help="the file that load receives")

    predict = add_command("predict", _predict, "artifact", "targets", "output")
    predict.add_argument(
        "--name", help="the model's name in the output; by default that of its folder"
    )
    forecast = add_command(
        "forecast", _forecast, "artifact", "output", groups=[_add_ride_source]
    )
    forecast.add_argument(
        "--hours", type=int, default=HOURS_PER_WEEK, help="how far ahead to predict"
    )

    evaluate = add_command("evaluate", _evaluate, "targets", "labels", "output")
    model_source = _add_model_source(evaluate)
    model_source.add_argument(
        "--predictions",
        nargs="+",
        metavar="PATH",
        help="tables of predictions, or outputs of predict",
    )
    evaluate.add_argument(
        "--submissions",
        metavar="PATH",
        help="score only the delivered models listed here",
    )
    evaluate.add_argument(
        "--scored-rows",
        choices=evaluation.SCORED_ROWS_FORMATS,
        help="also write every single error",
    )
    check = add_command(
        "check-models",
        _check_models,
        "output",
        groups=[_add_ride_source, _add_model_source],
    )
    check.add_argument(
        "--probes", type=int, help="use only this many probes, for a quick trial"
    )

    validate = add_command(
        "validate", _validate, "output", groups=[_add_ride_source, _add_tree_options]
    )
    validate.add_argument("--held-out-hours", type=int, default=HELD_OUT_HOURS)
    add_command(
        "rank",
        _rank,
        "delivery",
        "output",
        groups=[_add_ride_source, _add_tree_options],
    )
    add_command("tune-blend", _tune_blend, "artifact", "targets", "labels")
    add_command(
        "retrain",
        _retrain,
        "registry",
        "targets",
        "labels",
        groups=[_add_ride_source, _add_tree_options],
    )
    add_command("deliver", _deliver, "delivery", "store")

    backfill = add_command("backfill", _backfill, "output", groups=[_add_ride_source])
    backfill.add_argument("--first-day", type=datetime.date.fromisoformat)
    backfill.add_argument("--last-day", type=datetime.date.fromisoformat)
    backfill.add_argument("--cities", nargs="+")
    backfill.add_argument(
        "--replace", action="store_true", help="write the chosen days again"
    )

    stream = add_command("stream", _stream, "source", "output")
    stream.add_argument(
        "table", choices=["demand", "stations", "panel", "alerts", "answers", "scores"]
    )
    stream.add_argument(
        "--artifact", metavar="PATH", help="the model, for alerts and answers"
    )
    stream.add_argument(
        "--labels", metavar="PATH", help="the folder of arriving labels, for scores"
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; by default drain and stop",
    )
    stream.add_argument(
        "--keep-snapshots",
        type=int,
        help="remove this run's versions before so many snapshots",
    )
    return parser


def _add_ride_source(command: argparse.ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--rides",
        metavar="PATH",
        help="a ride table, or the output of the import command",
    )
    source.add_argument(
        "--csv", metavar="PATH", help="a raw ride CSV file, or a folder of them"
    )
    source.add_argument(
        "--ingested", metavar="PATH", help="the output of the ingest command"
    )
    source.add_argument(
        "--store", metavar="PATH", help="the store of the deliver command"
    )


def _add_model_source(command: argparse.ArgumentParser):
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--models",
        nargs="+",
        type=_parse_key_value,
        metavar="NAME=PATH",
        help="artifacts by name",
    )
    source.add_argument(
        "--models-dir", metavar="PATH", help="a folder with one artifact per model"
    )
    return source


def _add_tree_options(command: argparse.ArgumentParser) -> None:
    defaults = TreeSettings()
    command.add_argument("--trees", type=int, default=defaults.n_trees)
    command.add_argument("--depth", type=int, default=defaults.depth)
    command.add_argument("--learning-rate", type=float, default=defaults.learning_rate)
    command.add_argument("--leaf-penalty", type=float, default=defaults.leaf_penalty)
    command.add_argument("--seed", type=int, default=defaults.seed)


def _add_dataset_options(command: argparse.ArgumentParser) -> None:
    defaults = dataset.DatasetOptions()
    add = command.add_argument
    add("--grid-mode", default=defaults.grid_mode, help=", ".join(dataset.GRID_MODES))
    add(
        "--hours-before",
        type=int,
        default=defaults.window.hours_before,
        help="buffer before a station's first ride",
    )
    add(
        "--hours-after",
        type=int,
        default=defaults.window.hours_after,
        help="buffer after a station's last ride",
    )
    add("--min-window-hours", type=int, default=defaults.window.min_hours)
    add(
        "--keep-hours",
        nargs="*",
        type=int,
        default=defaults.keep_hours,
        metavar="HOUR",
        help="by default 6 to 22",
    )
    add("--all-hours", action="store_true", help="keep the night as well")
    add(
        "--caps",
        nargs="*",
        type=_parse_key_value,
        default=defaults.max_hours_by_city.items(),
        metavar="CITY=HOURS",
        help="how many distinct hours to sample per city; give no values to keep all",
    )
    add("--seed", type=int, default=defaults.seed)
    add("--city-column", default=DEPARTURES.city)
    add("--station-column", default=DEPARTURES.station)
    add(
        "--time-columns",
        nargs="+",
        default=DEPARTURES.times,
        help="the first one that the table has is used",
    )
    add("--order-column", default=DEPARTURES.order)
    add(
        "--strict",
        action="store_true",
        help="fail on rides without a valid time instead of quarantining them",
    )
