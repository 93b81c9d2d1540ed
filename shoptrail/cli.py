"""Command-line interface. Inputs may be CSV exports with headers or Parquet tables, on any file system Spark supports."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.codes import SALE_DAY
from shoptrail.jobs import (
    demographics,
    features,
    ingest,
    leaderboards,
    model_studies,
    repeat_buyers,
    targeting,
    upserts,
)
from shoptrail.ml.classifiers import MODELS, get_model_specs
from shoptrail.ml.sampling import OVERSAMPLERS, SAMPLERS
from shoptrail.operators.ranking import LEADERBOARD_SIZE
from shoptrail.plans.features import build_pair_features, split_by_source
from shoptrail.queries.catalog import QUERIES
from shoptrail.schemas import (
    FEATURE_COLUMNS,
    LINES_SCHEMA,
    MODEL_FEATURE_COLUMNS,
    PAIR_ACTIVITY_SCHEMA,
    TEST_PAIRS_SCHEMA,
    TRAIN_PAIRS_SCHEMA,
    USER_INFO_SCHEMA,
    USER_LOG_SCHEMA,
)
from shoptrail.sources.readers import read_input, read_lines, scan_csv
from shoptrail.sources.stored_table import StoredTable
from shoptrail.sources.workspace import materialize
from shoptrail.sources.writers import create_writer
from shoptrail.streaming import counts as live_counts
from shoptrail.streaming import leaderboards as live_boards
from shoptrail.streaming.ingest import stream_ingest_log
from shoptrail.streaming.scoring import stream_score_pairs
from shoptrail.streaming.sources import read_parquet_stream

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_INPUT_SCHEMAS = {
    "train": TRAIN_PAIRS_SCHEMA,
    "test": TEST_PAIRS_SCHEMA,
    "profiles": USER_INFO_SCHEMA,
    "log": USER_LOG_SCHEMA,
    "activity": PAIR_ACTIVITY_SCHEMA,
}

_STORED_TABLES = {
    "profiles": upserts.profiles_table,
    "item-scores": upserts.item_scores_table,
    "items": partial(StoredTable, schema=live_boards.ITEM_LEADERBOARD_SCHEMA),
    "merchants": partial(StoredTable, schema=live_boards.MERCHANT_LEADERBOARD_SCHEMA),
    "buyers": live_counts.buyer_counts_table,
    "daily-actions": partial(StoredTable, schema=live_counts.DAILY_ACTIONS_SCHEMA),
    "activity": live_counts.pair_activity_table,
}

_ARGUMENTS = {
    "log": {"help": "the shopper log"},
    "profiles": {"help": "the shopper profiles"},
    "train": {"help": "the labelled user and merchant pairs"},
    "test": {"help": "the user and merchant pairs to predict"},
    "activity": {"help": "a table written by the pair_activity query"},
    "source_dir": {"help": "the folder in which Parquet files arrive"},
    "output_dir": {"help": "the folder to write to"},
    "items_dir": {"help": "the folder for the item board"},
    "merchants_dir": {"help": "the folder for the merchant board"},
    "quarantine_dir": {"help": "the folder for refused lines"},
    "table_dir": {"help": "the folder of the stored table"},
    "model_dir": {"help": "the folder of the scoring model"},
    "batch_id": {
        "help": "a name for this batch; merging the same name again changes nothing"
    },
    "kind": {"choices": list(_STORED_TABLES), "help": "what the table holds"},
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "the folder of Parquet tables"},
    "--day": {"default": SALE_DAY, "help": "the day as MMDD (default %(default)s)"},
    "--top": {
        "type": int,
        "default": LEADERBOARD_SIZE,
        "help": "places on a board (default %(default)s)",
    },
    "--overwrite": {"action": "store_true", "help": "replace existing output"},
    "--legacy": {
        "action": "store_true",
        "help": "reproduce the key collisions and item probe of legacy boards",
    },
    "--resume": {
        "action": "store_true",
        "help": "go on with the last run in the folder, if it had the same inputs",
    },
    "--models": {
        "nargs": "+",
        "choices": list(MODELS),
        "default": list(MODELS),
        "help": "default: all five",
    },
    "--features": {
        "nargs": "+",
        "choices": FEATURE_COLUMNS,
        "default": MODEL_FEATURE_COLUMNS,
        "help": "default: all but the last",
    },
    "--oversampler": {
        "choices": list(OVERSAMPLERS),
        "default": "svm_smote",
        "help": "default: %(default)s",
    },
    "--samplers": {
        "nargs": "+",
        "choices": SAMPLERS,
        "default": SAMPLERS,
        "help": "default: all four",
    },
    "--among": {
        "nargs": "+",
        "choices": FEATURE_COLUMNS,
        "default": FEATURE_COLUMNS,
        "help": "the features (default: all ten)",
    },
    "--offset": {
        "type": int,
        "default": 0,
        "help": "added to the batch's positions, to follow earlier exports",
    },
    "--interval": {
        "help": "keep running, with a batch every INTERVAL such as '1 minute'; default: catch up and stop"
    },
    "--files-per-batch": {"type": int, "help": "default: all new files"},
    "--output": {"help": "write the result here as Parquet instead of showing it"},
}

_COMMANDS: list[tuple[Command, Sequence[str]]] = []


def _register_command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it. If it returns a DataFrame, the result is displayed."""

    def register(command: Command) -> Command:
        _COMMANDS.append((command, arguments))
        return command

    return register


def _read_inputs(spark: SparkSession, args: Namespace, *names: str) -> list[DataFrame]:
    return [
        read_input(spark, getattr(args, name), _INPUT_SCHEMAS[name]) for name in names
    ]


@_register_command(
    "log", "profiles", "items_dir", "merchants_dir", "--day", "--top", "--overwrite"
)
def sale_day_boards(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the day's top items, and its top merchants among shoppers under 30, from raw exports."""
    paths = args.log, args.profiles, args.items_dir, args.merchants_dir
    return leaderboards.publish_sale_day_leaderboards(
        spark, *paths, args.day, args.top, args.overwrite
    )


@_register_command(
    "log", "profiles", "items_dir", "merchants_dir", "--day", "--top", "--legacy"
)
def first_action_boards(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish leaderboards from raw exports, counting only the first action per shopper and item."""
    paths = args.log, args.profiles, args.items_dir, args.merchants_dir
    return leaderboards.publish_first_action_leaderboards(
        spark, *paths, args.day, args.top, args.legacy
    )


@_register_command("log", "output_dir", "--day")
def item_ranking(spark: SparkSession, args: Namespace) -> None:
    """Export the day's full item ranking."""
    leaderboards.export_item_ranking(
        *_read_inputs(spark, args, "log"), args.output_dir, args.day
    )


@_register_command("log", "profiles", "--day")
def buyer_shares(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the gender and age shares of the day's buyers, from raw exports."""
    return demographics.report_buyer_shares(spark, args.log, args.profiles, args.day)


@_register_command("log", "profiles", "--day")
def buyer_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the day's buyers by gender and by age code, from raw exports."""
    return demographics.report_buyer_counts(
        spark, args.log, args.profiles, args.day
    ).orderBy("dimension", "code")


@_register_command("train", "test", "profiles", "log", "data_dir", "--overwrite")
def import_exports(spark: SparkSession, args: Namespace) -> None:
    """Convert the four CSV exports to the Parquet tables used by the query command."""
    exports = {
        "train_pairs": args.train,
        "test_pairs": args.test,
        "user_info": args.profiles,
        "user_log": args.log,
    }
    ingest.import_exports(spark, exports, args.data_dir, args.overwrite)


@_register_command("log", "table_dir", "quarantine_dir")
def ingest_log(spark: SparkSession, args: Namespace) -> None:
    """Load a raw log export into a typed table partitioned by day, and quarantine invalid lines."""
    ingest.ingest_log(
        read_lines(spark, args.log, numbered=True), args.table_dir, args.quarantine_dir
    )


@_register_command("profiles", "table_dir", "batch_id", "--offset")
def upsert_profiles(spark: SparkSession, args: Namespace) -> None:
    """Upsert a raw profile export into the current profiles table."""
    lines = read_lines(spark, args.profiles, numbered=True).withColumn(
        "line_no", F.col("line_no") + args.offset
    )
    upserts.upsert_profiles(
        upserts.profiles_table(spark, args.table_dir), args.batch_id, lines
    )


@_register_command("log", "table_dir", "batch_id", "--offset")
def upsert_item_scores(spark: SparkSession, args: Namespace) -> None:
    """Upsert a log batch into the daily item scores table."""
    log = read_input(spark, args.log, USER_LOG_SCHEMA).withColumn(
        "log_seq", F.col("log_seq") + args.offset
    )
    upserts.upsert_item_scores(
        upserts.item_scores_table(spark, args.table_dir), args.batch_id, log
    )


@_register_command("train", "test", "profiles", "log", "output_dir")
def save_features(spark: SparkSession, args: Namespace) -> None:
    """Build the train and test feature tables and save them as CSV."""
    features.save_features(
        spark, args.train, args.test, args.profiles, args.log, args.output_dir
    )


_MODEL_OPTIONS = ("--models", "--features", "--oversampler")


def _build_train_features(spark: SparkSession, args: Namespace) -> DataFrame:
    return materialize(
        build_pair_features(*_read_inputs(spark, args, "train", "profiles", "log")),
        "train-features",
    )


@_register_command(
    "train", "test", "profiles", "log", "output_dir", *_MODEL_OPTIONS, "--resume"
)
def predict(spark: SparkSession, args: Namespace) -> None:
    """Build features, rebalance classes, train the models and write their repeat-buyer predictions."""
    models = get_model_specs(args.models, args.features, args.oversampler)
    paths = args.train, args.test, args.profiles, args.log
    repeat_buyers.predict_repeat_buyers(
        spark, *paths, args.output_dir, models, args.resume
    )


@_register_command("train", "profiles", "log", "output_dir", *_MODEL_OPTIONS)
def compare_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report each model's AUC, precision and recall on held-out users."""
    models = get_model_specs(args.models, args.features, args.oversampler)
    repeat_buyers.compare_models(
        _build_train_features(spark, args), args.output_dir, models
    )
    return scan_csv(spark, f"{args.output_dir}/metrics", repeat_buyers.METRICS_SCHEMA)


@_register_command(
    "train", "test", "profiles", "log", "output_dir", "--samplers", "--resume"
)
def compare_samplers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write random forest predictions for each sampler and report AUC on held-out users."""
    paths = args.train, args.test, args.profiles, args.log
    scores = model_studies.compare_samplers(
        spark, *paths, args.output_dir, args.samplers, args.resume
    )
    return scores.select("sampler", "n_train", "auc").distinct().orderBy(F.desc("auc"))


@_register_command("train", "profiles", "log", "--among")
def compare_features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a logistic regression feature ablation and report the increase in holdout loss per feature."""
    report = model_studies.run_feature_ablation(
        _build_train_features(spark, args), args.among
    )
    return report.drop("feature", "weight").distinct().orderBy(F.desc("loss_increase"))


@_register_command("train", "test", "profiles", "log", "output_dir")
def calibrate(spark: SparkSession, args: Namespace) -> None:
    """Write each test pair's repeat-purchase probability, calibrated on held-out users."""
    features_df = features.save_features(
        spark, args.train, args.test, args.profiles, args.log, args.output_dir
    )
    model_studies.calibrate_scores(
        *split_by_source(materialize(features_df, "features")), args.output_dir
    )


@_register_command("train", "profiles", "log", "model_dir")
def train_scorer(spark: SparkSession, args: Namespace) -> None:
    """Fit and save the model used for target lists and streaming scoring."""
    train = build_pair_features(
        *_read_inputs(spark, args, "train", "profiles", "log"), fill="constant"
    )
    targeting.train_scoring_model(train, args.model_dir)


@_register_command("test", "profiles", "log", "model_dir", "output_dir", "--overwrite")
def target_lists(spark: SparkSession, args: Namespace) -> None:
    """Write each merchant's ten most likely repeat buyers, as scored by the saved model."""
    test = build_pair_features(
        *_read_inputs(spark, args, "test", "profiles", "log"), fill="constant"
    )
    targets = targeting.merchant_target_lists(
        materialize(test, "test-features"), args.model_dir
    )
    create_writer(targets, args.overwrite).parquet(args.output_dir)


_STREAM_OPTIONS = ("--interval", "--files-per-batch")


def _read_log_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet_stream(
        spark, args.source_dir, USER_LOG_SCHEMA, args.files_per_batch
    )


@_register_command("source_dir", "output_dir", *_STREAM_OPTIONS)
def live_ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate a stream of numbered raw log lines."""
    lines = read_parquet_stream(
        spark, args.source_dir, LINES_SCHEMA, args.files_per_batch
    )
    stream_ingest_log(lines, args.output_dir, args.interval).wait()


@_register_command("source_dir", "output_dir", "--day", "--top", *_STREAM_OPTIONS)
def live_items(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the day's item leaderboard from the log stream."""
    log = _read_log_stream(spark, args)
    return live_boards.stream_hot_items(
        log, args.output_dir, args.day, args.top, args.interval
    ).wait()


@_register_command("source_dir", "output_dir", "--day", "--top", *_STREAM_OPTIONS)
def live_first_action_items(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the day's first-action item leaderboard from the log stream."""
    log = _read_log_stream(spark, args)
    return live_boards.stream_hot_items_first_action(
        log, args.output_dir, args.day, args.top, args.interval
    ).wait()


@_register_command(
    "source_dir", "profiles", "output_dir", "--day", "--top", *_STREAM_OPTIONS
)
def live_merchants(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the day's merchant leaderboard for shoppers under 30 from the log stream."""
    inputs = _read_log_stream(spark, args), *_read_inputs(spark, args, "profiles")
    return live_boards.stream_young_merchants(
        *inputs, args.output_dir, args.day, args.top, args.interval
    ).wait()


@_register_command("source_dir", "profiles", "output_dir", "--day", *_STREAM_OPTIONS)
def live_buyers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the day's buyer counts from the log stream."""
    inputs = _read_log_stream(spark, args), *_read_inputs(spark, args, "profiles")
    return live_counts.stream_buyer_counts(
        *inputs, args.output_dir, args.day, args.interval
    ).wait()


@_register_command("source_dir", "output_dir", *_STREAM_OPTIONS)
def live_daily_actions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update daily action totals from the log stream."""
    return live_counts.stream_daily_actions(
        _read_log_stream(spark, args), args.output_dir, args.interval
    ).wait()


@_register_command("source_dir", "output_dir", *_STREAM_OPTIONS)
def live_activity(spark: SparkSession, args: Namespace) -> None:
    """Update activity counts per user-merchant pair from the log stream."""
    live_counts.stream_pair_activity(
        _read_log_stream(spark, args), args.output_dir, args.interval
    ).wait()


@_register_command(
    "source_dir", "profiles", "activity", "model_dir", "output_dir", *_STREAM_OPTIONS
)
def live_scores(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of user-merchant pairs with the saved model."""
    pairs = read_parquet_stream(
        spark, args.source_dir, TEST_PAIRS_SCHEMA, args.files_per_batch
    )
    static_tables = _read_inputs(spark, args, "profiles", "activity")
    stream_score_pairs(
        pairs, *static_tables, args.model_dir, args.output_dir, args.interval
    ).wait()


def _show_or_write(result: DataFrame, args: Namespace) -> DataFrame | None:
    if args.output is None:
        return result
    create_writer(result, args.overwrite).parquet(args.output)
    return None


@_register_command("kind", "table_dir", "--output", "--overwrite")
def read_stored(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Read the current rows of an upserted table, or of the 'table' directory in a streaming job's output."""
    return _show_or_write(_STORED_TABLES[args.kind](spark, args.table_dir).read(), args)


@_register_command("kind", "table_dir")
def list_superseded(spark: SparkSession, args: Namespace) -> None:
    """Print a stored table's obsolete paths from previous runs, which readers no longer need."""
    for path in _STORED_TABLES[args.kind](spark, args.table_dir).superseded():
        print(path)


@_register_command("name", "data_dir", "--output", "--overwrite")
def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a predefined query on a directory of Parquet tables."""
    return _show_or_write(QUERIES[args.name](spark, args.data_dir), args)


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(prog="shoptrail", description=__doc__)
    parser.add_argument(
        "--show",
        type=int,
        default=2 * LEADERBOARD_SIZE,
        help="result rows to show (default %(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("shoptrail")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = args.command(spark, args)
    if result is not None:
        result.show(args.show, truncate=False)
