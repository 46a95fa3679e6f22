"""The command line: ``python -m densefit JOB ...``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from densefit.jobs import clustering, exchange, exploration, generate, regression

OPTIONS = {
    "n": {"type": int, "help": "number of points"},
    "dim": {"type": int, "help": "number of features or coordinates"},
    "k": {"type": int, "help": "number of centers"},
    "min-k": {"type": int, "help": "least number of centers to try"},
    "max-k": {"type": int, "help": "greatest number of centers to try"},
    "seed": {"type": int, "help": "seed of all random choices"},
    "runs": {"type": int, "help": "number of random starts"},
    "tol": {"type": float, "help": "stop once no center moves farther than this"},
    "max-iter": {"type": int, "help": "most k-means rounds"},
    "step": {"type": float, "help": "size of the first gradient step"},
    "iterations": {"type": int, "help": "most gradient steps"},
    "progress-path": {
        "help": "folder in which every round is saved, and from which a restart carries on"
    },
    "no-assignments": {
        "dest": "assignments",
        "action": "store_false",
        "help": "write only the centers",
    },
    "assignments-path": {
        "help": "folder for the best run's assignments; default: none are written"
    },
    "little-endian": {
        "dest": "big_endian",
        "action": "store_false",
        "help": "default: big-endian",
    },
    "little-endian-output": {
        "dest": "output_big_endian",
        "action": "store_false",
        "help": "default: big-endian",
    },
    "id-col": {"help": "column with the points' ids"},
    "components": {"type": int, "help": "number of principal components"},
    "center-set": {"help": "value of center_set in a table of several sets"},
    "leaves": {"type": int, "help": "number of leaves of the tree"},
    "label": {"help": "column to predict"},
    "numeric": {"nargs": "+", "help": "predictors with one coefficient each"},
    "categorical": {"nargs": "+", "help": "predictors with an effect per level"},
    "strict": {
        "action": "store_true",
        "help": "fail on bad input instead of setting it aside",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job. An option that is left out keeps the job's own default."""
    parser = argparse.ArgumentParser(
        prog="densefit", description="Least squares and k-means on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def add(
        job: Callable,
        inputs: Sequence[str],
        required: Sequence[str],
        optional: Sequence[str],
    ) -> None:
        summary = job.__doc__.splitlines()[0].replace("``", "")
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=summary
        )
        command.set_defaults(job=job)
        for path in [*inputs, "output_path"]:
            command.add_argument(path)
        for name in [*required, *optional]:
            command.add_argument(
                f"--{name}",
                required=name in required,
                default=argparse.SUPPRESS,
                **OPTIONS[name],
            )

    one_input = ["input_path"]
    with_centers = ["points_path", "centers_path"]
    add(regression.simple_regression, one_input, [], ["strict"])
    add(regression.multiple_regression, one_input, [], ["dim", "strict"])
    add(
        regression.gradient_descent,
        one_input,
        [],
        ["dim", "step", "iterations", "strict"],
    )
    add(
        regression.gradient_descent_by_file,
        one_input,
        [],
        ["step", "iterations", "strict"],
    )
    fitting = ["tol", "max-iter", "little-endian", "strict"]
    add(
        clustering.packed_kmeans,
        with_centers,
        ["dim", "k"],
        [*fitting, "n", "progress-path", "no-assignments"],
    )
    add(
        clustering.packed_best_start,
        with_centers,
        ["dim", "k"],
        [*fitting, "assignments-path"],
    )
    add(
        clustering.random_start_kmeans,
        one_input,
        [],
        ["dim", "k", "runs", "max-iter", "seed", "strict"],
    )
    add(
        clustering.choose_k,
        one_input,
        [],
        ["dim", "min-k", "max-k", "runs", "max-iter", "seed", "strict"],
    )
    add(generate.generate_text, [], ["n", "dim", "k", "seed"], [])
    add(generate.generate_packed, [], ["n", "dim", "k", "seed"], ["little-endian"])
    add(
        regression.categorical_regression,
        one_input,
        ["label"],
        ["numeric", "categorical"],
    )
    add(
        exploration.principal_components,
        with_centers,
        ["dim"],
        ["components", "id-col", "center-set"],
    )
    add(
        exploration.cluster_tree,
        ["points_path"],
        ["dim"],
        ["leaves", "tol", "max-iter", "id-col"],
    )
    add(
        exchange.merge_packed,
        one_input,
        ["dim", "k"],
        ["little-endian", "little-endian-output"],
    )
    add(exchange.export_models, one_input, [], [])
    add(exchange.import_models, one_input, [], [])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name and print the start of its result."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("densefit").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"densefit {job.__name__}").config(
        "spark.ui.enabled", "false"
    )
    result = job(builder.getOrCreate(), **arguments)
    if result is not None:
        (result if isinstance(result, DataFrame) else result.centers).show(
            truncate=False
        )
