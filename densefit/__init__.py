"""Least squares, k-means and point-set I/O for dense vectors on Spark."""

import sys

from pyspark import cloudpickle

from densefit.errors import (
    InvalidInputError,
    ModelTooLargeError,
    NotConvergedError,
    NoUniqueFitError,
    ProgressMismatchError,
)
from densefit.models import KMeansModel, LinearModel
from densefit.operators.assignment import (
    assign_clusters,
    assign_two_nearest,
    compute_clustering_cost,
    point_errors,
)
from densefit.operators.categorical import CategoricalModel, fit_categorical
from densefit.operators.cluster_stats import (
    center_shifts,
    cluster_totals,
    update_centers,
)
from densefit.operators.cluster_tree import fit_cluster_tree
from densefit.operators.features import (
    assemble_features,
    euclidean_distance,
    valid_points,
    valid_samples,
)
from densefit.operators.gradient_descent import fit_gradient_descent
from densefit.operators.grouped_kmeans import fit_kmeans_by_group
from densefit.operators.kmeans import fit_kmeans
from densefit.operators.labels import attach_assignments
from densefit.operators.least_squares import (
    fit_fixed_effects,
    fit_multiple_ols,
    fit_ols_by_group,
)
from densefit.operators.neighbors import nearest_neighbors
from densefit.operators.ordering import preview
from densefit.operators.principal_components import PrincipalAxes
from densefit.operators.restarts import best_run, fit_kmeans_restarts, kmeans_cost_by_k
from densefit.operators.seeding import first_k_centers, random_centers
from densefit.operators.simple_ols import (
    centered_moments,
    fit_simple_ols,
    simple_ols_anova,
    simple_ols_std_errors,
    sums_and_means,
)
from densefit.sources.bucketed_store import BucketedStore
from densefit.sources.generate import generate_points
from densefit.sources.mllib_models import (
    export_mllib_models,
    import_mllib_models,
    save_mllib_model,
)
from densefit.sources.model_files import (
    load_centers,
    load_linear_model,
    save_centers,
    save_linear_model,
)
from densefit.sources.packed import read_binary_centers, read_binary_points
from densefit.sources.packed_format import register_packed_format
from densefit.sources.packed_writer import write_binary_points
from densefit.sources.text import (
    read_assignments,
    read_delimited,
    read_labeled_points,
    read_text_points,
    read_wide_text,
    read_xy_text,
    write_assignments,
    write_text_points,
)

# Pickle this package by value so that it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "BucketedStore",
    "CategoricalModel",
    "InvalidInputError",
    "KMeansModel",
    "LinearModel",
    "ModelTooLargeError",
    "NoUniqueFitError",
    "NotConvergedError",
    "PrincipalAxes",
    "ProgressMismatchError",
    "assemble_features",
    "assign_two_nearest",
    "attach_assignments",
    "best_run",
    "center_shifts",
    "centered_moments",
    "cluster_totals",
    "euclidean_distance",
    "export_mllib_models",
    "first_k_centers",
    "fit_categorical",
    "fit_cluster_tree",
    "fit_fixed_effects",
    "fit_gradient_descent",
    "fit_kmeans",
    "fit_kmeans_by_group",
    "fit_kmeans_restarts",
    "fit_multiple_ols",
    "fit_ols_by_group",
    "fit_simple_ols",
    "generate_points",
    "import_mllib_models",
    "kmeans_cost_by_k",
    "load_centers",
    "load_linear_model",
    "nearest_neighbors",
    "point_errors",
    "preview",
    "random_centers",
    "read_assignments",
    "read_binary_centers",
    "read_binary_points",
    "read_delimited",
    "read_labeled_points",
    "read_text_points",
    "read_wide_text",
    "read_xy_text",
    "register_packed_format",
    "save_centers",
    "save_linear_model",
    "save_mllib_model",
    "simple_ols_anova",
    "simple_ols_std_errors",
    "sums_and_means",
    "valid_points",
    "valid_samples",
    "write_assignments",
    "write_binary_points",
    "write_text_points",
]
