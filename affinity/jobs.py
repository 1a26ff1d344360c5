"""Registry of the jobs that can be run by name, grouped by topic.

A job is a function ``job(spark, data_dir, ...)`` that returns its result as a DataFrame.
"""

import inspect
from collections.abc import Callable, Mapping
from types import ModuleType

from pyspark.sql import DataFrame

from affinity.plans import (
    batch_runs,
    clustering,
    evaluation,
    friends,
    genre_stats,
    loading,
    rating_stats,
    recommendations,
    releases,
    similar_movies,
    training,
)
from affinity.streaming import (
    friend_candidates,
    ingest,
    newcomers,
    online_model,
    rating_tables,
)

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> list[Job]:
    return [
        function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    ]


def index_by_name(topics: Mapping[str, list[Job]]) -> dict[str, Job]:
    return {job.__name__: job for jobs in topics.values() for job in jobs}


TOPICS = {
    "Whole runs": discover_jobs(batch_runs, releases),
    "Loading files": discover_jobs(loading),
    "Statistics": discover_jobs(rating_stats, genre_stats),
    "Training": discover_jobs(training),
    "Evaluation": discover_jobs(evaluation),
    "Recommendations": discover_jobs(recommendations),
    "Similar movies": discover_jobs(similar_movies),
    "Clusters": discover_jobs(clustering),
    "Friends": discover_jobs(friends),
    "Streams": discover_jobs(
        ingest, rating_tables, friend_candidates, newcomers, online_model
    ),
}
JOBS = index_by_name(TOPICS)
