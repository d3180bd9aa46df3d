"""Python code that runs inside Spark tasks travels with the job.

Executors may not have this package installed (a job submitted from a
notebook or a plain checkout).  A module whose functions run inside Python
tasks calls ``ship_with_tasks(__name__)``, after which those functions are
serialised by value instead of by import path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Serialise the functions and classes of ``module_name`` by value when they go to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
