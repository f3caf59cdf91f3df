"""Running independent Spark jobs of one run side by side.

The daily runs write several tables that do not depend on each other.  Spark
accepts jobs from several driver threads at once, so submitting them together
keeps the cluster busy while each small job waits on its own stage barriers.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_together(*steps: Callable[[], object], max_parallel: int = 4) -> list[object]:
    """Run the steps on driver threads; results in step order; the first failure is raised."""
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
