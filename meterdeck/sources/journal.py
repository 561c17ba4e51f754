"""A durable journal for tracking job progress."""

import json
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import SparkSession

from meterdeck.sources import files


class Journal:
    """An append-only log of numbered JSON files, where the latest entry holds the current state.

    Entries are written atomically, so an interrupted job never corrupts the state. A single writer
    is assumed; a concurrent writer fails if its entry number already exists.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.position = self._last_position()
        self.state: dict = (
            json.loads(files.read_text(spark, self._entry(self.position)))
            if self.position
            else {}
        )

    def _last_position(self) -> int:
        """Find the latest entry number by exponential search, which relies on entries being numbered without gaps."""

        def is_missing(position: int) -> bool:
            return not files.is_file(self._spark, self._entry(position))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _entry(self, position: int) -> str:
        return files.join(self._folder, f"{position:010d}.json")

    def append(self, state: dict) -> None:
        state_json = json.dumps(state)
        files.create_text_file(self._spark, self._entry(self.position + 1), state_json)
        self.position += 1
        self.state = json.loads(state_json)

    @property
    def finished(self) -> bool:
        """Whether the most recent job started by `run` completed."""
        return "result" in self.state

    def run(self, inputs: dict, job_fn: Callable[[], dict]) -> dict:
        """Run `job_fn`, recording its start first so that partially overwritten output is never treated as complete."""
        self.append({"inputs": inputs})
        self.append({"inputs": inputs, "result": job_fn()})
        return self.state["result"]

    def run_once(self, inputs: dict, job_fn: Callable[[], dict]) -> dict:
        """Like `run`, but reuse the recorded result if the last run completed with the same inputs."""
        if self.finished and self.state["inputs"] == json.loads(json.dumps(inputs)):
            return self.state["result"]
        return self.run(inputs, job_fn)
