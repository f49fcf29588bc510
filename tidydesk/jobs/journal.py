"""A durable checkpoint log that lets a restarted run skip completed steps."""

from tidydesk.sources.filesystem import read_latest_record, write_record
from tidydesk.sources.warehouse import Warehouse


class CheckpointLog:
    """Tracks the ``finished`` steps of the job run identified by ``run_id``.

    Starting another run of the same job invalidates this run's checkpoints, because the other
    run may have overwritten its outputs.
    """

    def __init__(self, warehouse: Warehouse, job: str, run_id: str):
        self._spark = warehouse.spark
        self._folder = f"{warehouse.root}/_journals/{job}"
        self._run_id = run_id
        latest = read_latest_record(self._spark, self._folder) or {
            "number": 0,
            "run_id": None,
        }
        self._number = latest["number"]
        self.finished: list[str] = []
        if latest["run_id"] == run_id:
            self.finished = latest["finished"]
        else:
            self._save()

    def record(self, step: str) -> None:
        """Mark a step as completed once its outputs have been written."""
        self.finished.append(step)
        self._save()

    def _save(self) -> None:
        self._number += 1
        record = {
            "number": self._number,
            "run_id": self._run_id,
            "finished": self.finished,
        }
        write_record(self._spark, self._folder, record)
