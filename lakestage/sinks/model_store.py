"""Storage for trained models and their holdout evaluation metrics."""

import json
import logging
from dataclasses import dataclass
from typing import Any

from pyspark.ml import PipelineModel

from lakestage.storage import Folder, ScratchFolder

_log = logging.getLogger(__name__)

_REPORT = "evaluation.json"


@dataclass(frozen=True)
class ModelStore:
    """Storage for one model. The report points to the latest version; older ones are retained."""

    folder: Folder

    def publish(
        self, metrics: dict[str, Any], model: PipelineModel | None = None
    ) -> None:
        """Save and log the evaluation metrics, and save the model if one is given."""
        report = {"metrics": metrics, "model": None}
        if model:
            report["model"] = ScratchFolder(self.folder, "model").uri
            model.save(report["model"])
        with self.folder.make().create(_REPORT) as stream:
            stream.write(json.dumps(report, indent=1).encode())
        _log.info("%s: %s", self.folder.uri, metrics)

    def metrics(self) -> dict[str, Any]:
        """Return the latest evaluation metrics."""
        return self._report()["metrics"]

    def load(self) -> PipelineModel | None:
        """Load the latest model, or return None if there was no training data."""
        path = self._report()["model"]
        return path and PipelineModel.load(path)

    def _report(self) -> dict[str, Any]:
        with self.folder.open(_REPORT) as stream:
            return json.loads(stream.read())
